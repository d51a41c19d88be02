"""Licence templates against regular expressions.  All texts are made up for the tests."""

from __future__ import annotations

import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from turnout.llm import license_scan

PHRASES = {"mit license": "mit", "general public license": "gpl"}
ODD = [None, "", " \n", "MIT", "MIT License", "mit-license MIT LICENSE!", "MITLicense", "é mit license", "general public licenses"]


def scan(spark, texts, **more):
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    docs = docs.withColumns({"labels": F.lit(1), "matches": F.lit("x"), "n_words": F.lit(None)})
    return license_scan.scan_licenses(docs, PHRASES, **more).orderBy("doc_id").collect()


def test_phrases_and_words_match_a_plain_count(spark):
    rows = scan(spark, ODD)
    assert [row.n_words for row in rows] == [0, 0, 0, 1, 2, 4, 1, 2, 3]
    assert [row.n_phrases for row in rows] == [0, 0, 0, 0, 1, 2, 0, 0, 0]
    assert (rows[5].first_phrase, rows[5].last_phrase, rows[4].score, rows[0].labels) == (0, 2, 0.5, [])
    assert not scan(spark, [])


def test_mandatory_wording_must_match_exactly(spark):
    whole = dict(license_scan.read_templates())["isc"]
    apache = ('Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in '
              "compliance with the License.")
    texts = ["/* " + whole.replace("and/or", "and or") + " */", whole.replace("and/or", ""), whole.replace("hereby", "now"),
             "Released under the\n * MIT License.", apache, apache.replace("2.0", "1.1"),
             "Licensed under the terms of the GNU General Public License, version 3, and under CC BY-NC 4.0",
             "x " * 600_000 + "licensed under Creative Commons Attribution-ShareAlike 4.0 " + "y " * 10]
    rows = scan(spark, texts)
    assert [row.labels for row in rows] == [
        ["isc"], [], [], ["mit"], ["apache-2.0"], [], ["gpl", "gpl-3.0"], ["cc-by-sa-4.0"]]
    assert [m.asDict() for m in rows[7].matches] == [{"label": "cc-by-sa-4.0", "first_word": 600_000, "end_word": 600_008}]


def test_automaton_finds_what_a_regular_expression_finds():
    rng = random.Random(4)
    # Every template with a regular expression of the same meaning; each word is one letter.
    templates = {"a b [c] d": "abc?d", "a b {2} a": "ab.{0,2}a", "b a {c|d d|[a] b} c": "ba(?:c|dd|a?b)c",
                 "a b": "ab", "c c [a [b] {1} c] d": "cc(?:ab?.?c)?d", "d a [{b|c}] [{3}] d": "da[bc]?.{0,3}d"}
    automaton = license_scan.TokenAutomaton([(name, name) for name in templates])
    names = {**{word: number for word, number in automaton.words.items()}, "e": 0}
    for _ in range(300):
        text = "".join(rng.choices("abcde", k=30))
        words = np.array([names[letter] for letter in text])
        for at in range(29):
            if (int(words[at]), int(words[at + 1])) in automaton.leads:
                ends = {name: max((end for end in range(at + 1, 31) if re.fullmatch(rule, text[at:end])), default=None)
                        for name, rule in templates.items()}
                assert automaton.run(words, at) == {name: end for name, end in ends.items() if end}


@pytest.mark.parametrize("wording", ["[a] b c", "a {b} c", "a", "a b ] c"])
def test_templates_without_a_fixed_beginning_are_refused(wording):
    with pytest.raises(ValueError):
        license_scan.TokenAutomaton([("x", wording)])
