"""Judge page URLs by host rules and by a vocabulary of telling terms.

A rule names a host and a path prefix, such as ``example.com/en/``; it fits the
host itself and its subdomains, and the longest fitting rule decides.  Where no
rule fits, one Aho-Corasick pass over the URL finds all terms of the vocabulary
that stand between non-alphanumeric characters.  One strict term blocks the URL
by itself.  Soft terms also occur in harmless addresses, so it takes several
different ones, and everyday words alone don't weigh enough.
"""

from __future__ import annotations

from collections.abc import Iterator
from importlib import resources
from urllib.parse import unquote

import ahocorasick
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Weight of a term by the kind that ``url_terms.txt`` gives it; strict terms need no weight.
WEIGHTS = {"strict": 0, "telling": 2, "common": 1}
#: This many different soft terms block a URL if they also weigh this much together.
MIN_SOFT_TERMS, MIN_SOFT_WEIGHT = 2, 3


def read_terms() -> dict[str, int]:
    """The vocabulary that comes with the library: terms and their weights, 0 for strict ones."""
    terms = {}
    for line in resources.files(__package__).joinpath("url_terms.txt").read_text("utf-8").splitlines():
        kind, colon, words = line.partition(":")
        if colon and kind in WEIGHTS:
            terms |= dict.fromkeys(words.split(), WEIGHTS[kind])
    return terms


def split_rule(rule: str) -> tuple[str, str]:
    """Host and path prefix of a rule: ``net/es/`` is ``("net", "/es/")``."""
    host, slash, path = rule.partition("/")
    return host.lower(), slash + path


def fits(rule: str, host: str, path: str) -> bool:
    """Whether a rule fits a host or its parent domain and the path's beginning."""
    rule_host, rule_path = split_rule(rule)
    return (host == rule_host or host.endswith("." + rule_host)) and path.startswith(rule_path)


def build_matcher(terms: dict[str, int]) -> ahocorasick.Automaton:
    matcher = ahocorasick.Automaton()
    for term, weight in terms.items():
        matcher.add_word(term, (term, weight))
    matcher.make_automaton()
    return matcher


def count_terms(url: str, matcher: ahocorasick.Automaton) -> tuple[int, int, int]:
    """Numbers of different strict and soft terms that stand alone in the URL, and the
    weight of the soft ones.  Percent codes are read as the letters they stand for."""
    url = unquote(url).lower()
    found = {}
    for last, (term, weight) in matcher.iter(url) if len(matcher) else ():
        first = last - len(term) + 1
        if not (first and url[first - 1].isalnum()) and not url[last + 1:last + 2].isalnum():
            found[term] = weight
    soft = [weight for weight in found.values() if weight]
    return len(found) - len(soft), len(soft), sum(soft)


def judge_urls(pages: DataFrame, rules: dict[str, str], terms: dict[str, int] | None = None,
               min_soft: int = MIN_SOFT_TERMS, min_weight: int = MIN_SOFT_WEIGHT) -> DataFrame:
    """``page_id, host, path, rule, verdict, n_strict, n_soft`` for every row of
    ``pages`` (``page_id``, ``url``; other columns are ignored).

    ``rules`` maps rules to ``allow`` or ``block`` and is a short list written
    by hand; ``terms`` maps terms to weights and replaces the library's own.  A null URL, or one without ``://``, has an empty host and path;
    only its terms count.  Repeated rows are judged each on its own.
    """
    terms = read_terms() if terms is None else terms
    by_length = sorted(rules, key=lambda rule: (-len(rule), rule))

    def judge(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        matcher = build_matcher(terms)
        for page in batches:
            chosen = [next((r for r in by_length if fits(r, host, path)), None)
                      for host, path in zip(page["host"], page["path"])]
            counts = [count_terms(url or "", matcher) for url in page["url"]]
            page["rule"] = chosen
            page["n_strict"], page["n_soft"], _ = zip(*counts) if counts else ((), (), ())
            page["verdict"] = [
                rules[rule] if rule else "block" if n_strict or (
                    n_soft >= min_soft and weight >= min_weight) else "allow"
                for rule, (n_strict, n_soft, weight) in zip(chosen, counts)]
            yield page[["page_id", "host", "path", "rule", "verdict", "n_strict", "n_soft"]]

    # A URL's host ends at the first "/", "?" or "#", its path at the first "?" or "#".
    url = F.coalesce("url", F.lit(""))
    pattern = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    upper, lower = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
    split = pages.select(
        F.col("page_id").cast("long").alias("page_id"), "url",
        F.translate(F.regexp_extract(url, pattern, 1), upper, lower).alias("host"),
        F.regexp_extract(url, pattern, 2).alias("path"))
    return split.mapInPandas(judge, (
        "page_id long, host string, path string, rule string, verdict string, n_strict long, n_soft long"))
