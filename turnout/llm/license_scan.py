"""Find licences in texts by templates with optional and replaceable wording.

A template is the wording of a licence or notice with markup: ``[...]`` may be
missing, ``{a|b}`` is one of several wordings and ``{12}`` stands for up to twelve
words of any kind.  All other words are mandatory and must stand exactly as written,
case and punctuation aside.  The templates together become one automaton over words.
It runs from every place where the first two words of a template stand, so a text is
read once to find those places, and only licence wording is read word by word.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from importlib.resources import files

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from turnout.llm.text_arrays import TextBuffer, small_slices

Templates = list[tuple[str, str]]

_PIECE = re.compile(r"[\[\]{}|]|[^\W_]+")
_MATCH = pa.struct([("label", pa.string()), ("first_word", pa.int64()), ("end_word", pa.int64())])
_FOUND = pa.schema([
    *((name, pa.int64()) for name in ("doc_id", "n_words", "n_phrases", "first_phrase", "last_phrase")),
    ("phrase_labels", pa.list_(pa.string())), ("matches", pa.list_(_MATCH))])


def read_templates(text: str | None = None) -> Templates:
    """``(label, wording)`` pairs of a template file, by default the one of this package."""
    if text is None:
        text = files("turnout.llm").joinpath("license_texts.txt").read_text("utf-8")
    templates, label = [], None
    for part in re.split(r"\n\s*\n", re.sub(r"(?m)^#.*\n?", "", text)):
        if head := re.match(r"\s*== *(\S+)", part):
            label, part = head[1], part[head.end():]
        if part.strip():
            templates.append((label, part))
    return templates


class TokenAutomaton:
    """Templates compiled into one automaton over words.

    ``moves[state]`` leads a word to further states, ``ANY`` standing for every word, and
    ``skips[state]`` lists the states reached without a word.  Sets of states become
    single states when a text first needs them.
    """

    ANY = -1

    def __init__(self, templates: Templates):
        self.moves, self.skips, self.labels, self.words = [], [], {}, {}
        self.leads, self.sets, self.table = {}, {}, []
        for label, wording in templates:
            pieces = _PIECE.findall(wording.lower())
            if len(pieces) < 2 or not (pieces[0].isalnum() and pieces[1].isalnum()):
                raise ValueError(f"a template of {label} doesn't begin with two fixed words")
            begin = self._state()
            end, rest = self._sequence(pieces, 0, begin)
            if rest < len(pieces):
                raise ValueError(f"a template of {label} closes a region that it didn't open")
            self.labels[end] = label
            self.leads.setdefault((self.words[pieces[0]], self.words[pieces[1]]), set()).add(begin)
        self.leads = {lead: self._joint(begins) for lead, begins in self.leads.items()}

    def _state(self) -> int:
        self.moves.append({})
        self.skips.append([])
        return len(self.moves) - 1

    def _sequence(self, pieces: list[str], at: int, state: int) -> tuple[int, int]:
        """Add the pieces up to the end of their region; the last state and where it ended."""
        while at < len(pieces) and pieces[at] not in "]}|":
            if pieces[at] == "[":
                begin = state
                state, at = self._sequence(pieces, at + 1, state)
                self.skips[begin].append(state)
            elif pieces[at] == "{" and pieces[at + 1].isdigit() and pieces[at + 2] == "}":
                end = self._state()
                for _ in range(int(pieces[at + 1])):
                    self.skips[state].append(end)
                    following = self._state()
                    self.moves[state][self.ANY] = following
                    state = following
                self.skips[state].append(end)
                state, at = end, at + 2
            elif pieces[at] == "{":
                begin, end = state, self._state()
                while pieces[at] != "}":
                    branch = self._state()
                    self.skips[begin].append(branch)
                    last, at = self._sequence(pieces, at + 1, branch)
                    self.skips[last].append(end)
                state = end
            else:
                word = self.words.setdefault(pieces[at], len(self.words) + 1)
                following = self._state()
                self.moves[state][word] = following
                state = following
            at += 1
        return state, at

    def _joint(self, states: set[int]) -> int:
        """The number of a set of states, with all that they reach without a word."""
        open_, reached = list(states), set(states)
        while open_:
            for state in self.skips[open_.pop()]:
                if state not in reached:
                    reached.add(state)
                    open_.append(state)
        key = frozenset(reached)
        if key not in self.sets:
            self.sets[key] = len(self.table)
            self.table.append((key, {}, tuple(sorted({self.labels[s] for s in key if s in self.labels}))))
        return self.sets[key]

    def run(self, words: np.ndarray, at: int) -> dict[str, int]:
        """The labels of the templates that match from word ``at`` on, each with the end of
        its longest match.  ``words`` has the numbers of known words and 0 for others."""
        found, joint = {}, self.leads[int(words[at]), int(words[at + 1])]
        while True:
            states, known, labels = self.table[joint]
            for label in labels:
                found[label] = at
            if at == len(words):
                return found
            word = int(words[at])
            if word not in known:
                following = {self.moves[s][w] for s in states for w in (word, self.ANY) if w in self.moves[s]}
                known[word] = self._joint(following) if following else -1
            joint, at = known[word], at + 1
            if joint < 0:
                return found


class _Scanner:
    """An automaton and phrases with their words as hashes."""

    def __init__(self, templates: Templates, phrases: dict[str, str]):
        self.automaton = TokenAutomaton(templates)
        words = self.automaton.words
        self.phrases = [([words.setdefault(w, len(words) + 1) for w in phrase.split()], label)
                        for phrase, label in phrases.items()]
        buffer = TextBuffer(pa.array([" ".join(words)]), fold=True)
        hashes = buffer.hash_spans(*buffer.words()[:2])
        order = np.argsort(hashes)
        self.hashes, self.numbers = hashes[order], np.fromiter(words.values(), np.int64)[order]
        self.leads = np.array([a << 32 | b for a, b in self.automaton.leads], np.int64)

    def known_words(self, hashes: np.ndarray) -> np.ndarray:
        place = np.minimum(np.searchsorted(self.hashes, hashes), len(self.hashes) - 1)
        return np.where(self.hashes[place] == hashes, self.numbers[place], 0)

    def scan(self, rows: pa.RecordBatch) -> pa.RecordBatch:
        buffer = TextBuffer(rows.column("text"), fold=True)
        starts, ends, firsts = buffer.words()
        words = self.known_words(buffer.hash_spans(starts, ends))
        n, counts = buffer.n_texts, np.diff(firsts)
        owner = np.repeat(np.arange(n), counts)
        labels, matches = [set() for _ in range(n)], [[] for _ in range(n)]
        places = []
        for phrase, label in self.phrases:
            at = np.flatnonzero(words[:max(0, len(words) - len(phrase) + 1)] == phrase[0])
            for step, word in enumerate(phrase):
                at = at[(words[at + step] == word) & (owner[at + step] == owner[at])]
            places.append(at)
            for text in np.unique(owner[at]):
                labels[text].add(label)
        places = np.sort(np.concatenate(places)) if places else np.empty(0, np.int64)
        cuts = np.searchsorted(places, firsts)
        some = np.diff(cuts) > 0
        first, last = np.full(n, -1), np.full(n, -1)
        first[some] = places[cuts[:-1][some]] - firsts[:-1][some]
        last[some] = places[cuts[1:][some] - 1] - firsts[:-1][some]

        for at in np.flatnonzero(np.isin(words[:-1] << 32 | words[1:], self.leads)):
            text = owner[at]
            if owner[at + 1] == text:
                begin = firsts[text]
                own = words[begin:firsts[text + 1]]
                for label, end in self.automaton.run(own, int(at - begin)).items():
                    matches[text].append({"label": label, "first_word": int(at - begin), "end_word": end})
        return pa.RecordBatch.from_arrays([
            rows.column("doc_id"), pa.array(counts, pa.int64()), pa.array(np.diff(cuts), pa.int64()),
            pa.array(first, pa.int64(), mask=~some), pa.array(last, pa.int64(), mask=~some),
            pa.array([sorted(found) for found in labels], pa.list_(pa.string())),
            pa.array(matches, pa.list_(_MATCH))], schema=_FOUND)


def scan_licenses(docs: DataFrame, phrases: dict[str, str], templates: Templates | None = None) -> DataFrame:
    """One row for each row of ``docs`` (``doc_id``, ``text``; other columns are ignored).

    ``n_words``; ``n_phrases``, the places of ``phrases`` (lower-case wording to label), with
    the first and the last of them as word numbers from 0 and ``phrase_labels``;
    ``matches``, every template match with its label, first word and end; ``labels``, both
    kinds of labels in order; ``score``, 1 if a template matches, 0.5 if only phrases
    stand in the text, else 0.

    A null or empty text has no words and no labels.  Repeated rows are scanned each on its
    own.  A text may name several licences.  An empty table gives an empty result.
    """
    templates = read_templates() if templates is None else templates

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scanner = _Scanner(templates, phrases)
        for rows in small_slices(batches):
            yield scanner.scan(rows)

    found = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        scan, from_arrow_schema(_FOUND))
    labels = F.array_sort(F.array_union("phrase_labels", F.transform("matches", lambda match: match["label"])))
    score = F.when(F.size("matches") > 0, 1.0).when(F.size("phrase_labels") > 0, 0.5).otherwise(0.0)
    return found.withColumns({"labels": labels, "score": score})
