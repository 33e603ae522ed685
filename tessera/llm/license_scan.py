"""Find licence phrases and quoted licence templates in whole texts.

A generalised suffix automaton holds the word sequences of all templates and phrases. Each text
streams through it once, which gives at every word the longest run ending there that occurs in
some template (its matching statistics). Long runs of the same template are then chained in
order into spans, and a template counts as present when its spans cover enough of it. The templates are
short notices and the complete licence texts in ``licenses/``; of a complete text, a long quoted passage counts too.

The automaton's size depends on the templates alone, so it travels with the tasks. There is no
shuffle: every text is read by one task, whatever its length.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.llm.text import plain_words, text_bytes

# Short phrases that name a licence, with the label each one stands for.
PHRASES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}

# Notices that projects put in their files, by licence. Opening sentences of the public texts.
TEMPLATES = {
    "gpl-3.0": [
        "licensed under the GNU General Public License, version 3",
        "This program is free software: you can redistribute it and/or modify it under the terms of "
        "the GNU General Public License as published by the Free Software Foundation, either version "
        "3 of the License, or (at your option) any later version.",
    ],
    "apache-2.0": [
        "Licensed under the Apache License, Version 2.0",
        "you may not use this file except in compliance with the License. You may obtain a copy of "
        "the License at",
    ],
    "mit": [
        "Released under the MIT License",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software "
        "and associated documentation files (the \"Software\"), to deal in the Software without "
        "restriction",
    ],
    "bsd": [
        "Redistribution and use in source and binary forms, with or without modification, are "
        "permitted provided that the following conditions are met",
    ],
    "cc-by-4.0": ["licensed under CC BY 4.0", "Creative Commons Attribution 4.0 International License"],
    "cc-by-sa-4.0": ["licensed under CC BY-SA 4.0"],
    "cc-by-nc-4.0": ["licensed under CC BY-NC 4.0"],
    "all-rights-reserved": ["All rights reserved."],
}


def license_texts() -> dict[str, str]:
    """The complete licence texts, by licence."""
    return {path.stem: path.read_text("utf-8") for path in sorted((Path(__file__).parent / "licenses").glob("*.txt"))}


SCHEMA = ("doc_id long, n_words long, phrases array<struct<label:string,start:long>>, "
          "spans array<struct<label:string,start:long,end:long,coverage:double>>")


class SuffixAutomaton:
    """Suffix automaton over several word sequences, with the places each state stands for."""

    def __init__(self, sequences: Iterable[list[bytes]]):
        self.step: list[dict[int, int]] = [{}]
        self.link, self.length = [-1], [0]
        self.ids: dict[bytes, int] = {}
        self.places: list[list[tuple[int, int]]] = [[]]
        for number, words in enumerate(sequences):
            last = 0  # every sequence starts from the root, so no run crosses two of them
            for offset, word in enumerate(words):
                last = self._extend(last, self.ids.setdefault(word, len(self.ids)))
                self.places[last].append((number, offset))
        # Places belong to every suffix of a state: hand them up the suffix links, longest first.
        for state in sorted(range(1, len(self.link)), key=self.length.__getitem__, reverse=True):
            if self.link[state] > 0:
                self.places[self.link[state]] += self.places[state]

    def _state(self, length: int, step: dict[int, int], link: int) -> int:
        self.length.append(length)
        self.step.append(step)
        self.link.append(link)
        self.places.append([])
        return len(self.length) - 1

    def _split(self, source: int, word: int, target: int) -> int:
        """A copy of ``target`` for the shorter runs that reach it from ``source``."""
        copy = self._state(self.length[source] + 1, dict(self.step[target]), self.link[target])
        self.link[target] = copy
        while source >= 0 and self.step[source].get(word) == target:
            self.step[source][word] = copy
            source = self.link[source]
        return copy

    def _extend(self, last: int, word: int) -> int:
        known = self.step[last].get(word)
        if known is not None:  # an earlier sequence holds this run already
            return known if self.length[known] == self.length[last] + 1 else self._split(last, word, known)
        new = self._state(self.length[last] + 1, {}, 0)
        while last >= 0 and word not in self.step[last]:
            self.step[last][word] = new
            last = self.link[last]
        if last >= 0:
            target = self.step[last][word]
            self.link[new] = (target if self.length[target] == self.length[last] + 1
                              else self._split(last, word, target))
        return new

    def runs(self, words: list[bytes]) -> Iterator[tuple[int, int, int]]:
        """(position, state, length) of the longest known run ending at each matching word."""
        state = length = 0
        before, ids, step, link = -1, self.ids, self.step, self.link
        for position, word in [(i, ids[w]) for i, w in enumerate(words) if w in ids]:
            if position != before + 1:
                state = length = 0
            before = position
            while state and word not in step[state]:
                state = link[state]
                length = self.length[state]
            if word in step[state]:
                state, length = step[state][word], length + 1
                yield position, state, length


class LicenseScanner:
    """Phrases and template spans of one text at a time."""

    def __init__(self, phrases: dict[str, str], templates: dict[str, list[str]], texts: dict[str, str],
                 min_run: int, max_gap: int, min_coverage: float, min_passage: int):
        notices = [(label, plain_words(t.encode())) for label, texts in templates.items() for t in texts]
        named = [(label, plain_words(p.encode())) for p, label in phrases.items()]
        notices = [x for x in notices if x[1]]
        whole = [(label, plain_words(t.encode())) for label, t in texts.items()]
        self.sequences = notices + whole + [x for x in named if x[1]]
        self.first_text, self.first_phrase = len(notices), len(notices) + len(whole)
        self.min_passage = min_passage
        self.min_run, self.max_gap, self.min_coverage = min_run, max_gap, min_coverage
        self.automaton = SuffixAutomaton(words for _, words in self.sequences)
        # Per state, the phrases that end where it ends: its own and those of its shorter suffixes.
        self.endings: list[tuple[tuple[int, str], ...]] = [()] * len(self.automaton.link)
        for label, words in self.sequences[self.first_phrase:]:
            *_, (_, state, _) = self.automaton.runs(words)
            self.endings[state] += ((len(words), label),)
        for state in sorted(range(1, len(self.endings)), key=self.automaton.length.__getitem__):
            self.endings[state] += self.endings[self.automaton.link[state]]

    def scan(self, words: list[bytes]) -> tuple[list[dict], list[dict]]:
        phrases, ended, last = [], [], None
        for position, state, length in self.automaton.runs(words):
            for size, label in self.endings[state]:
                if size <= length:
                    phrases.append({"label": label, "start": position - size + 1})
            if last and (position, length) != (last[0] + 1, last[2] + 1):
                ended.append(last)
            last = (position, state, length)
        if last:
            ended.append(last)
        return phrases, self._chain([x for x in ended if x[2] >= self.min_run])

    def _chain(self, runs: list[tuple[int, int, int]]) -> list[dict]:
        """Chain runs of a template that keep its order; return the spans that cover enough of it."""
        spans: list[dict] = []
        open_chains: dict[int, list[list[int]]] = {}
        for end, state, length in runs:
            for number, at in dict.fromkeys(self.automaton.places[state]):
                if number >= self.first_phrase:
                    continue
                start, offset = end - length + 1, at - length + 1
                chains = open_chains.setdefault(number, [])
                chains[:] = [c for c in chains if start - c[1] <= self.max_gap or self._close(number, c, spans)]
                # In a complete text the same few words stand in many places: only those near the chain's end go on with it.
                fitting = [c for c in chains if c[1] < end and c[2] < at
                           and (number < self.first_text or offset - c[2] <= self.max_gap)]
                # A chain is [first word, last word, last template word, covered template words].
                best = max(fitting, key=lambda c: c[3], default=None)
                covered = length if best is None else min(length, end - best[1], at - best[2])
                if best is None or offset == 0 and start > best[1]:
                    chains.append([start, end, at, length])
                else:
                    best[1:] = [end, at, best[3] + covered]
        for number, chains in open_chains.items():
            for chain in chains:
                self._close(number, chain, spans)
        # Licences share passages: one inside a longer span of another licence says nothing of its own.
        spans = [s for s in spans if not s["passage"] or not any(
            o["start"] <= s["start"] and s["end"] <= o["end"] and o["words"] > s["words"] for o in spans)]
        return sorted(({k: s[k] for k in ("label", "start", "end", "coverage")} for s in spans),
                      key=lambda s: (s["start"], s["end"], s["label"]))

    def _close(self, number: int, chain: list[int], spans: list[dict]) -> bool:
        label, words = self.sequences[number]
        coverage = chain[3] / len(words)
        passage = number >= self.first_text
        if coverage >= self.min_coverage or passage and chain[3] >= self.min_passage:
            spans.append({"label": label, "start": chain[0], "end": chain[1], "coverage": min(1.0, coverage),
                          "words": chain[3], "passage": passage})
        return False


def scan_licenses(docs: DataFrame, phrases: dict[str, str] = PHRASES,
                  templates: dict[str, list[str]] = TEMPLATES, min_run: int = 3, max_gap: int = 12,
                  min_coverage: float = 0.8, texts: dict[str, str] | None = None, min_passage: int = 20) -> DataFrame:
    """Licence phrases and template spans of every document (``doc_id``, ``text``).

    Returns ``doc_id, n_words, phrases, spans``, one row per input row. ``phrases`` lists every place
    where a phrase's words stand consecutively; ``spans`` lists word ranges (both ends included) that
    cover at least ``min_coverage`` of a template, built from runs of ``min_run`` or more words that
    are at most ``max_gap`` words apart. Of the complete licence ``texts`` (those of the package by default), passages
    of ``min_passage`` covered words are listed too; ``coverage`` is their share of the whole text. A null or empty text has no words and empty lists. Repeated
    rows each get their own result; columns other than the two named are ignored.
    """
    scanner = LicenseScanner(phrases, templates, license_texts() if texts is None else texts,
                             min_run, max_gap, min_coverage, min_passage)
    phrase_type = pa.list_(pa.struct([("label", pa.string()), ("start", pa.int64())]))
    span_type = pa.list_(pa.struct([("label", pa.string()), ("start", pa.int64()), ("end", pa.int64()),
                                    ("coverage", pa.float64())]))

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts, found, spans = [], [], []
            for data in batch.column(1):
                words = plain_words(data.as_py())
                one, other = scanner.scan(words)
                counts.append(len(words))
                found.append(one)
                spans.append(other)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(counts, pa.int64()), pa.array(found, phrase_type),
                 pa.array(spans, span_type)], ["doc_id", "n_words", "phrases", "spans"])

    return docs.select(F.col("doc_id").cast("long"), text_bytes(F.col("text"))).mapInArrow(scan, SCHEMA)
