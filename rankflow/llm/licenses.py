"""Licence notices in texts, by matching statistics against known templates.

A generalised suffix automaton holds every word run of every template. A text
streams through it and keeps, at each word, the longest run ending there that
some template has. Long runs are chained in template order, so a notice with
changed names, years or line marks still covers most of its template. Short
phrases that name a licence are read off the same automaton.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from rankflow.llm.phrases import Vocabulary, known_runs
from rankflow.llm.words import ALPHANUMERIC, Words, hash_words, slices

#: Phrases that name a licence by themselves, and their labels.
PHRASES = {"cc by": "cc-by", "general public license": "gpl", "all rights reserved": "reserved"}

#: Notices that projects put in their files, by label.
TEMPLATES = {
    "mit": """Permission is hereby granted, free of charge, to any person obtaining a copy of this software
        and associated documentation files (the "Software"), to deal in the Software without restriction,
        including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense,
        and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so,
        subject to the following conditions: The above copyright notice and this permission notice shall be
        included in all copies or substantial portions of the Software.""",
    "apache-2.0": """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file
        except in compliance with the License. You may obtain a copy of the License at
        http://www.apache.org/licenses/LICENSE-2.0 Unless required by applicable law or agreed to in writing,
        software distributed under the License is distributed on an "AS IS" BASIS, WITHOUT WARRANTIES OR
        CONDITIONS OF ANY KIND, either express or implied. See the License for the specific language governing
        permissions and limitations under the License.""",
    "bsd": """Redistribution and use in source and binary forms, with or without modification, are permitted
        provided that the following conditions are met: Redistributions of source code must retain the above
        copyright notice, this list of conditions and the following disclaimer. Redistributions in binary form
        must reproduce the above copyright notice, this list of conditions and the following disclaimer in the
        documentation and/or other materials provided with the distribution.""",
    "isc": """Permission to use, copy, modify, and/or distribute this software for any purpose with or without
        fee is hereby granted, provided that the above copyright notice and this permission notice appear in
        all copies.""",
    "gpl": """This program is free software: you can redistribute it and/or modify it under the terms of the GNU
        General Public License as published by the Free Software Foundation, either version 3 of the License,
        or (at your option) any later version.""",
    "mpl-2.0": """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy
        of the MPL was not distributed with this file, You can obtain one at http://mozilla.org/MPL/2.0/.""",
    "cc-by": """This work is licensed under the Creative Commons Attribution 4.0 International License.""",
}

#: A run of so many words counts towards a template; runs chain over gaps up to GAP words.
LONG, GAP = 5, 40
#: A template covered by so large a share gives its label.
COVERED = 0.6


class SuffixAutomaton:
    """All runs of the given sequences of numbers.

    State 0 is the empty run. after: transitions; up: the state of the longest
    suffix that occurs in more places; size: length of a state's longest run;
    ends: for each sequence that has the run, where it first ends.
    """

    def __init__(self, sequences: list[list[int]]):
        self.after: list[dict[int, int]] = [{}]
        self.up, self.size, self.ends = [-1], [0], [{}]
        for number, sequence in enumerate(sequences):
            state = 0
            for at, symbol in enumerate(sequence):
                state = self._grow(state, symbol)
                self.ends[state].setdefault(number, at + 1)
        for state in sorted(range(1, len(self.up)), key=self.size.__getitem__, reverse=True):
            for number, end in self.ends[state].items():
                above = self.ends[self.up[state]]
                above[number] = min(above.get(number, end), end)

    def _state(self, size: int, after: dict[int, int], up: int) -> int:
        self.after.append(after)
        self.up.append(up)
        self.size.append(size)
        self.ends.append({})
        return len(self.up) - 1

    def _exact(self, source: int, symbol: int) -> int:
        """The target of a transition, split off if it also holds longer runs."""
        target = self.after[source][symbol]
        if self.size[target] == self.size[source] + 1:
            return target
        part = self._state(self.size[source] + 1, dict(self.after[target]), self.up[target])
        self.up[target] = part
        while source >= 0 and self.after[source].get(symbol) == target:
            self.after[source][symbol] = part
            source = self.up[source]
        return part

    def _grow(self, last: int, symbol: int) -> int:
        if symbol in self.after[last]:
            return self._exact(last, symbol)
        new = self._state(self.size[last] + 1, {}, 0)
        while last >= 0 and symbol not in self.after[last]:
            self.after[last][symbol] = new
            last = self.up[last]
        if last >= 0:
            self.up[new] = self._exact(last, symbol)
        return new

    def stream(self, symbols: list[int]):
        """At each symbol, the state and length of the longest run that ends there."""
        state = length = 0
        for symbol in symbols:
            while state and symbol not in self.after[state]:
                state = self.up[state]
                length = self.size[state]
            if symbol in self.after[state]:
                state = self.after[state][symbol]
                length += 1
            yield state, length


class Licenses:
    """The templates and phrases to scan for."""

    def __init__(self, templates: dict[str, str], phrases: dict[str, str]):
        self.labels = [*templates, *phrases.values()]
        hashed = hash_words([*templates.values(), *phrases], ALPHANUMERIC)
        self.words = Vocabulary(hashed)
        sequences = [self.words.numbers(h).tolist() for h in hashed]
        self.lengths = [len(s) for s in sequences]
        self.first_phrase = len(templates)
        self.least = min(LONG, *self.lengths)
        self.automaton = SuffixAutomaton(sequences)
        # For each state, the phrases that its longest run ends with.
        self.named: list[list[int]] = [[] for _ in self.automaton.up]
        at = {list(self.automaton.stream(s))[-1][0]: i for i, s in enumerate(sequences) if i >= self.first_phrase}
        for state in sorted(range(1, len(self.named)), key=self.automaton.size.__getitem__):
            own = [at[state]] if state in at else []
            self.named[state] = own + self.named[self.automaton.up[state]]

    def scan(self, symbols: list[int]) -> tuple[list[tuple[int, int]], list[tuple[int, int, int, int]]]:
        """The phrases in a run of known words, and its long template matches.

        Phrases as (start, which); matches as (start, end, template, start in
        the template).
        """
        named, matches = [], []
        before = (0, 0)
        for at, (state, length) in enumerate([*self.automaton.stream(symbols), (0, 0)]):
            for phrase in self.named[state]:
                if length >= self.lengths[phrase]:
                    named.append((at + 1 - self.lengths[phrase], phrase))
            ended, run = before
            if run >= LONG and length <= run:
                for template, end in self.automaton.ends[ended].items():
                    if template < self.first_phrase:
                        matches.append((at - run, at, template, end - run))
            before = (state, length)
        return named, matches


class _Chains:
    """The best cover of each template by matches in order."""

    def __init__(self, lengths: list[int]):
        self.lengths, self.open, self.best = lengths, {}, {}

    def add(self, start: int, end: int, template: int, at: int) -> None:
        """Add the match of words start to end with the template from word `at` on.

        A match goes on with the open chain if it is near and has words behind
        it in the template. Otherwise it begins a new chain, or is left out if
        it is near and shorter than what the open chain covers.
        """
        size = end - start
        text_end, template_end, covered = self.open.get(template, (start, at, 0))
        near, counted = start - text_end <= GAP, max(text_end - start, template_end - at, 0)
        if near and counted < size:
            covered += size - counted
        elif near and size < covered:
            return
        else:
            covered = size
        self.open[template] = (end, at + size, covered)
        self.best[template] = max(self.best.get(template, 0.0), covered / self.lengths[template])


COLUMNS = "doc_id long, n_words long, n_base long, first_word long, last_word long, base_labels string, labels string, score double"


def scan_licenses(docs: DataFrame, templates: dict[str, str] | None = None, phrases: dict[str, str] | None = None) -> DataFrame:
    """The licence phrases and notices in every document.

    docs: doc_id and text; other columns are left aside. Words are runs of
    letters, digits and non-ASCII characters, and A-Z count as lower case.

    Returns doc_id, n_words, n_base (places of the phrases), first_word and
    last_word (smallest and largest of their starts, null without any),
    base_labels (of the phrases), labels (also of the templates) and score,
    the largest share of a template or phrase that the text covers, 0 to 1.
    Labels are distinct, sorted and joined by commas. A null text counts as
    empty, repeated rows keep their own results, an empty table gives no rows.
    """
    known = Licenses(templates or TEMPLATES, phrases or PHRASES)

    def scan(batches):
        for batch in slices(batches):
            words = Words(batch.column("text"), ALPHANUMERIC)
            numbers = known.words.numbers(words.hash)
            at, run = known_runs(numbers, words.row, known.least)
            edges = np.append(np.flatnonzero(np.diff(run, prepend=-1)), len(run))
            found: dict[int, tuple[list, _Chains]] = {}
            symbols, starts = numbers[at].tolist(), at[edges[:-1]]
            rows = words.row[starts]
            firsts = (starts - words.rows[rows]).tolist()
            for row, first, a, b in zip(rows.tolist(), firsts, edges[:-1].tolist(), edges[1:].tolist(), strict=True):
                named, matches = known.scan(symbols[a:b])
                if named or matches:
                    places, chains = found.setdefault(row, ([], _Chains(known.lengths)))
                    places += [(first + start, phrase) for start, phrase in named]
                    for start, end, template, place in matches:
                        chains.add(first + start, first + end, template, place)
            out = []
            for row, count in enumerate(words.counts.tolist()):
                places, chains = found.get(row, ([], None))
                cover = chains.best if chains else {}
                base = {known.labels[p] for _, p in places}
                more = {known.labels[t] for t, share in cover.items() if share >= COVERED}
                begun = [start for start, _ in places]
                score = 1.0 if places else min(max(cover.values(), default=0.0), 1.0)
                out.append((count, len(places), min(begun, default=None), max(begun, default=None), ",".join(sorted(base)), ",".join(sorted(base | more)), score))
            kinds = [pa.int64()] * 4 + [pa.string()] * 2 + [pa.float64()]
            columns = [pa.array(c, kind) for c, kind in zip(zip(*out, strict=True), kinds, strict=True)]
            names = [c.split()[0] for c in COLUMNS.split(", ")]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *columns], names)

    return docs.selectExpr("cast(doc_id as long) doc_id", "text").mapInArrow(scan, COLUMNS)
