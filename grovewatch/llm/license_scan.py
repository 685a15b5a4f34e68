"""License wording in texts, found with templates.

A template is the wording of a notice in a small markup: ``[words]`` may be
missing, ``{n}`` stands for up to n words of any kind (a name, a year), and all
other words are mandatory. The templates are compiled into one automaton over
words. It starts at every word of a text that can begin a template and accepts
where the mandatory words follow exactly.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from grovewatch.llm.textarrays import slices, text_buffer, word_hashes

#: ASCII characters that part words; all others than digits and letters.
BETWEEN = bytes(c for c in range(128) if not chr(c).isalnum())

#: Names by which texts refer to licenses.
MENTIONS = {"mit": "mit license", "apache": "apache license", "gpl": "general public license"}

#: Notices and opening clauses, as the licenses word them.
NOTICES = {
    "agpl-3.0": "gnu affero general public license [as published by the free software foundation] [either] version 3",
    "apache-2.0": "licensed under the apache license version 2 0 [the license you may not use this file except in compliance with the license]",
    "bsd": "redistribution and use in source and binary forms with or without modification are permitted provided that the following conditions are met",
    "cc-by-4.0": "licensed under [a] [the] [creative commons] [cc] [attribution] by 4 0",
    "cc-by-nc-4.0": "licensed under [a] [the] [creative commons] [cc] [attribution] by nc 4 0",
    "cc-by-sa-4.0": "licensed under [a] [the] [creative commons] [cc] [attribution] by sa 4 0",
    "copyright": "copyright [c] {12} all rights reserved",
    "gpl-2.0": "gnu general public license [as published by the free software foundation] [either] version 2",
    "gpl-3.0": "gnu general public license [as published by the free software foundation] [either] version 3",
    "isc": "permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted",
    "lgpl": "gnu lesser general public license",
    "mit-notice": "permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files [the software] to deal in the software without restriction",
    "mit-release": "under the [terms of the] mit license",
    "mpl-2.0": "subject to the terms of the mozilla public license v 2 0",
}


class Automaton:
    """A deterministic automaton over words that runs all templates at once.

    ``table[state, word]`` is the next state: 0 is dead, 1 the start. Word 0 is
    any word that no template names. Bit t of ``accepts[state]`` is set where
    template t may end.
    """

    def __init__(self, templates: tuple[str, ...]):
        self.steps: list[dict[str | None, set[int]]] = []
        self.skips: list[set[int]] = []
        begin, ends = self._place(), {}
        for t, template in enumerate(templates):
            tokens = re.findall(r"\[|\]|\{\d+\}|[^\s\[\]{}]+", template)
            first = self._place()
            self.skips[begin].add(first)
            ends[self._sequence(tokens, first)] = t
            if tokens:
                raise ValueError(f"']' without '[' in template: {template}")
        self.words = sorted({w for step in self.steps for w in step if w is not None})
        number = {w: i + 1 for i, w in enumerate(self.words)}
        start = self._closure({begin})
        if start & ends.keys():
            raise ValueError("a template needs at least one mandatory word")
        known, rows, accepts = {frozenset(): 0, start: 1}, [np.zeros(len(number) + 1, np.int32)], [0]
        todo = [start]
        for places in todo:
            accepts.append(sum(1 << ends[p] for p in places & ends.keys()))
            other = {q for p in places for q in self.steps[p].get(None, ())}
            moves = {0: other}
            for w in {w for p in places for w in self.steps[p] if w is not None}:
                moves[number[w]] = other | {q for p in places for q in self.steps[p].get(w, ())}
            row = np.zeros(len(number) + 1, np.int32)
            for w, reached in sorted(moves.items()):
                reached = self._closure(reached)
                if reached not in known:
                    known[reached] = len(known)
                    todo.append(reached)
                if w:
                    row[w] = known[reached]
                else:
                    row[:] = known[reached]
            rows.append(row)
        self.table, self.accepts = np.stack(rows), np.array(accepts, np.int64)

    def _place(self) -> int:
        self.steps.append({})
        self.skips.append(set())
        return len(self.steps) - 1

    def _sequence(self, tokens: list[str], at: int) -> int:
        """Add the tokens up to a closing bracket behind the place ``at``; the place where they end."""
        while tokens and tokens[0] != "]":
            token = tokens.pop(0)
            if token == "[":
                end = self._sequence(tokens, at)
                if not tokens:
                    raise ValueError("'[' without ']' in a template")
                tokens.pop(0)
                # A place of its own, so that nothing behind the brackets can lead back into them.
                after = self._place()
                self.skips[end].add(after)
                self.skips[at].add(after)
                at = after
            elif token.startswith("{"):
                after = self._place()
                for _ in range(int(token[1:-1])):
                    self.skips[at].add(after)
                    following = self._place()
                    self.steps[at].setdefault(None, set()).add(following)
                    at = following
                self.skips[at].add(after)
                at = after
            else:
                following = self._place()
                self.steps[at].setdefault(token, set()).add(following)
                at = following
        return at

    def _closure(self, places: set[int]) -> frozenset[int]:
        found, todo = set(places), list(places)
        while todo:
            for p in self.skips[todo.pop()] - found:
                found.add(p)
                todo.append(p)
        return frozenset(found)

    def find(self, words: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Template, first word and end of each match; ``ends`` is where the text of each word ends. The longest match from a word counts."""
        start = np.flatnonzero(self.table[1][words])
        state, at = self.table[1][words[start]], start + 1
        marks, firsts, lasts = [], [], []
        while len(start):
            done = self.accepts[state] != 0
            marks.append(self.accepts[state[done]])
            firsts.append(start[done])
            lasts.append(at[done])
            on = at < ends[start]
            start, state, at = start[on], state[on], at[on]
            state = self.table[state, words[at]]
            on = state != 0
            start, state, at = start[on], state[on], at[on] + 1
        if not marks:
            return (np.empty(0, np.int64),) * 3
        mark, first, last = (np.concatenate(x) for x in (marks, firsts, lasts))
        bits = [np.flatnonzero(mark >> t & 1) for t in range(63)]
        template, at = np.repeat(np.arange(63), [len(b) for b in bits]), np.concatenate(bits)
        order = np.lexsort((-last[at], template, first[at]))
        template, first, last = template[order], first[at][order], last[at][order]
        longest = np.ones(len(first), bool)
        longest[1:] = (np.diff(first) != 0) | (np.diff(template) != 0)
        return template[longest], first[longest], last[longest]


@lru_cache(maxsize=4)
def _compiled(templates: tuple[str, ...]) -> tuple[Automaton, np.ndarray, np.ndarray]:
    """The automaton, and the hashes of its words in order with their numbers."""
    automaton = Automaton(templates)
    hashes = word_hashes(pa.array(automaton.words, pa.string()), between=BETWEEN)[0]
    order = np.argsort(hashes)
    return automaton, hashes[order], order + 1


def _scan(labels: list[str], templates: tuple[str, ...]):
    names = pa.array(labels, pa.string())

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automaton, known, numbers = _compiled(templates)
        for batch in batches:
            for a, b in slices(text_buffer(batch.column(1))[1]):
                part = batch.slice(a, b - a)
                hashes, counts = word_hashes(part.column(1), lower=True, between=BETWEEN)
                at = np.minimum(np.searchsorted(known, hashes), len(known) - 1)
                words = np.where(known[at] == hashes, numbers[at], 0)
                after = np.cumsum(counts)
                template, first, last = automaton.find(words, np.repeat(after, counts))
                text = np.searchsorted(after, first, "right")
                # Each word counts once, however many matches cover it.
                depth = np.zeros(len(words) + 1, np.int64)
                np.add.at(depth, first, 1)
                np.add.at(depth, last, -1)
                inside = np.concatenate([[0], np.cumsum(np.cumsum(depth[:-1]) > 0)])
                covered = inside[after] - inside[after - counts]
                begin = (after - counts)[text]
                found = pa.StructArray.from_arrays([names.take(pa.array(template)), pa.array(first - begin), pa.array(last - begin)], ["label", "start", "end"])
                lists = pa.ListArray.from_arrays(pa.array(np.searchsorted(text, np.arange(b - a + 1)), pa.int32()), found)
                yield pa.RecordBatch.from_arrays([part.column(0), pa.array(counts), pa.array(covered), lists], ["doc_id", "n_words", "n_covered", "matches"])

    return scan


def license_matches(docs: DataFrame, templates: dict[str, str], doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """The places of each text where a template's wording stands.

    ``templates`` maps at most 63 labels to lower-case templates. Returns
    doc_id, n_words, n_covered (words inside matches) and matches (label, start,
    end; in words from 0, by start), one row for each row of ``docs``. Words are
    runs of letters, digits and characters beyond ASCII; A-Z equals a-z. Of
    several matches of one template from the same word the longest counts.
    Null and empty texts have no words. Repeated rows, null identifiers and other
    columns change nothing.
    """
    if not 0 < len(templates) < 64:
        raise ValueError("1 to 63 templates are possible")
    labels = list(templates)
    rows = docs.select(docs[doc_id].cast("long").alias("doc_id"), docs[text].cast("string").alias("text"))
    fields = "doc_id long, n_words long, n_covered long, matches array<struct<label string, start long, end long>>"
    return rows.mapInArrow(_scan(labels, tuple(templates[x] for x in labels)), fields)


def license_summary(docs: DataFrame) -> DataFrame:
    """License names and notices in each text.

    n_base counts the places of a license's name, first_word and last_word are
    the first and last of these; base_labels and labels list the names found,
    without and with notices; score is the share of words inside license wording.
    """
    found = license_matches(docs, MENTIONS | NOTICES)
    named = F.filter("matches", lambda m: m["label"].isin(*MENTIONS))
    joined = lambda places: F.array_join(F.array_sort(F.array_distinct(F.transform(places, lambda m: m["label"]))), ",")
    return found.select(
        "doc_id",
        "n_words",
        F.size(named).cast("long").alias("n_base"),
        F.array_min(F.transform(named, lambda m: m["start"])).alias("first_word"),
        F.array_max(F.transform(named, lambda m: m["start"])).alias("last_word"),
        joined(named).alias("base_labels"),
        joined(F.col("matches")).alias("labels"),
        F.when(F.col("n_words") > 0, F.col("n_covered") / F.col("n_words")).otherwise(0.0).alias("score"),
    )
