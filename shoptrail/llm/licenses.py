"""Licence texts and notices in documents, by templates with optional and replaceable parts.

A template is licence wording with markup: what stands between <<beginOptional>> and
<<endOptional>> may be missing, and <<var;words=A-B>> stands for any A to B words, such as a
copyright holder.  Each template is compiled to an automaton over words; a place in a
text matches if the automaton gets through, so all mandatory wording must be there
exactly, and only case, white space and punctuation may differ.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoptrail.llm.words import letter_words

# Phrases that alone name a licence.
PHRASES = {
    "gpl": "gnu general public license",
    "apache": "apache license",
    "cc-by": "cc by",
    "mit": "mit license",
}

WARRANTY = """
the software is provided as is without warranty of any kind express or implied including but not
limited to the warranties of merchantability fitness for a particular purpose and noninfringement
"""
BSD = """
redistribution and use in source and binary forms with or without modification are permitted
provided that the following conditions are met <<beginOptional>>1<<endOptional>> redistributions of
source code must retain the above copyright notice this list of conditions and the following
disclaimer <<beginOptional>>2<<endOptional>> redistributions in binary form must reproduce the above
copyright notice this list of conditions and the following disclaimer in the documentation and or
other materials provided with the distribution
"""
TEMPLATES = {
    "mit-text": """
        permission is hereby granted free of charge to any person obtaining a copy of this software and
        associated documentation files the software to deal in the software without restriction including
        without limitation the rights to use copy modify merge publish distribute sublicense and or sell
        copies of the software and to permit persons to whom the software is furnished to do so subject to
        the following conditions the above copyright notice and this permission notice
        <<beginOptional>>including the next paragraph<<endOptional>> shall be included in all copies or
        substantial portions of the software """ + WARRANTY,
    "isc-text": """
        permission to use copy modify and or distribute this software for any purpose with or without fee is
        hereby granted provided that the above copyright notice and this permission notice appear in all copies
    """,
    "bsd-2-clause-text": BSD + " this software is provided by <<var;words=1-20>> as is",
    "bsd-3-clause-text": BSD + """ <<beginOptional>>3<<endOptional>> neither the name of
        <<var;words=1-20>> may be used to endorse or promote products derived from this software
        without specific prior written permission""",
    "mit-notice": """
        <<beginOptional>>released<<endOptional>> <<beginOptional>>licensed<<endOptional>> under the
        <<beginOptional>>terms of the<<endOptional>> mit license""",
    "apache-2.0-notice": """
        licensed under the apache license <<beginOptional>>version<<endOptional>> 2 0
        <<beginOptional>>the license you may not use this file except in compliance with the
        license<<endOptional>>""",
    "gpl-3.0-notice": """
        under the <<beginOptional>>terms of the<<endOptional>> gnu general public license
        <<beginOptional>>as published by the free software foundation either<<endOptional>> version 3""",
    "gpl-2.0-notice": """
        under the <<beginOptional>>terms of the<<endOptional>> gnu general public license
        <<beginOptional>>as published by the free software foundation either<<endOptional>> version 2""",
    "cc-by-notice": "under <<beginOptional>>a<<endOptional>> <<beginOptional>>the<<endOptional>> cc by 4 0",
    "cc-by-nc-notice": "under <<beginOptional>>a<<endOptional>> <<beginOptional>>the<<endOptional>> cc by nc 4 0",
}


class Automaton:
    """A template as states: ``steps[s]`` is the word that leads on from s (None: any),
    ``skips[s]`` are states reached from s without a word."""

    def __init__(self, template: str):
        self.steps: list[bytes | None] = []
        self.skips: dict[int, list[int]] = {}
        self.needed: set[bytes] = set()
        optional = []
        for part in re.split(r"(<<[^>]*>>)", template):
            if part == "<<beginOptional>>":
                optional.append(len(self.steps))
            elif part == "<<endOptional>>":
                self.skips.setdefault(optional.pop(), []).append(len(self.steps))
            elif span := re.fullmatch(r"<<var;words=(\d+)-(\d+)>>", part):
                least, most = map(int, span.groups())
                begin = len(self.steps)
                self.steps += [None] * most
                for state in range(begin + least, begin + most):
                    self.skips.setdefault(state, []).append(begin + most)
            else:
                words = letter_words(part.encode())
                self.steps += words
                if not optional:
                    self.needed.update(words)
        self.starts = {self.steps[s] for s in self._open([0])}

    def _open(self, states) -> set[int]:
        """The states with those reached from them without a word."""
        found, left = set(states), list(states)
        while left:
            for state in self.skips.get(left.pop(), ()):
                if state not in found:
                    found.add(state)
                    left.append(state)
        return found

    def match(self, words: list[bytes], at: int) -> int | None:
        """End of the longest match that begins at a word."""
        states, end = self._open([0]), None
        for position in range(at, len(words) + 1):
            if len(self.steps) in states:
                end = position
            if position == len(words):
                break
            word = words[position]
            states = self._open([s + 1 for s in states
                                 if s < len(self.steps) and self.steps[s] in (None, word)])
            if not states:
                break
        return end


def scan(words: list[bytes], phrases: dict[str, list[bytes]], automata: dict[str, Automaton]):
    """Places of phrases (start, label) and matches of templates (start, end, label)."""
    present = set(words)
    first = {}
    for label, phrase in phrases.items():
        if present.issuperset(phrase):
            first.setdefault(phrase[0], []).append((label, phrase, None))
    for label, automaton in automata.items():
        if present.issuperset(automaton.needed):
            for word in automaton.starts:
                first.setdefault(word, []).append((label, None, automaton))
    places, matches = [], []
    if first:
        for at, word in enumerate(words):
            for label, phrase, automaton in first.get(word, ()):
                if phrase:
                    if words[at:at + len(phrase)] == phrase:
                        places.append((at, label))
                elif (end := automaton.match(words, at)) is not None:
                    matches.append((at, end, label))
    return places, matches


def license_matches(docs: DataFrame, phrases: dict[str, str] = PHRASES, templates: dict[str, str] = TEMPLATES) -> DataFrame:
    """One row per document: ``doc_id``, ``n_words``, ``places`` (``start`` word and
    ``label`` of every phrase) and ``matches`` (``start``, ``end`` and ``label`` of every
    place where a template matches, the longest match from each start).

    Null and empty texts have no words and no matches; rows repeated in the table are
    scanned one by one.
    """
    phrases = {label: letter_words(phrase.encode()) for label, phrase in phrases.items()}
    automata = {label: Automaton(template) for label, template in templates.items()}
    place = pa.list_(pa.struct([("start", pa.int64()), ("label", pa.string())]))
    match = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64()), ("label", pa.string())]))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts, places, matches = [], [], []
            for text in batch.column(1):
                words = letter_words(text.as_py())
                found, matched = scan(words, phrases, automata)
                counts.append(len(words))
                places.append([{"start": s, "label": label} for s, label in found])
                matches.append([{"start": s, "end": e, "label": label} for s, e, label in matched])
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(counts, pa.int64()), pa.array(places, place), pa.array(matches, match)],
                ["doc_id", "n_words", "places", "matches"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("binary").alias("text")).mapInArrow(
        search, "doc_id long, n_words long, places array<struct<start:long,label:string>>, "
                "matches array<struct<start:long,end:long,label:string>>")


def license_report(docs: DataFrame) -> DataFrame:
    """``license_matches`` as one flat row per document: ``n_base``, ``first_word``,
    ``last_word`` and ``base_labels`` of the phrases, ``labels`` of phrases and templates,
    and ``score``: 1 where a template matches, 0.5 where only a phrase stands, else 0."""
    found = license_matches(docs)
    base, more = F.col("places.label"), F.col("matches.label")
    listed = lambda labels: F.array_join(F.array_sort(F.array_distinct(labels)), ",")
    return found.select(
        "doc_id", "n_words", F.size("places").cast("long").alias("n_base"),
        F.array_min("places.start").alias("first_word"), F.array_max("places.start").alias("last_word"),
        listed(base).alias("base_labels"), listed(F.concat(base, more)).alias("labels"),
        F.when(F.size("matches") > 0, 1.0).when(F.size("places") > 0, 0.5).otherwise(0.0).alias("score"))
