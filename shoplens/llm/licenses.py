"""License scans: phrases that name a license, and templates of license texts.

Templates mark optional parts with ``[[ ]]`` and replaceable ones with ``{{n}}``, which stands for
up to ``n`` words. Each is compiled to an automaton over words. A text matches only when all
mandatory words stand in it exactly and in order; case and punctuation do not count.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from . import common

PHRASES = {"gnu general public license": "gpl", "apache license": "apache", "cc by": "cc-by", "mit license": "mit"}

TEMPLATES = {
    "apache-2.0": "Licensed under the Apache License, Version 2.0 [[(the \"License\")]]",
    "apache-notice": """you may not use this file except in compliance with the License. You may obtain a copy of the License at
        [[http://www.apache.org/licenses/LICENSE-2.0]] [[https://www.apache.org/licenses/LICENSE-2.0]] Unless required by applicable
        law or agreed to in writing, software distributed under the License is distributed on an "AS IS" BASIS, WITHOUT
        WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License for the specific language governing
        permissions and limitations under the License.""",
    "gpl-3.0": "[[This work is]] licensed under the GNU General Public License, version 3",
    "gpl-2.0": "[[This work is]] licensed under the GNU General Public License, version 2",
    "gpl-notice": "you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation; either version {{2}} of the License, or (at your option) any later version",
    "cc-by-4.0": "licensed under [[a]] [[Creative Commons]] CC BY 4.0",
    "cc-by-nc-4.0": "licensed under [[a]] [[Creative Commons]] CC BY-NC 4.0",
    "cc-by-sa-4.0": "licensed under [[a]] [[Creative Commons]] CC BY-SA 4.0",
    "mit-notice": "[[Released]] under the [[terms of the]] MIT License",
    "mit-text": """Permission is hereby granted, free of charge, to any person obtaining a copy of {{6}} and
        associated documentation files (the "Software"), to deal in the Software without restriction, including without
        limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the
        Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions:
        The above copyright notice and this permission notice [[(including the next paragraph)]] shall be included in
        all copies or substantial portions of the Software.""",
    "isc-text": """Permission to use, copy, modify, and[[/or]] distribute this software for any purpose with or without
        fee is hereby granted, provided that the above copyright notice and this permission notice appear in all copies.""",
    "bsd-text": """Redistribution and use in source and binary forms, with or without modification, are permitted
        provided that the following conditions are met: [[1.]] Redistributions of source code must retain the above
        copyright notice, this list of conditions and the following disclaimer. [[2.]] Redistributions in binary form
        must reproduce the above copyright notice, this list of conditions and the following disclaimer in the
        documentation and/or other materials provided with the distribution.""",
    "isc-text": """Permission to use, copy, modify, and[[/or]] distribute this software for any purpose with or without fee is
        hereby granted, provided that the above copyright notice and this permission notice appear in all copies.""",
    "zlib-text": """Permission is granted to anyone to use this software for any purpose, including commercial applications, and
        to alter it and redistribute it freely, subject to the following restrictions: [[1.]] The origin of this software must
        not be misrepresented; you must not claim that you wrote the original software.""",
    "mpl-2.0": """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not
        distributed with this file, You can obtain one at""",
    "unlicense-text": """This is free and unencumbered software released into the public domain. Anyone is free to copy, modify,
        publish, use, compile, sell, or distribute this software, either in source code form or as a compiled binary, for any
        purpose, commercial or non-commercial, and by any means.""",
}

#: A-Z become lower case; other ASCII characters than digits and letters become spaces.
_FOLD = bytes(i + 32 if 65 <= i <= 90 else i if i >= 128 or 48 <= i <= 57 or 97 <= i <= 122 else 32 for i in range(256))


def license_words(text: str | None) -> list[bytes]:
    return (text or "").encode("utf-8", "surrogatepass").translate(_FOLD).split()


class Automaton:
    """A template as states that read words; a state may also be left without reading one."""

    def __init__(self, template: str):
        self.reads: dict[int, tuple[bytes | None, int]] = {}
        self.skips: dict[int, list[int]] = defaultdict(list)
        state, opened = 0, []
        for part in re.findall(r"\[\[|\]\]|\{\{\d+\}\}|(?:(?!\[\[|\]\]|\{\{).)+", template, re.S):
            if part == "[[":
                opened.append(state)
            elif part == "]]":
                self.skips[opened.pop()].append(state)
            elif part.startswith("{{"):
                end = state + int(part[2:-2])
                for at in range(state, end):
                    self.reads[at] = (None, at + 1)
                    self.skips[at].append(end)
                state = end
            else:
                for word in license_words(part):
                    self.reads[state] = (word, state + 1)
                    state += 1
        self.end = state
        self.start = self._closure({0})
        self.first = {self.reads[s][0] for s in self.start}

    def _closure(self, states: set[int]) -> frozenset[int]:
        todo, seen = list(states), set(states)
        while todo:
            for to in self.skips.get(todo.pop(), ()):
                if to not in seen:
                    seen.add(to)
                    todo.append(to)
        return frozenset(seen)

    def accepts(self, words: list[bytes], at: int) -> bool:
        """Whether a match begins at word ``at``."""
        states = self.start
        while states and self.end not in states:
            if at >= len(words):
                return False
            word, at = words[at], at + 1
            states = self._closure({to for read, to in (self.reads[s] for s in states) if read is None or read == word})
        return bool(states)


#: Every template needs one of these words, so other texts are not tried.
AUTOMATA = {name: Automaton(text) for name, text in TEMPLATES.items()}
_RARE = re.compile(rb" (?:license|licensed|permission|redistribution|unencumbered) ")


def scan(text: str | None) -> tuple[int, int, int | None, int | None, str, str, float]:
    """Word count, phrase places, first and last place, phrase labels, all labels, score."""
    words = license_words(text)
    joined = b" " + b" ".join(words) + b" "
    places, base = [], set()
    for phrase, label in PHRASES.items():
        wanted = f" {phrase} ".encode()
        word, counted, at = -1, 0, joined.find(wanted)
        while at >= 0:
            word += joined.count(b" ", counted, at + 1)
            places.append(word)
            base.add(label)
            counted, at = at + 1, joined.find(wanted, at + 1)
    found = set()
    if _RARE.search(joined):
        starts = defaultdict(list)
        for name, automaton in AUTOMATA.items():
            for word in automaton.first:
                starts[word].append(name)
        for i, word in enumerate(words):
            for name in starts.get(word, ()):
                if name not in found and AUTOMATA[name].accepts(words, i):
                    found.add(name)
    score = 1.0 if found else 0.5 if base else 0.0
    return len(words), len(places), min(places, default=None), max(places, default=None), ",".join(sorted(base)), ",".join(sorted(base | found)), score


SCHEMA = "n_words long, n_base long, first_word long, last_word long, base_labels string, labels string, score double"


def scan_licenses(documents: DataFrame) -> DataFrame:
    """``doc_id`` with what ``scan`` finds in each text.

    ``score`` is 1 when a template matches, 0.5 when only a phrase does, else 0. Null and empty
    texts have no words and no labels. Other columns are ignored.
    """
    names = [x.split()[0] for x in SCHEMA.split(", ")]
    kinds = [pa.int64()] * 4 + [pa.string()] * 2 + [pa.float64()]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = list(zip(*map(scan, batch.column("text").to_pylist()))) or [()] * len(kinds)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *map(pa.array, found, kinds)], ["doc_id", *names])

    return documents.select("doc_id", "text").mapInArrow(run, f"doc_id long, {SCHEMA}")


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: the licenses it names or quotes, and where."""
    return scan_licenses(common.table(spark, folder, "documents"))
