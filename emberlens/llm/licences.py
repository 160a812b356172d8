"""Licence statements in documents, by Dice coefficient over word bigrams.

Texts and templates are lower-cased words without punctuation, so comment marks and
line breaks don't matter. A passage is any run of words that starts and ends with a
word pair of a template; it states the licence if the Dice coefficient of its word pairs
and the template's, repeats counted, is high enough, and it holds all numbers of the
template, since versions of a licence differ in nothing else. Sizes alone rule out most
passages: two collections can't be more alike than their sizes allow.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections import Counter, defaultdict
from collections.abc import Callable, Iterable, Iterator, Mapping
from functools import partial
from math import ceil, floor
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from emberlens.llm.tables import read_table

DICE = 0.8
#: Common notices and the texts of short licences, by SPDX identifier.
TEMPLATES = {
    "MIT": (
        "Released under the MIT License.",
        "Licensed under the MIT License.",
        "This project is licensed under the terms of the MIT license.",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the \"Software\"), to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions:",
    ),
    "Apache-2.0": (
        "Licensed under the Apache License, Version 2.0.",
        "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in compliance with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0",
    ),
    "GPL-3.0": (
        "This work is licensed under the GNU General Public License, version 3.",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version.",
        "GNU GENERAL PUBLIC LICENSE Version 3, 29 June 2007",
    ),
    "GPL-2.0": (
        "This work is licensed under the GNU General Public License, version 2.",
        "This program is free software; you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation; either version 2 of the License, or (at your option) any later version.",
        "GNU GENERAL PUBLIC LICENSE Version 2, June 1991",
    ),
    "LGPL-3.0": (
        "This work is licensed under the GNU Lesser General Public License, version 3.",
        "GNU LESSER GENERAL PUBLIC LICENSE Version 3, 29 June 2007",
    ),
    "AGPL-3.0": (
        "This work is licensed under the GNU Affero General Public License, version 3.",
        "GNU AFFERO GENERAL PUBLIC LICENSE Version 3, 19 November 2007",
    ),
    "MPL-2.0": ("This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",),
    "BSD-2-Clause": (
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met: Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer. Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following disclaimer in the documentation and/or other materials provided with the distribution.",
    ),
    "BSD-3-Clause": (
        "Use of this source code is governed by a BSD-style license that can be found in the LICENSE file.",
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met: Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer. Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following disclaimer in the documentation and/or other materials provided with the distribution. Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products derived from this software without specific prior written permission.",
    ),
    "ISC": (
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, provided that the above copyright notice and this permission notice appear in all copies.",
    ),
    "Unlicense": ("This is free and unencumbered software released into the public domain.",),
}
_CREATIVE_COMMONS = {
    "BY": "Attribution",
    "BY-SA": "Attribution-ShareAlike",
    "BY-NC": "Attribution-NonCommercial",
    "BY-ND": "Attribution-NoDerivatives",
    "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
    "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives",
}
TEMPLATES |= {
    f"CC-{code}-4.0": (f"Licensed under CC {code} 4.0.", f"This work is licensed under a Creative Commons {name} 4.0 International License.")
    for code, name in _CREATIVE_COMMONS.items()
}
_WORD = re.compile(r"[^\W_]+")


def normalised(text: str) -> list[str]:
    """The lower-cased words of a text, one for each match of the word pattern."""
    found = _WORD.findall(text)
    return " ".join(found).lower().split(" ") if found else []


class Passage(NamedTuple):
    """A run of word pairs, both ends included, that is like a template."""

    first: int
    last: int
    shared: int
    dice: float
    licence: str


def _apart(passages: Iterable[Passage], rank: Callable[[Passage], tuple]) -> list[Passage]:
    """Passages in order of ``rank`` without those that overlap an earlier one."""
    taken: list[tuple[int, int]] = []
    out = []
    for x in sorted(passages, key=rank):
        at = bisect_left(taken, (x.first,))
        if (at == 0 or taken[at - 1][1] < x.first) and (at == len(taken) or taken[at][0] > x.last):
            taken.insert(at, (x.first, x.last))
            out.append(x)
    return out


class Template:
    """The word pairs of one template and the sizes of passages that can be like it."""

    def __init__(self, licence: str, text: str, dice: float) -> None:
        words = normalised(text)
        self.licence, self.dice = licence, dice
        self.pairs = Counter(zip(words, words[1:]))
        self.size = len(words) - 1
        self.numbers = {w for w in words if w.isdigit()}
        self.fewest_shared = ceil(self.size * dice / (2 - dice) - 1e-9)
        self.longest = floor(self.size * (2 - dice) / dice + 1e-9)

    def passages(self, words: list[str], hits: list[int]) -> list[Passage]:
        """The most similar passages that don't overlap; ``hits`` are the places of the template's pairs."""
        near = [a for a in range(len(hits) - self.fewest_shared + 1) if hits[a + self.fewest_shared - 1] - hits[a] < self.longest]
        if not near:
            return []
        places = [[i for i, w in enumerate(words) if w == number] for number in self.numbers]
        found, settled = [], -1
        for a in near:
            first, best = hits[a], None
            # Nothing that starts inside an exact copy is more similar than the copy.
            if first <= settled:
                continue
            nexts = [p[at] if (at := bisect_left(p, first)) < len(p) else len(words) for p in places]
            complete = max(nexts, default=0)
            seen: Counter = Counter()
            shared = 0
            for i in range(a, len(hits)):
                last = hits[i]
                if last - first >= self.longest:
                    break
                pair = words[last], words[last + 1]
                seen[pair] += 1
                shared += seen[pair] <= self.pairs[pair]
                dice = 2 * shared / (last - first + 1 + self.size)
                if dice >= self.dice and last + 1 >= complete and (best is None or dice > best.dice):
                    best = Passage(first, last, shared, dice, self.licence)
            if best:
                found.append(best)
                settled = best.last if best.dice == 1 else settled
        return _apart(found, lambda x: (-x.dice, x.first))


class Templates:
    """All templates, with those that hold a word pair."""

    def __init__(self, templates: Mapping[str, tuple[str, ...]], dice: float) -> None:
        self.all = [t for name, texts in templates.items() for text in texts if (t := Template(name, text, dice)).size > 0]
        self.holding = defaultdict(list)
        for i, template in enumerate(self.all):
            for pair in template.pairs:
                self.holding[pair].append(i)

    def statements(self, text: str) -> list[tuple[str, float, str]]:
        """Licence, coefficient and passage of each licence that the text states.

        Where passages of several licences overlap, the one that shares most word pairs counts.
        """
        words = normalised(text)
        hits = defaultdict(list)
        for at, pair in enumerate(zip(words, words[1:])):
            if pair in self.holding:
                for i in self.holding[pair]:
                    hits[i].append(at)
        passages = [x for i, own in hits.items() for x in self.all[i].passages(words, own)]
        if not passages:
            return []
        best: dict[str, Passage] = {}
        for x in _apart(passages, lambda x: (-x.shared, -x.dice, x.first, x.licence)):
            if x.licence not in best or (-x.dice, x.first) < (-best[x.licence].dice, best[x.licence].first):
                best[x.licence] = x
        spans = [m.span() for m in _WORD.finditer(text)]
        return [(name, x.dice, text[spans[x.first][0] : spans[x.last + 1][1]]) for name, x in sorted(best.items())]


def _scan(batches: Iterator[pa.RecordBatch], templates: Mapping[str, tuple[str, ...]], dice: float) -> Iterator[pa.RecordBatch]:
    known = Templates(templates, dice)
    for batch in batches:
        found = [(row, *statement) for row, text in enumerate(batch.column(1)) for statement in known.statements(text.as_py() or "")]
        rows, licences, scores, passages = zip(*found) if found else ((), (), (), ())
        ids = batch.column(0).take(pa.array(rows, pa.int64()))
        yield pa.RecordBatch.from_arrays([ids, pa.array(licences, pa.string()), pa.array(scores, pa.float64()), pa.array(passages, pa.string())], ["doc", "licence", "dice", "passage"])


def licence_statements(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", templates: Mapping[str, tuple[str, ...]] = TEMPLATES, dice: float = DICE) -> DataFrame:
    """The licences that each document states.

    Returns ``id_col``, licence, dice and passage, one row for each document and
    licence with its most similar passage. Documents without a statement, null and
    empty ones too, have no row.
    """
    texts = docs.select(F.col(id_col).alias("doc"), F.col(text_col).alias("text"))
    kind = texts.schema["doc"].dataType.simpleString()
    return texts.mapInArrow(partial(_scan, templates=dict(templates), dice=dice), f"doc {kind}, licence string, dice double, passage string").withColumnRenamed("doc", id_col)


def licence_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licence statements of all documents."""
    return licence_statements(read_table(spark, data_dir, "documents"))
