"""Licence texts and notices inside documents, found by patience alignment.

In a template, braces mark the words that tell the licence from its relatives, such as its name and version.  They
must stand in a text one after the other.  From such a place on, the words before and behind are aligned with the rest
of the template: the longest run of words that both sides have only once, in the same order, stands as anchors, and the
gaps between them are aligned in the same way.  The share of the template's words that find their place is its coverage.

Where several templates match one stretch, the one with most words counts, so a notice for "version 3 or later" isn't
one for version 3 only.  A stretch that says "not", as in "not licensed under", holds no licence.  Names without the
version that tells the licence ("the BSD License") are not reported.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tillbook.llm.textkeys import folded, words
from tillbook.session import ensure_importable

_SEPARATORS = np.array([b < 128 and not chr(b).isalnum() for b in range(256)])
_VALUES = folded(_SEPARATORS)

#: Words that turn a notice into its opposite, and words that may stand between them and what they negate.
NEGATIONS = "not never cannot isn aren wasn weren isn’t aren’t wasn’t weren’t no neither nor"
FILLERS = "t be been being is are currently longer yet also"

_BSD_TERMS = (
    "{Redistribution and use in source and binary forms}, with or without modification, are permitted provided that the "
    "following conditions are met: 1. Redistributions of source code must retain the above copyright notice, this list of "
    "conditions and the following disclaimer. 2. Redistributions in binary form must reproduce the above copyright notice, "
    "this list of conditions and the following disclaimer in the documentation and/or other materials provided with the "
    "distribution.")
_GNU_HEADER = (
    "This program is free software: you can redistribute it and/or modify it under the terms of the {$name} as published "
    "by the Free Software Foundation, either {version $version of the License, or (at your option) any later version}.")
_GNU_TITLE = (
    "{$name Version $version}, $date Copyright (C) Free Software Foundation, Inc. {Everyone is permitted to copy} and "
    "distribute verbatim copies of this license document, but changing it is not allowed.")

#: Public licence texts and file headers by SPDX identifier.
TEXTS = {
    "MIT": [
        "Released under the {MIT License}.",
        "{Permission is hereby granted}, free of charge, to any person obtaining a copy of this software and associated "
        "documentation files (the \"Software\"), to deal in the Software without restriction, including without "
        "limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the "
        "Software, and to permit persons to whom the Software is furnished to do so, {subject to the following conditions}:",
    ],
    "MIT-0": [
        "{Permission is hereby granted}, free of charge, to any person obtaining a copy of this software and associated "
        "documentation files (the \"Software\"), to deal in the Software without restriction, including without "
        "limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the "
        "Software, and to permit persons to whom the Software is {furnished to do so. THE SOFTWARE IS PROVIDED \"AS IS\"}",
    ],
    "Apache-2.0": [
        "Licensed under the {Apache License, Version 2.0} (the \"License\"); you may not use this file except in compliance "
        "with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0",
        "{Apache License Version 2.0, January 2004} http://www.apache.org/licenses/ TERMS AND CONDITIONS FOR USE, "
        "REPRODUCTION, AND DISTRIBUTION",
    ],
    "MPL-2.0": [
        "This Source Code Form is subject to the terms of the {Mozilla Public License, v. 2.0}. If a copy of the MPL was not "
        "distributed with this file, You can obtain one at http://mozilla.org/MPL/2.0/.",
        "{Mozilla Public License Version 2.0} 1. Definitions 1.1. \"Contributor\" means each individual or legal entity that "
        "creates, contributes to the creation of, or owns Covered Software.",
    ],
    "ISC": [
        "{Permission to use, copy, modify}, and/or distribute this software for any purpose with or without fee is hereby "
        "granted, {provided that the above copyright notice} and this permission notice appear in all copies.",
    ],
    "0BSD": [
        "{Permission to use, copy, modify}, and/or distribute this software for any purpose with or without fee is hereby "
        "{granted. THE SOFTWARE IS PROVIDED \"AS IS\"}",
    ],
    "BSD-2-Clause": [_BSD_TERMS],
    "BSD-3-Clause": [
        _BSD_TERMS + " 3. {Neither the name of} the copyright holder nor the names of its contributors may be {used to endorse "
        "or promote products} derived from this software without specific prior written permission.",
    ],
    "BSL-1.0": ["Distributed under the {Boost Software License, Version 1.0}."],
    "Unlicense": ["This is {free and unencumbered software} released into the public domain."],
    "Zlib": [
        "This software is provided 'as-is', without any express or implied warranty. In no event will the authors be held "
        "liable for any damages arising from the use of this software. Permission is granted to anyone to use this software "
        "for any purpose, including commercial applications, and to alter it and redistribute it freely, subject to the "
        "following restrictions: 1. {The origin of this software must not be misrepresented}",
    ],
}
#: Names that tell a licence where a notice says "licensed under the ...".
NAMES = {
    "MIT": ["MIT License"],
    "Apache-2.0": ["Apache License, Version 2.0", "Apache License 2.0", "Apache License v2.0", "Apache 2.0 License"],
    "MPL-2.0": ["Mozilla Public License, Version 2.0", "Mozilla Public License 2.0", "MPL 2.0"],
    "ISC": ["ISC License"],
    "BSD-2-Clause": ["BSD 2-Clause", "2-Clause BSD", "Simplified BSD License"],
    "BSD-3-Clause": ["BSD 3-Clause", "3-Clause BSD", "New BSD License", "Modified BSD License"],
    "EPL-2.0": ["Eclipse Public License 2.0", "Eclipse Public License, Version 2.0", "Eclipse Public License v2.0"],
    "CC0-1.0": ["CC0 1.0", "Creative Commons Zero"],
}
#: GNU licences: SPDX prefix, names, and the versions with the dates in their titles.
GNU = [
    ("GPL", ["GNU General Public License", "GPL"], {"2": "June 1991", "3": "29 June 2007"}),
    ("LGPL", ["GNU Lesser General Public License", "LGPL"], {"2.1": "February 1999", "3": "29 June 2007"}),
    ("AGPL", ["GNU Affero General Public License", "AGPL"], {"3": "19 November 2007"}),
]
#: Creative Commons licences and their versions.
CREATIVE_COMMONS = {
    "BY": ["Attribution"], "BY-SA": ["Attribution-ShareAlike"], "BY-NC": ["Attribution-NonCommercial"],
    "BY-ND": ["Attribution-NoDerivatives", "Attribution-NoDerivs"], "BY-NC-SA": ["Attribution-NonCommercial-ShareAlike"],
    "BY-NC-ND": ["Attribution-NonCommercial-NoDerivatives", "Attribution-NonCommercial-NoDerivs"],
}
CREATIVE_COMMONS_VERSIONS = ["1.0", "2.0", "2.5", "3.0", "4.0"]


def _templates() -> dict[str, list[str]]:
    """All texts, headers and notices: those above, and the usual wordings with each name, version and identifier."""
    found = {name: list(texts) for name, texts in TEXTS.items()}

    def add(name: str, *texts: str) -> None:
        found.setdefault(name, []).extend(texts)

    for name, titles in NAMES.items():
        add(name, *(f"licensed {{under}} the {{{title}}}" for title in titles))
    for prefix, names, versions in GNU:
        for version, date in versions.items():
            only, later = (f"{prefix}-{version if '.' in version else version + '.0'}-{end}" for end in ("only", "or-later"))
            for text, name in ((_GNU_HEADER, later), (_GNU_TITLE, only)):
                add(name, text.replace("$name", names[0]).replace("$version", version).replace("$date", date))
            exact = [f"{name}{link}{version}" for name in names for link in (" version ", " v", " ")]
            exact += [f"{names[1]}v{version}", *(f"version {version} of the {name}" for name in (*names, f"GNU {names[1]}"))]
            add(only, *(f"licensed {{under}} the {{{title}}}" for title in exact))
            add(later, *(f"licensed {{under}} the {{{title} {end}}}" for title in exact for end in ("or later", "or any later version")))
    for code, titles in CREATIVE_COMMONS.items():
        for version in CREATIVE_COMMONS_VERSIONS:
            add(f"CC-{code}-{version}", f"licensed {{under}} {{CC {code} {version}}}",
                *(f"licensed {{under}} a Creative Commons {{{title} {version}}} License" for title in titles))
    for name, texts in found.items():
        texts.append(f"{{SPDX-License-Identifier: {name}}}")
    return found


TEMPLATES = _templates()


def align(text: list[int], template: list[int]) -> list[tuple[int, int]]:
    """Pairs of places (in text, in template) with the same word, in rising order."""
    pairs, gaps = [], [(0, len(text), 0, len(template))]
    while gaps:
        a, b, c, d = gaps.pop()
        while a < b and c < d and text[a] == template[c]:
            pairs.append((a, c))
            a, c = a + 1, c + 1
        while a < b and c < d and text[b - 1] == template[d - 1]:
            b, d = b - 1, d - 1
            pairs.append((b, d))
        if a == b or c == d:
            continue
        here, there = Counter(text[a:b]), Counter(template[c:d])
        places = {text[i]: i for i in range(a, b)}
        anchors = [(places[w], j) for j, w in enumerate(template[c:d], c) if there[w] == 1 and here.get(w) == 1]
        chain = _longest_rising(anchors)
        if chain:
            ends = [(a - 1, c - 1), *chain, (b, d)]
            pairs += chain
            gaps += [(p + 1, r, q + 1, s) for (p, q), (r, s) in zip(ends, ends[1:])]
    return sorted(pairs)


def _longest_rising(anchors: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """The longest subsequence with rising first numbers, by patience sorting."""
    tops: list[int] = []
    ends: list[int] = []
    before = [-1] * len(anchors)
    for i, (place, _) in enumerate(anchors):
        pile = bisect_left(tops, place)
        before[i] = ends[pile - 1] if pile else -1
        tops[pile:pile + 1], ends[pile:pile + 1] = [place], [i]
    chain, i = [], ends[-1] if ends else -1
    while i >= 0:
        chain.append(anchors[i])
        i = before[i]
    return chain[::-1]


def _keys(text: str) -> np.ndarray:
    return next(iter(words(pa.array([text]), _VALUES, _SEPARATORS)))[1]


@dataclass
class Template:
    """A licence's words as keys, and the stretches (first, end) of those that tell it from others, longest first."""

    name: str
    words: list[int]
    telling: list[tuple[int, int]]

    @staticmethod
    def parse(name: str, text: str) -> Template:
        parts = re.split(r"[{}]", text)
        if len(parts) < 3 or not all(len(_keys(part)) for part in parts[1::2]):
            raise ValueError(f"a template for {name} marks no words in braces that tell the licence")
        keys = [_keys(part).tolist() for part in parts]
        ends = np.cumsum([len(part) for part in keys]).tolist()
        telling = sorted(zip(ends[::2], ends[1::2]), key=lambda run: run[0] - run[1])
        return Template(name, sum(keys, []), telling)


@dataclass
class Match:
    """A stretch of a text, from its first to its last aligned word, and how many words are aligned."""

    name: str
    size: int
    coverage: float
    first: int
    last: int
    negated: bool


class Scanner:
    """Looks for licences in texts that are given as word keys."""

    def __init__(self, templates: dict[str, list[str]], coverage: float) -> None:
        self.coverage = coverage
        self.templates = [Template.parse(name, text) for name, texts in templates.items() for text in texts]
        self.openings = np.unique(np.array([t.words[t.telling[0][0]] for t in self.templates], np.uint64))
        self.low = np.zeros(1 << 16, bool)
        self.low[(self.openings & np.uint64(0xFFFF)).astype(np.int64)] = True
        self.negations, self.fillers = set(_keys(NEGATIONS).tolist()), set(_keys(FILLERS).tolist())

    def find(self, keys: np.ndarray, bounds: np.ndarray) -> Iterator[tuple[int, Match]]:
        """(text, match) for the best match of each stretch, by texts."""
        at = np.flatnonzero(self.low[(keys & np.uint64(0xFFFF)).astype(np.int64)])
        at = at[np.isin(keys[at], self.openings)]
        found: dict[int, list[Match]] = {}
        for template in self.templates if len(at) else ():
            first, end = template.telling[0]
            places = at
            for step, word in enumerate(template.words[first:end]):
                places = places[places + step < len(keys)]
                places = places[keys[places + step] == np.uint64(word)]
            for place in places.tolist():
                text = int(np.searchsorted(bounds, place, "right")) - 1
                if place + end - first <= bounds[text + 1]:
                    match = self._match(keys, int(bounds[text]), int(bounds[text + 1]), place, template)
                    if match:
                        found.setdefault(text, []).append(match)
        for text in sorted(found):
            yield from ((text, match) for match in _best_apart(found[text]) if not match.negated)

    def _match(self, keys: np.ndarray, start: int, stop: int, place: int, template: Template) -> Match | None:
        """Align the words around ``place``, where the template's longest run of telling words stands."""
        first, end = template.telling[0]
        size, behind = len(template.words), place + end - first
        spare = size // 4 + 1
        left = keys[max(start, place - first - spare):place][::-1].tolist()
        right = keys[behind:min(stop, behind + size - end + spare)].tolist()
        # A last word that fits nothing keeps the far end of the window from counting as the end of the template.
        pairs = [(place - 1 - i, first - 1 - j) for i, j in align([*left, -1], [*template.words[:first][::-1], -2])][::-1]
        pairs += [(place + i, first + i) for i in range(end - first)]
        pairs += [(behind + i, end + j) for i, j in align([*right, -1], [*template.words[end:], -2])]
        if len(pairs) < self.coverage * size - 1e-9:
            return None
        where = {j: i for i, j in pairs}
        for a, b in template.telling[1:]:
            if a not in where or any(where.get(j) != where[a] + j - a for j in range(a, b)):
                return None
        return Match(template.name, len(pairs), len(pairs) / size, pairs[0][0] - start, pairs[-1][0] - start,
                     self._negated(keys, start, pairs))

    def _negated(self, keys: np.ndarray, start: int, pairs: list[tuple[int, int]]) -> bool:
        """Whether a word like "not" stands before an aligned word, or before one that took the place of a template's word."""
        for (p, q), (r, s) in zip([(start - 1, -1), *pairs], pairs):
            others = min(1, s - q - 1)
            for word in keys[p + 1:r][::-1].tolist():
                if word in self.negations:
                    return True
                if word not in self.fillers:
                    others -= 1
                    if others < 0:
                        break
        return False


def _best_apart(matches: list[Match]) -> list[Match]:
    """Matches that don't overlap, those with most aligned words first."""
    firsts: list[int] = []
    kept: list[Match] = []
    for match in sorted(matches, key=lambda m: (-m.size, -m.coverage, m.first, m.name)):
        i = bisect_left(firsts, match.first)
        if (i == 0 or kept[i - 1].last < match.first) and (i == len(kept) or match.last < firsts[i]):
            firsts.insert(i, match.first)
            kept.insert(i, match)
    return kept


def find_licenses(documents: DataFrame, templates: dict[str, list[str]] | None = None, coverage: float = 0.8) -> DataFrame:
    """Each licence in each text of documents (doc_id, text): the stretch that covers a template of it best.

    Returns doc_id, license, coverage (share of the template's words), first_word and last_word (counted from 0).
    Null and empty texts hold none.  The full text of a GNU licence ends with a sample notice for "any later version",
    which is reported, too.
    """
    ensure_importable(documents.sparkSession)
    scanner = Scanner(templates or TEMPLATES, coverage)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            best: dict[tuple[int, str], tuple[float, int, int]] = {}
            for first, keys, bounds in words(batch["text"], _VALUES, _SEPARATORS):
                for text, match in scanner.find(keys, bounds):
                    held = best.get((first + text, match.name))
                    if held is None or (match.coverage, match.last - match.first) > (held[0], held[2] - held[1]):
                        best[first + text, match.name] = match.coverage, match.first, match.last
            rows = [(i, name, *found) for (i, name), found in best.items()]
            columns = list(zip(*rows)) or [[]] * 5
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"].take(pa.array(columns[0], pa.int64())), pa.array(columns[1], pa.string()),
                 pa.array(columns[2], pa.float64()), pa.array(columns[3], pa.int64()), pa.array(columns[4], pa.int64())],
                names=["doc_id", "license", "coverage", "first_word", "last_word"])

    return documents.select("doc_id", "text").mapInArrow(
        run, "doc_id long, license string, coverage double, first_word long, last_word long")
