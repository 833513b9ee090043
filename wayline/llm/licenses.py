"""Licence texts and notices inside documents, found by patience alignment.

A template's rarer words point to places where it may stand. There, words that occur once
in the template and once in the text are matched, the longest run of matches in rising
order is kept, and the gaps between them are aligned in the same way. The share of the
template's words that are matched is its coverage. The words that tell a licence from its
relatives, such as a version number, must be among them.
"""

from __future__ import annotations

from bisect import bisect_left
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wayline.llm.text_arrays import words

# Licence names and the wordings they go by.
TEMPLATES = {
    "MIT": [
        "Released under the MIT License.",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
        "associated documentation files (the \"Software\"), to deal in the Software without restriction, including "
        "without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell "
        "copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the "
        "following conditions: The above copyright notice and this permission notice shall be included in all "
        "copies or substantial portions of the Software.",
    ],
    "Apache-2.0": [
        "Licensed under the Apache License, Version 2.0.",
        "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in "
        "compliance with the License. You may obtain a copy of the License at "
        "http://www.apache.org/licenses/LICENSE-2.0",
    ],
    "BSD-2-Clause": [
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided "
        "that the following conditions are met: Redistributions of source code must retain the above copyright "
        "notice, this list of conditions and the following disclaimer. Redistributions in binary form must "
        "reproduce the above copyright notice, this list of conditions and the following disclaimer in the "
        "documentation and/or other materials provided with the distribution.",
    ],
    "MPL-2.0": [
        "Licensed under the Mozilla Public License, version 2.0.",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was "
        "not distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/.",
    ],
    "ISC": [
        "Released under the ISC License.",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby "
        "granted, provided that the above copyright notice and this permission notice appear in all copies.",
    ],
    "CC0-1.0": [
        "Licensed under CC0 1.0.",
        "To the extent possible under law, the author has waived all copyright and related or neighboring rights to this work.",
        "This work is licensed under a Creative Commons CC0 1.0 Universal License.",
    ],
    "Unlicense": [
        "Released under the Unlicense.",
        "This is free and unencumbered software released into the public domain. Anyone is free to copy, modify, publish, "
        "use, compile, sell, or distribute this software, either in source code form or as a compiled binary, for any "
        "purpose, commercial or non-commercial, and by any means.",
    ],
    "GFDL-1.3": [
        "This work is licensed under the GNU Free Documentation License, version 1.3.",
        "Permission is granted to copy, distribute and/or modify this document under the terms of the GNU Free "
        "Documentation License, Version 1.3 or any later version published by the Free Software Foundation",
    ],
    "All-rights-reserved": ["All rights reserved."],
}
TEMPLATES["BSD-3-Clause"] = [
    "Released under the BSD 3-Clause License.",
    TEMPLATES["BSD-2-Clause"][0] + " Neither the name of the copyright holder nor the names of its contributors may be used "
    "to endorse or promote products derived from this software without specific prior written permission.",
]
TEMPLATES["BSD-2-Clause"].append("Released under the BSD 2-Clause License.")
for _name, _family, _version in [
    ("GPL-2.0", "", "2"), ("GPL-3.0", "", "3"), ("LGPL-2.1", "Lesser ", "2.1"), ("LGPL-3.0", "Lesser ", "3"), ("AGPL-3.0", "Affero ", "3"),
]:
    TEMPLATES[_name] = [
        f"This work is licensed under the GNU {_family}General Public License, version {_version}.",
        f"This program is free software: you can redistribute it and/or modify it under the terms of the GNU {_family}General "
        f"Public License as published by the Free Software Foundation, either version {_version} of the License, or (at your "
        "option) any later version.",
    ]
for _terms, _words in [
    ("BY", ""), ("BY-SA", "-ShareAlike"), ("BY-ND", "-NoDerivatives"), ("BY-NC", "-NonCommercial"),
    ("BY-NC-SA", "-NonCommercial-ShareAlike"), ("BY-NC-ND", "-NonCommercial-NoDerivatives"),
]:
    for _version, _port in [("4.0", "International"), ("3.0", "Unported"), ("2.5", "Generic"), ("2.0", "Generic")]:
        TEMPLATES[f"CC-{_terms}-{_version}"] = [
            f"Licensed under CC {_terms} {_version}.",
            f"This work is licensed under a Creative Commons Attribution{_words} {_version} {_port} License.",
        ]


def align(text: list, template: list, text_at: int = 0, template_at: int = 0) -> list[tuple[int, int]]:
    """Matched positions (in the text, in the template), rising in both."""
    pairs: list[tuple[int, int]] = []
    todo = [(text, template, text_at, template_at)]
    while todo:
        a, b, i, j = todo.pop()
        # Equal ends need no anchor.
        while a and b and a[0] == b[0]:
            pairs.append((i, j))
            a, b, i, j = a[1:], b[1:], i + 1, j + 1
        while a and b and a[-1] == b[-1]:
            a, b = a[:-1], b[:-1]
            pairs.append((i + len(a), j + len(b)))
        in_a, in_b = Counter(a), Counter(b)
        where = {w: k for k, w in enumerate(b) if in_b[w] == 1}
        anchors = [(k, where[w]) for k, w in enumerate(a) if in_a[w] == 1 and w in where]
        if not anchors:
            continue
        # Longest increasing subsequence by patience sorting.
        tops: list[int] = []
        piles: list[int] = []
        below: list[int] = []
        for n, (_, place) in enumerate(anchors):
            pile = bisect_left(tops, place)
            below.append(piles[pile - 1] if pile else -1)
            if pile == len(tops):
                tops.append(place)
                piles.append(n)
            else:
                tops[pile], piles[pile] = place, n
        chain, n = [], piles[-1]
        while n >= 0:
            chain.append(anchors[n])
            n = below[n]
        low_a = low_b = 0
        for x, y in [*reversed(chain), (len(a), len(b))]:
            if x < len(a):
                pairs.append((i + x, j + y))
            todo.append((a[low_a:x], b[low_b:y], i + low_a, j + low_b))
            low_a, low_b = x + 1, y + 1
    return sorted(pairs)


def _markers(template: list[int], rarity: Counter, coverage: float) -> dict[int, int]:
    """Words of which a text with this coverage must hold one, and their first places.

    If that share of the template is matched, any larger number of its places than the
    rest holds a match; the places of its rarest words are taken.
    """
    spare = int(len(template) * (1 - coverage) + 1e-9)
    places = sorted(range(len(template)), key=lambda k: (rarity[template[k]], k))[: spare + 1]
    return {template[k]: template.index(template[k]) for k in places}


def _telling(forms: list[tuple[str, list[int]]], coverage: float) -> list[list[tuple[set[int], float]]]:
    """For each form, sets of words and how many of each must be matched.

    Version numbers must all be. If the text of another licence would pass for the form,
    so must ``coverage`` of the words that only the form has.
    """
    numbers = set(next(words(pa.array([" ".join(map(str, range(1, 100)))]))).hash.tolist())
    found = []
    for name, form in forms:
        own, sets = set(form), {frozenset(numbers & set(form))}
        for other, text in forms:
            only = own - numbers - set(text)
            if other != name and len(only) <= len(form) * (1 - coverage) + 1e-9:
                sets.add(frozenset(only))
        found.append([(s, len(s) if s <= numbers else coverage * len(s) - 1e-9) for s in sets if s])
    return found


def _scan(batches: Iterator[pa.RecordBatch], templates: dict[str, list[str]], coverage: float) -> Iterator[pa.RecordBatch]:
    forms = [(name, next(words(pa.array([text]))).hash.tolist()) for name, texts in templates.items() for text in texts]
    rarity = Counter(w for _, t in forms for w in t)
    frequent = next(words(pa.array(["the of and to in a is for or this that with under at any be by on are use work not you it 0 1 2 3 4 5"])))
    rarity.update({w: 1000 for w in frequent.hash.tolist()})
    forms = [(name, t, _markers(t, rarity, coverage), telling) for (name, t), telling in zip(forms, _telling(forms, coverage))]
    markers = np.array(sorted({w for _, _, m, _ in forms for w in m}), np.uint64)
    for batch in batches:
        out = []
        for w in words(batch.column(1)):
            hits = np.flatnonzero(np.isin(w.hash, markers))
            bounds = np.searchsorted(w.row, np.arange(w.rows + 1))
            for row in np.unique(w.row[hits]):
                first, last = bounds[row], bounds[row + 1]
                own = hits[(hits >= first) & (hits < last)]
                found = [h for form in forms for h in _places(w.hash, own, first, last, *form, coverage)]
                doc = batch.column(0)[int(row) + w.first_row].as_py()
                out += [(doc, name, share, int(a - first), int(b - first)) for name, share, a, b, _ in _best(found)]
        columns = zip(*out) if out else ((),) * 5
        types = (pa.int64(), pa.string(), pa.float64(), pa.int32(), pa.int32())
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], ["doc_id", "license", "coverage", "first_word", "last_word"])


def _places(hashes, own, first, last, name, template, markers, telling, coverage):
    """Places of one template: (name, coverage, first and last matched word)."""
    slack, reached = len(template) // 4 + 1, -1
    for at in own.tolist():
        offset = markers.get(int(hashes[at]))
        if offset is None or at <= reached:
            continue
        low = max(first, reached + 1, at - offset - slack)
        near = hashes[low : min(last, at - offset + len(template) + slack)].tolist()
        if any(len(s.intersection(near)) < n for s, n in telling):
            continue
        pairs = align(near, template)
        matched = {template[k] for _, k in pairs}
        if len(pairs) >= coverage * len(template) - 1e-9 and all(len(s & matched) >= n for s, n in telling):
            reached = low + pairs[-1][0]
            yield name, len(pairs) / len(template), low + pairs[0][0], reached, len(pairs)


def _best(found: list[tuple]) -> list[tuple]:
    """Of overlapping finds, the one that matches most words stays."""
    kept: list[tuple] = []
    for f in sorted(found, key=lambda f: (-f[4], -f[1], f[2], f[0])):
        if all(f[3] < k[2] or f[2] > k[3] for k in kept):
            kept.append(f)
    return sorted(kept, key=lambda f: f[2])


def find_licenses(documents: DataFrame, templates: dict[str, list[str]] | None = None, coverage: float = 0.8) -> DataFrame:
    """``doc_id, license, coverage, first_word, last_word`` of each licence text found.

    A find needs ``coverage`` of a template's words in order; words are numbered from 0 and
    compared without case and signs. Words that only one of several alike licences has, and
    version numbers, must be there. Where templates overlap, the longest match stays.
    Null and empty texts hold none. Repeated rows give repeated finds.
    """
    templates = TEMPLATES if templates is None else templates
    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        lambda b: _scan(b, templates, coverage), "doc_id long, license string, coverage double, first_word int, last_word int"
    )


def document_licenses(spark, data_dir: str) -> DataFrame:
    """Licence texts and notices in ``documents``."""
    return find_licenses(spark.read.parquet(f"{data_dir}/documents.parquet"))
