"""Licences of files, from their own notices or the nearest directory above.

Notices, standard headers and licence texts are looked for in every run of as many words,
across lines and inside them; bare titles only as lines of their own. Runs and templates are
sparse TF-IDF vectors of words, with document frequencies counted over all lines of the corpus; the
best cosine above a threshold names the licence. An SPDX tag comes before all of these, and a
title after them. A file without any takes
the licence of the licence file in its nearest ancestor directory, found by joining the
paths of its ancestors to the directories that have one.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from transitlens.llm.buffers import slices, text_bytes
from transitlens.llm.shingles import word_hashes
from transitlens.llm.storage import written

SIMILARITY = 0.7

# Customary notices by SPDX identifier.
TEMPLATES: tuple[tuple[str, str], ...] = (
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("BSD-2-Clause", "Licensed under the BSD 2-Clause License."),
    ("BSD-3-Clause", "Licensed under the BSD 3-Clause License."),
    ("CC-BY-4.0", "Licensed under CC BY 4.0."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0."),
    ("GPL-2.0", "This work is licensed under the GNU General Public License, version 2."),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3."),
    ("LGPL-3.0", "This work is licensed under the GNU Lesser General Public License, version 3."),
    ("MIT", "Released under the MIT License."),
    ("MPL-2.0", "Subject to the terms of the Mozilla Public License, version 2.0."),
)
_BSD_START = (
    "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following "
    "conditions are met: 1. Redistributions of source code must retain the above copyright notice, this list of conditions and the "
    "following disclaimer. 2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the "
    "following disclaimer in the documentation and/or other materials provided with the distribution. "
)
_BSD_NAMES = (
    "3. Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products derived "
    "from this software without specific prior written permission. "
)
_BSD_END = 'THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR IMPLIED WARRANTIES'
_GNU = (
    "is free software: you can redistribute it and/or modify it under the terms of the GNU {} as published by the Free Software "
    "Foundation, either version {} of the License, or (at your option) any later version."
)
# Standard headers, and licence texts or their openings.
TEXTS: tuple[tuple[str, str], ...] = (
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files"),
    ("BSD-2-Clause", _BSD_START + _BSD_END),
    ("BSD-3-Clause", _BSD_START + _BSD_NAMES + _BSD_END),
    ("Apache-2.0", "Apache License Version 2.0, January 2004"),
    ("Apache-2.0", 'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance with the License.'),
    ("GPL-2.0", "GNU GENERAL PUBLIC LICENSE Version 2, June 1991"),
    ("GPL-2.0", _GNU.format("General Public License", 2)),
    ("GPL-3.0", "GNU GENERAL PUBLIC LICENSE Version 3, 29 June 2007"),
    ("GPL-3.0", _GNU.format("General Public License", 3)),
    ("LGPL-3.0", "GNU LESSER GENERAL PUBLIC LICENSE Version 3, 29 June 2007"),
    ("LGPL-3.0", _GNU.format("Lesser General Public License", 3)),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
)
# A title without a version names the family.
TITLES: tuple[tuple[str, str], ...] = (
    ("MIT", "MIT License"), ("MIT", "The MIT License (MIT)"), ("Apache-2.0", "Apache License 2.0"), ("BSD-2-Clause", "BSD 2-Clause License"),
    ("BSD-3-Clause", "BSD 3-Clause License"), ("GPL", "GNU General Public License"), ("LGPL", "GNU Lesser General Public License"),
    ("MPL-2.0", "Mozilla Public License Version 2.0"), ("CC-BY-4.0", "Creative Commons Attribution 4.0 International"),
    ("CC-BY-NC-4.0", "Creative Commons Attribution-NonCommercial 4.0 International"),
    ("CC-BY-SA-4.0", "Creative Commons Attribution-ShareAlike 4.0 International"),
)
_TAG = r"SPDX-License-Identifier:[ \t]*(?P<id>[A-Za-z0-9.+-]+(?: +(?:AND|OR|WITH) +[A-Za-z0-9.+-]+)*)"
LICENCE_FILE = r"(?i)^(licen[cs]e|copying)(\.[a-z0-9]+)?$"


def _template_terms(templates: tuple[tuple[str, str], ...]) -> tuple[np.ndarray, np.ndarray]:
    """The hashes of all words of the templates, sorted, and how often each template has each."""
    hashes, ends = word_hashes(pa.array([text for _, text in templates]))
    terms, codes = np.unique(hashes, return_inverse=True)
    counts = np.zeros((len(templates), len(terms)))
    np.add.at(counts, (np.repeat(np.arange(len(templates)), np.diff(ends)), codes), 1)
    return terms, counts


def _line_words(texts: pa.Array, terms: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """For the words of all lines: the line, and the term or -1; the word offsets of lines, and the line offsets of texts."""
    data, ends = text_bytes(texts)
    cuts = np.union1d(np.flatnonzero(data == 10) + 1, ends)
    lines = pa.LargeStringArray.from_buffers(len(cuts) - 1, pa.py_buffer(cuts.astype(np.int64)), pa.py_buffer(data))
    hashes, word_ends = word_hashes(lines)
    at = np.minimum(np.searchsorted(terms, hashes), len(terms) - 1)
    return np.repeat(np.arange(len(lines)), np.diff(word_ends)), np.where(terms[at] == hashes, at, -1), word_ends, np.searchsorted(cuts, ends)


def line_frequencies(files: DataFrame, terms: np.ndarray) -> tuple[int, np.ndarray]:
    """The number of lines in all texts, and of those that have each term."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = np.zeros(len(terms) + 1, np.int64)
        for batch in batches:
            for part in slices(batch, "text"):
                line, term, word_ends, _ = _line_words(part.column("text"), terms)
                found = np.unique(line[term >= 0] * len(terms) + term[term >= 0])
                own[:-1] += np.bincount(found % len(terms), minlength=len(terms))
                own[-1] += len(word_ends) - 1
        yield pa.RecordBatch.from_pydict({"term": pa.array(np.arange(len(own))), "n": pa.array(own)})

    counts = np.zeros(len(terms) + 1, np.int64)
    for r in files.select("text").mapInArrow(count, "term long, n long").groupBy("term").agg(F.sum("n").alias("n")).collect():
        counts[r["term"]] = r["n"]
    return int(counts[-1]), counts[:-1]


def _closest_run(term: np.ndarray, length: int, wanted: np.ndarray, weight: np.ndarray, rare: float, threshold: float) -> float:
    """The best cosine of a template with any run of ``length`` words, or 0 below the threshold."""
    length = min(length, len(term))
    each = np.where(term >= 0, weight[term], rare)
    shared = np.append(0, np.cumsum(np.where(term >= 0, wanted[term] * each, 0)))
    squares = np.append(0, np.cumsum(each**2))
    shared, squares = shared[length:] - shared[:-length], squares[length:] - squares[:-length]
    # Repeated words only make a run's vector longer, so this bounds its cosine from above.
    bound, best = shared / np.sqrt(squares), 0.0
    for start in np.argsort(-bound):
        if bound[start] < max(threshold, best) - 1e-9:
            break
        run = term[start:start + length]
        own = np.bincount(run[run >= 0], minlength=len(weight)) * weight
        best = max(best, float(shared[start] / np.sqrt((own**2).sum() + (run < 0).sum() * rare**2)))
    return best if best >= threshold else 0.0


def notices(files: DataFrame, templates: tuple[tuple[str, str], ...] = TEMPLATES + TEXTS, threshold: float = SIMILARITY) -> DataFrame:
    """The best notice of every file ``path, text``: path, licence and similarity, both null without one.

    Words outside the templates weigh as much as a word of a single line. A null or empty text has no
    notice; of equally similar templates the first counts. Repeated rows stay; other columns are ignored.
    """
    terms, counts = _template_terms(templates + TITLES)
    lines, seen = line_frequencies(files, terms)
    rare = np.log(1 + lines)
    weight = np.log((1 + lines) / (1 + np.minimum(seen, lines))) + 1e-9
    wanted = counts * weight
    wanted /= np.linalg.norm(wanted, axis=1, keepdims=True)
    lengths = counts.sum(axis=1).astype(int)
    names = [name for name, _ in templates + TITLES]

    def find(term: np.ndarray, word_ends: np.ndarray, possible: np.ndarray) -> tuple[str | None, float | None]:
        """The licence of one text, given its words, its lines' offsets in them and the templates that it may hold."""
        best, which = 0.0, -1
        for t in possible[possible < len(templates)]:
            close = _closest_run(term, lengths[t], wanted[t], weight, rare, threshold)
            if close > best + 1e-9:
                best, which = close, t
        if which < 0:
            for t in possible[possible >= len(templates)]:
                for a in np.flatnonzero(np.abs(np.diff(word_ends) - lengths[t]) <= lengths[t]):
                    line = term[word_ends[a]:word_ends[a + 1]]
                    close = _closest_run(line, len(line), wanted[t], weight, rare, threshold) if len(line) else 0.0
                    if close > best + 1e-9:
                        best, which = close, t
        return (names[which], best) if which >= 0 else (None, None)

    def match(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                _, term, word_ends, text_lines = _line_words(part.column("text"), terms)
                ends = word_ends[text_lines]
                has = np.zeros((part.num_rows, len(terms) + 1))
                has[np.repeat(np.arange(part.num_rows), np.diff(ends)), term] = 1  # the last column takes other words
                # No run is closer to a template than the template's words that the text has.
                possible = has[:, :-1] @ (wanted**2).T >= threshold**2 - 1e-9
                tags = pc.extract_regex(part.column("text"), _TAG).to_pylist()
                licence: list[str | None] = [re.sub(r"-only|-or-later|\+", "", tag["id"]) if tag else None for tag in tags]
                similarity: list[float | None] = [1.0 if tag else None for tag in tags]
                for i in np.flatnonzero(possible.any(axis=1)):
                    if licence[i] is None:
                        own = word_ends[text_lines[i]:text_lines[i + 1] + 1] - ends[i]
                        licence[i], similarity[i] = find(term[ends[i]:ends[i + 1]], own, np.flatnonzero(possible[i]))
                yield pa.RecordBatch.from_arrays(
                    [part.column("path"), pa.array(licence, pa.string()), pa.array(similarity, pa.float64())], ["path", "licence", "similarity"]
                )

    return files.select("path", "text").mapInArrow(match, "path string, licence string, similarity double")


def file_licences(files: DataFrame) -> DataFrame:
    """The licence of every file ``path, text``, its own or inherited.

    Returns path, licence, similarity (of its own notice) and from_path: the file that states the
    licence, itself or the nearest licence file above. All three are null if there is none, as for a
    null path without a notice. Of several licence files in a directory the first by name counts.
    """
    own = written(notices(files), "notices")
    parts = F.split("path", "/")
    directory = F.array_join(F.slice(parts, F.lit(1), F.size(parts) - 1), "/")
    stated = (
        own.where("licence is not null").where(F.element_at(parts, -1).rlike(LICENCE_FILE))
        .groupBy(directory.alias("directory")).agg(F.min(F.struct("path", "licence")).alias("stated"))
    )
    bare = own.where("licence is null and path is not null").select("path").distinct()
    above = bare.select("path", F.explode(F.sequence(F.lit(0), F.size(parts) - 1)).alias("depth"), parts.alias("parts")).select(
        "path", "depth", F.array_join(F.slice("parts", F.lit(1), F.col("depth")), "/").alias("directory")
    )
    nearest = above.join(stated, "directory").groupBy("path").agg(F.max_by("stated", "depth").alias("stated"))
    return own.join(nearest, "path", "left").select(
        "path", F.coalesce("licence", "stated.licence").alias("licence"), "similarity",
        F.when(F.col("licence").isNotNull(), F.col("path")).otherwise(F.col("stated.path")).alias("from_path"),
    )
