"""Licence scans: notices in texts, and licence files that cover their directories.

Sentences of a text are compared with short licence notices, and longer passages with
standard file headers and whole licence texts, by the cosine of sparse TF-IDF vectors.
A file without a notice of its own inherits the licence file of
its nearest ancestor directory.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from heliocast.llm.arrow_text import ALPHANUMERIC, byte_table, gram_hashes, lower_ascii, span_hashes, spans, text_blocks, windows
from heliocast.sources.sinks import materialize

# Usual short notices and titles of each licence, by SPDX identifier.
NOTICES = {
    "MIT": ("Released under the MIT License.", "MIT License", "The MIT License (MIT)"),
    "Apache-2.0": ("Licensed under the Apache License, Version 2.0.", "Apache License Version 2.0, January 2004"),
    "GPL-3.0": ("This work is licensed under the GNU General Public License, version 3.",
                "GNU General Public License Version 3, 29 June 2007"),
    "GPL-2.0": ("This work is licensed under the GNU General Public License, version 2.",
                "GNU General Public License Version 2, June 1991"),
    "LGPL-3.0": ("Licensed under the GNU Lesser General Public License, version 3.",
                 "GNU Lesser General Public License Version 3, 29 June 2007"),
    "LGPL-2.1": ("Licensed under the GNU Lesser General Public License, version 2.1.",
                 "GNU Lesser General Public License Version 2.1, February 1999"),
    "AGPL-3.0": ("Licensed under the GNU Affero General Public License, version 3.",
                 "GNU Affero General Public License Version 3, 19 November 2007"),
    "BSD-3-Clause": ("Use of this source code is governed by a BSD-style 3-clause license.", "BSD 3-Clause License"),
    "BSD-2-Clause": ("BSD 2-Clause License",),
    "MPL-2.0": ("This Source Code Form is subject to the terms of the Mozilla Public License, v.2.0.",
                "Mozilla Public License Version 2.0"),
    "CC-BY-4.0": ("Licensed under CC BY 4.0.", "Creative Commons Attribution 4.0 International"),
    "CC-BY-SA-4.0": ("Licensed under CC BY-SA 4.0.", "Creative Commons Attribution-ShareAlike 4.0 International"),
    "CC-BY-NC-4.0": ("Licensed under CC BY-NC 4.0.", "Creative Commons Attribution-NonCommercial 4.0 International"),
}
# Whole licences (<identifier>.txt) and the headers they recommend for files (<identifier>.header.txt).
_TEXTS_DIR = Path(__file__).resolve().parent / "licence_texts"
# Passages are found by runs of so many words; a copy of a template has at least this share of its runs.
GRAM = 4
LEAST_SHARED = 0.2
_STOP = byte_table(b".!?")
LICENCE_FILES = r"(?i)^(licen[cs]e|copying|unlicense)(\.[a-z]+)?$"


def _words(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes and starts of the words, and the words of each text."""
    data = lower_ascii(data)
    starts, ends, first = spans(ALPHANUMERIC[data], bounds)
    return span_hashes(data, starts, ends), starts, first


def _in_sentence(data: np.ndarray) -> np.ndarray:
    """False where a sentence ends: at a line break, and at a blank after a full stop."""
    inside = data != 0x0A
    inside[1:] &= ~((data[1:] == 0x20) & _STOP[data[:-1]])
    return inside


@dataclass(frozen=True)
class Templates:
    """Words of all templates, the short notices first, and the runs of words that stand once in a template."""

    licences: np.ndarray
    n_notices: int
    sizes: np.ndarray
    terms: np.ndarray
    counts: np.ndarray
    grams: np.ndarray
    gram_template: np.ndarray
    gram_place: np.ndarray


def read_templates() -> Templates:
    """The notices above and the stored licence texts and headers."""
    short = [(licence, text) for licence, texts in NOTICES.items() for text in texts]
    long = [(p.name.removesuffix(".txt").removesuffix(".header"), p.read_text(encoding="utf-8"))
            for p in sorted(_TEXTS_DIR.glob("*.txt"))]
    licences, texts = zip(*short, *long)
    encoded = [t.encode() for t in texts]
    bounds = np.concatenate([[0], np.cumsum([len(t) for t in encoded])])
    hashes, _, first = _words(np.frombuffer(b"".join(encoded), np.uint8), bounds)
    terms, term = np.unique(hashes, return_inverse=True)
    counts = np.zeros((len(terms), len(encoded)))
    np.add.at(counts, (term, np.repeat(np.arange(len(encoded)), np.diff(first))), 1)

    at = windows(first, GRAM)
    owner = np.searchsorted(first, at, side="right") - 1
    keys = np.stack([gram_hashes(hashes, at, GRAM), owner.astype(np.uint64)])
    _, once, n = np.unique(keys, axis=1, return_index=True, return_counts=True)
    once = once[n == 1]
    return Templates(np.array(licences, dtype=object), len(short), np.diff(first), terms, counts,
                     keys[0, once], owner[once], (at - first[owner])[once])


def _passages(hashes: np.ndarray, first: np.ndarray, templates: Templates) -> Iterator[tuple[int, int, int, int]]:
    """``(text, template, begin, end)``: the words of each text that may be a copy of a template."""
    at = windows(first, GRAM)
    grams = gram_hashes(hashes, at, GRAM)
    low = np.minimum(np.searchsorted(templates.grams, grams), len(templates.grams) - 1)
    hit = templates.grams[low] == grams
    at, low = at[hit], low[hit]
    n = np.searchsorted(templates.grams, grams[hit], side="right") - low
    gram = np.repeat(low - np.cumsum(n) + n, n) + np.arange(n.sum())
    at = np.repeat(at, n)
    text, template = np.searchsorted(first, at, side="right") - 1, templates.gram_template[gram]

    pair = text * len(templates.sizes) + template
    order = np.argsort(pair, kind="stable")
    pairs, begins = np.unique(pair[order], return_index=True)
    distinct = np.unique(text * len(templates.grams) + gram)
    shared = np.unique(distinct // len(templates.grams) * len(templates.sizes)
                       + templates.gram_template[distinct % len(templates.grams)], return_counts=True)[1]
    enough = shared >= LEAST_SHARED * np.bincount(templates.gram_template, minlength=len(templates.sizes))[pairs % len(templates.sizes)]
    ends = np.append(begins[1:], len(order))
    for found, a, b in zip(pairs[enough].tolist(), begins[enough].tolist(), ends[enough].tolist()):
        i, which = divmod(found, len(templates.sizes))
        size, places = templates.sizes[which], at[order[a:b]]
        starts = places - templates.gram_place[gram[order[a:b]]]
        values, votes = np.unique(starts, return_counts=True)
        start = values[votes.argmax()]
        if which < templates.n_notices:
            yield i, which, max(start, first[i]), min(start + size, first[i + 1])
        else:
            # Of a long template a part may be left out or something put in.
            near = places[np.abs(starts - start) <= size // 4]
            yield i, which, near[0], near[-1] + GRAM


def _known(hashes: np.ndarray, terms: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places of the words that templates have, and their terms."""
    term = np.minimum(np.searchsorted(terms, hashes), len(terms) - 1)
    at = np.flatnonzero(terms[term] == hashes)
    return at, term[at]


def term_weights(docs: DataFrame) -> np.ndarray:
    """Inverse document frequency of the templates' words over all texts; last, that of an unseen word."""
    terms = read_templates().terms

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = np.zeros(len(terms) + 1, np.int64)
        for rows, data, bounds in text_blocks(batches):
            hashes, _, first = _words(data, bounds)
            at, term = _known(hashes, terms)
            owner = np.searchsorted(first, at, side="right") - 1
            found[:-1] += np.bincount(np.unique(owner * len(terms) + term) % len(terms), minlength=len(terms))
            found[-1] += rows.num_rows
        yield pa.record_batch([pa.array(np.arange(len(found))), pa.array(found)], ["term", "n"])

    sums = docs.select("text").mapInArrow(run, "term bigint, n bigint").groupBy("term").agg(F.sum("n")).collect()
    found = np.zeros(len(terms) + 1)
    for term, n in sums:
        found[term] = n
    return np.log((1 + found[-1]) / (1 + np.append(found[:-1], 0))) + 1


def notices(files: DataFrame, least: float = 0.6) -> DataFrame:
    """``(path, doc_id, licence, similarity)``: the template nearest to any part of each text, or null below ``least``.

    A header or whole licence goes before short notices, since licences mention each other.
    """
    source = files.select("path", "doc_id", F.col("text").cast("string").alias("text"))
    weights = term_weights(source)
    templates = read_templates()
    terms, short = templates.terms, templates.n_notices
    vectors = templates.counts * weights[:-1, None]
    vectors /= np.linalg.norm(vectors, axis=0)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, data, bounds in text_blocks(batches):
            hashes, starts, first = _words(data, bounds)
            begins, _, sentences = spans(_in_sentence(data), bounds)
            sentence = np.searchsorted(begins, starts, side="right") - 1
            at, term = _known(hashes, terms)
            # Weights of equal words in one sentence add up; a word that no template has counts as unseen.
            key, which = np.unique(sentence[at] * len(terms) + term, return_inverse=True)
            tf_idf = np.bincount(which, minlength=len(key)) * weights[key % len(terms)]
            others = np.bincount(sentence, minlength=len(begins)) - np.bincount(sentence[at], minlength=len(begins))
            norm = np.sqrt(np.bincount(key // len(terms), tf_idf ** 2, len(begins)) + others * weights[-1] ** 2)
            cosine = np.stack([np.bincount(key // len(terms), tf_idf * vectors[key % len(terms), i], len(begins))
                               for i in range(short)], axis=1) / np.maximum(norm, 1e-12)[:, None]
            best = np.zeros((rows.num_rows, len(templates.sizes)))
            np.maximum.at(best[:, :short], np.repeat(np.arange(rows.num_rows), np.diff(sentences)), cosine)

            every = np.full(len(hashes), len(terms))
            every[at] = term
            for text, template, begin, end in _passages(hashes, first, templates):
                passage = np.bincount(every[begin:end], minlength=len(terms) + 1).astype(float)
                # Unseen words are taken as different ones.
                unseen, passage = passage[-1], passage[:-1] * weights[:-1]
                size = np.sqrt(passage @ passage + unseen * weights[-1] ** 2)
                best[text, template] = max(best[text, template], passage @ vectors[:, template] / size)
            best[(best[:, short:] >= least).any(axis=1), :short] = 0
            similarity = best.max(axis=1)
            chosen = np.where(similarity >= least, templates.licences[best.argmax(axis=1)], None)
            yield pa.record_batch([rows.column("path"), rows.column("doc_id"), pa.array(chosen, pa.string()), pa.array(similarity)],
                                  ["path", "doc_id", "licence", "similarity"])

    kind = source.schema["doc_id"].dataType.simpleString()
    return source.mapInArrow(run, f"path string, doc_id {kind}, licence string, similarity double")


def file_licences(files: DataFrame, least: float = 0.6) -> DataFrame:
    """``(doc_id, path, licence, similarity, inherited_from)`` for every file.

    ``files`` has ``path``, ``doc_id`` and ``text``.  ``inherited_from`` is the
    directory whose licence file covers a file without a notice; the licence is
    null if none does.  Of several licence files in one directory, the one most
    like its template counts.  Files without path inherit nothing; repeated rows
    are judged alike.
    """
    found = materialize(notices(files, least)
                        .withColumn("directory", F.regexp_replace("path", r"/?[^/]*$", ""))
                        .withColumn("name", F.regexp_extract("path", r"([^/]*)$", 1)))
    covers = (found.where(F.col("name").rlike(LICENCE_FILES) & F.col("licence").isNotNull())
              .groupBy(F.col("directory").alias("ancestor"))
              .agg(F.max_by("licence", F.struct("similarity", "licence")).alias("covering")))
    steps = F.split("directory", "/")
    ancestors = F.transform(F.sequence(F.lit(0), F.size(steps)), lambda n: F.array_join(F.slice(steps, 1, n), "/"))
    # Directories are resolved once each, however many files they hold.
    nearest = (found.select("directory").distinct().select("directory", F.explode(F.array_distinct(ancestors)).alias("ancestor"))
               .join(covers, "ancestor").groupBy("directory")
               .agg(F.max_by(F.struct("ancestor", "covering"), F.length("ancestor")).alias("from")))
    own = F.col("licence").isNotNull()
    return (found.join(nearest, "directory", "left")
            .select("doc_id", "path", F.coalesce("licence", "from.covering").alias("licence"), "similarity",
                    F.when(~own, F.col("from.ancestor")).alias("inherited_from")))
