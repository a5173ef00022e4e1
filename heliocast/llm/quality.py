"""Quality rules: counts per text, and how far a text lies from its language.

Each document's histograms of character classes and of common words are
compared with references by Jensen-Shannon distance.  The references are the
mean histograms of each language over all documents that pass the counting
rules, so one source or one very long text has no more say than its documents.
A document may be like its own language or like any widespread one, since labels
err.  A language with too few documents for a mean is judged by the counts alone.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from heliocast.llm import tables
from heliocast.llm.arrow_text import NOT_SPACE, byte_table, gram_hashes, scramble, span_hashes, spans, text_blocks, windows
from heliocast.operators.common import bounded_broadcast
from heliocast.sources.sinks import materialize

# Frequent function words of English, French, German and Spanish.
COMMON_WORDS = (
    "the of and to in is that for it with as was "
    "le la les de des et en un une est que pour "
    "der die und den von zu das mit sich ist auf dem "
    "el y los del las por con se para no lo al").split()

_UPPER = byte_table(range(0x41, 0x5B))
_LOWER = byte_table(range(0x61, 0x7B))
_DIGIT = byte_table(range(0x30, 0x3A))
_STOP = byte_table(b".,;:!?'\"()-")
_OTHER_LETTER = byte_table(range(0xC0, 0x100))
_CONTINUATION = byte_table(range(0x80, 0xC0))
_SYMBOL = byte_table(b"#*$%&|<>")
# Digits are left out: a number or key in a short text says nothing about its language.
CHARACTER_CLASSES = (
    _UPPER, _LOWER, ~NOT_SPACE, _STOP, _OTHER_LETTER,
    NOT_SPACE & ~(_UPPER | _LOWER | _DIGIT | _STOP | _OTHER_LETTER | _CONTINUATION))

# A mean over fewer documents says little about a language.
LEAST_DOCUMENTS = 30
# More languages than that, of half a kilobyte each, are joined by a shuffle.
MOST_BROADCAST = 100_000
# Widespread languages have this share of the documents, so there are at most 1,000.
WIDESPREAD_SHARE = 0.001
# Entries of a mean: the classes, the common words and all other words.
WIDTH = len(CHARACTER_CLASSES) + len(COMMON_WORDS) + 1
# Bytes are counted in stretches, since counting widens them.
_STRETCH = 1 << 20


@dataclass(frozen=True)
class Limits:
    """Texts beyond these are rejected; shorter ones than a guard skip its distance."""

    least_words: int = 50
    repeat_percent: int = 50
    class_distance: float = 0.14
    class_guard: int = 200
    word_distance: float = 0.22
    word_guard: int = 300


def _repeated(hashes: np.ndarray, owner: np.ndarray) -> np.ndarray:
    """Whether an item's text holds it more than once."""
    keys = hashes ^ scramble(owner.astype(np.uint64))
    ordered = np.sort(keys)
    twice = ordered[1:][ordered[1:] == ordered[:-1]]
    if not len(twice):
        return np.zeros(len(keys), bool)
    return twice[np.minimum(np.searchsorted(twice, keys), len(twice) - 1)] == keys


def _copies(hashes: np.ndarray, owner: np.ndarray, n_texts: int) -> np.ndarray:
    """How many items of each text equal an earlier one."""
    firsts = np.unique(hashes ^ scramble(owner.astype(np.uint64)), return_index=True)[1]
    return np.bincount(owner, minlength=n_texts) - np.bincount(owner[firsts], minlength=n_texts)


def _byte_counts(data: np.ndarray) -> np.ndarray:
    counts = np.bincount(data[:_STRETCH], minlength=256)
    for start in range(_STRETCH, len(data), _STRETCH):
        counts += np.bincount(data[start:start + _STRETCH], minlength=256)
    return counts


def measure(data: np.ndarray, bounds: np.ndarray) -> dict[str, np.ndarray]:
    """Counts and histograms of every text of a block."""
    inside = NOT_SPACE[data]
    starts, ends, first = spans(inside, bounds)
    words = span_hashes(data, starts, ends)
    n_words = np.diff(first)
    owner = np.repeat(np.arange(len(n_words)), n_words)

    at = windows(first, 3)
    repeated = at[_repeated(gram_hashes(words, at, 3), owner[at])]
    covered = np.zeros(len(words), bool)
    for i in range(3):
        covered[repeated + i] = True

    line_starts, line_ends, lines = spans(data != 0x0A, bounds)
    filled = np.searchsorted(starts, line_ends) > np.searchsorted(starts, line_starts)
    line_owner = np.repeat(np.arange(len(n_words)), np.diff(lines))[filled]
    line_hashes = span_hashes(data, line_starts[filled], line_ends[filled])

    common = _common_hashes()
    place = np.minimum(np.searchsorted(common, words), len(common) - 1)
    known = common[place] == words
    by_word = np.bincount(owner[known] * len(common) + place[known], minlength=len(n_words) * len(common))
    by_word = by_word.reshape(len(n_words), len(common))
    by_byte = np.array([_byte_counts(data[a:b]) for a, b in pairwise(bounds.tolist())])
    return {
        "n_words": n_words,
        "word_chars": by_byte @ (NOT_SPACE & ~_CONTINUATION).astype(int),
        "n_symbols": by_byte @ _SYMBOL.astype(int),
        "n_dup_lines": _copies(line_hashes, line_owner, len(n_words)),
        "n_repeat_words": np.array([np.count_nonzero(covered[a:b]) for a, b in pairwise(first.tolist())]),
        "classes": by_byte @ np.array(CHARACTER_CLASSES, int).T,
        "common": np.hstack([by_word, (n_words - by_word.sum(axis=1))[:, None]]),
    }


def _common_hashes() -> np.ndarray:
    encoded = [w.encode() for w in COMMON_WORDS]
    ends = np.cumsum([len(w) for w in encoded])
    data = np.frombuffer(b"".join(encoded), np.uint8)
    return np.unique(span_hashes(data, ends - [len(w) for w in encoded], ends))


def _base_failed(found: dict[str, np.ndarray], limits: Limits) -> np.ndarray:
    return ((found["n_words"] < limits.least_words)
            | (100 * found["n_repeat_words"] > limits.repeat_percent * found["n_words"]))


def _shares(counts: np.ndarray) -> np.ndarray:
    return counts / np.maximum(counts.sum(axis=1, keepdims=True), 1)


def distances(counts: np.ndarray, references: Iterable[np.ndarray]) -> np.ndarray:
    """Jensen-Shannon distance (0 to 1) of each histogram to the nearest reference.

    A reference is one histogram for all, or an array with one for each.
    """
    def divergence(p: np.ndarray, middle: np.ndarray) -> np.ndarray:
        return (p * np.log2(np.where(p > 0, p, 1) / np.where(p > 0, middle, 1))).sum(axis=1)

    shares, nearest = _shares(counts), np.ones(len(counts))
    for reference in references:
        middle = (shares + reference) / 2
        both = divergence(shares, middle) + divergence(np.broadcast_to(reference, shares.shape), middle)
        nearest = np.minimum(nearest, np.sqrt(np.maximum(both / 2, 0)))
    return nearest


_COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
_HISTOGRAMS = ("classes", "common")


@dataclass(frozen=True)
class References:
    """Mean histograms, classes before words: those of widespread languages, and ``(lang, mean)`` of every language."""

    widespread: np.ndarray
    by_language: DataFrame

    def attach(self, rows: DataFrame, lang_col: str = "lang") -> tuple[DataFrame, str]:
        """``rows`` with the mean of each row's own language, null if it has none, and that column's name."""
        mean = tables.unused_name(rows, "mean")
        key = tables.unused_name(rows, "key")
        means = self.by_language.select(F.col("lang").alias(key), F.col("mean").alias(mean))
        own = F.coalesce(F.col(f"`{lang_col}`").cast("string"), F.lit(""))
        return rows.join(means, own == F.col(key), "left").drop(key), mean


def measure_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang") -> DataFrame:
    """Id, language, counts and histograms of every document."""
    source = docs.select(F.col(id_col).alias("doc_id"), F.col(lang_col).cast("string").alias("lang"),
                         F.col(text_col).cast("string").alias("text"))

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, data, bounds in text_blocks(batches):
            found = measure(data, bounds)
            yield pa.record_batch([rows.column("doc_id"), rows.column("lang"), *(pa.array(found[c]) for c in _COUNTS),
                                   *(pa.array(list(found[c])) for c in _HISTOGRAMS)],
                                  ["doc_id", "lang", *_COUNTS, *_HISTOGRAMS])

    kind = source.schema["doc_id"].dataType.simpleString()
    return source.mapInArrow(run, ", ".join([f"doc_id {kind}", "lang string", *(f"{c} bigint" for c in _COUNTS),
                                             *(f"{c} array<bigint>" for c in _HISTOGRAMS)]))


def _measured(batch: pa.RecordBatch) -> dict[str, np.ndarray]:
    found = {c: batch.column(c).to_numpy(zero_copy_only=False) for c in _COUNTS}
    for c in _HISTOGRAMS:
        found[c] = batch.column(c).flatten().to_numpy(zero_copy_only=False).reshape(batch.num_rows, -1)
    return found


def _mean_histograms(measures: DataFrame, limits: Limits, near: References | None) -> References:
    """Means by language over the documents that pass, given references by their distances too."""
    rows, own = near.attach(measures) if near else (measures, None)
    widespread = near.widespread if near else None

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = _measured(batch)
            passed = judge(found, batch.column(own), widespread, limits)["kept"] if own else ~_base_failed(found, limits)
            shares = np.hstack([np.ones((len(passed), 1)), *(_shares(found[c]) for c in _HISTOGRAMS)])
            langs = np.array(batch.column("lang").fill_null("").to_pylist(), dtype=object)
            for lang in set(langs[passed]):
                sums = shares[passed & (langs == lang)].sum(axis=0)
                yield pa.record_batch([pa.array([lang] * len(sums)), pa.array(np.arange(len(sums))), pa.array(sums)],
                                      ["lang", "i", "x"])

    sums = (rows.mapInArrow(run, "lang string, i bigint, x double").groupBy("lang", "i").agg(F.sum("x").alias("x"))
            .groupBy("lang").agg(F.array_sort(F.collect_list(F.struct("i", "x")))["x"].alias("sums")))
    n = F.col("sums")[0]
    means = bounded_broadcast(
        sums.select("lang", n.alias("n"), F.transform(F.slice("sums", 2, WIDTH), lambda x: x / n).alias("mean"))
        .where(F.col("n") >= LEAST_DOCUMENTS), MOST_BROADCAST)
    total = means.agg(F.sum("n")).first()[0] or 0
    most = means.where(F.col("n") >= WIDESPREAD_SHARE * total).orderBy("lang").select("mean").collect()
    return References(np.array([r.mean for r in most]).reshape(-1, WIDTH), means.select("lang", "mean"))


def language_references(measures: DataFrame, limits: Limits = Limits()) -> References:
    """References of every language with enough documents.

    A first mean still holds the odd texts that pass the counting rules.  The
    references are the means over the texts within the limits of that one.
    """
    return _mean_histograms(measures, limits, _mean_histograms(measures, limits, None))


def judge(found: dict[str, np.ndarray], own: pa.Array, widespread: np.ndarray, limits: Limits) -> dict[str, np.ndarray]:
    """The counts with distances and verdict added; without an ``own`` mean of its language a text isn't judged by distance."""
    known = own.is_valid().to_numpy(zero_copy_only=False)
    means = own.drop_null().flatten().to_numpy(zero_copy_only=False).reshape(-1, WIDTH)
    near = {}
    for name, part in (("classes", slice(len(CHARACTER_CLASSES))), ("common", slice(len(CHARACTER_CLASSES), None))):
        near[name] = distances(found[name], widespread[:, part])
        near[name][known] = np.minimum(near[name][known], distances(found[name][known], [means[:, part]]))
    far = (((near["classes"] > limits.class_distance) & (found["word_chars"] >= limits.class_guard))
           | ((near["common"] > limits.word_distance) & (found["n_words"] >= limits.word_guard)))
    base_failed = _base_failed(found, limits)
    return found | {"base_failed": base_failed, "kept": ~base_failed & ~(far & known),
                    "class_distance": near["classes"], "word_distance": near["common"]}


_REPORT = {**dict.fromkeys(_COUNTS, "bigint"), "base_failed": "boolean", "kept": "boolean",
           "class_distance": "double", "word_distance": "double"}


def quality_report(docs: DataFrame, limits: Limits = Limits(), id_col: str = "doc_id",
                   text_col: str = "text", lang_col: str = "lang") -> DataFrame:
    """One row per document with its counts, distances and verdict.

    Null and blank texts have no words and fail.  Repeated rows are judged alike.
    A null language is one like the others.  For a language without reference the
    counting rules alone decide.
    """
    measures = materialize(measure_documents(docs, id_col, text_col, lang_col))
    references = language_references(measures, limits)
    rows, own = references.attach(measures)
    widespread = references.widespread

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = judge(_measured(batch), batch.column(own), widespread, limits)
            yield pa.record_batch([batch.column("doc_id"), *(pa.array(found[c]) for c in _REPORT)], ["doc_id", *_REPORT])

    kind = measures.schema["doc_id"].dataType.simpleString()
    return rows.mapInArrow(run, ", ".join([f"doc_id {kind}", *(f"{c} {t}" for c, t in _REPORT.items())]))


def keep_good(docs: DataFrame, limits: Limits = Limits(), text_col: str = "text", lang_col: str = "lang") -> DataFrame:
    """The rows of ``docs`` whose text passes, with all their columns.

    Texts are read twice, for the references and for the verdicts, which costs
    less than a shuffle of all of them.
    """
    anonymous = docs.select(F.lit(0).alias("doc_id"), F.col(text_col).alias("text"), F.col(lang_col).alias("lang"))
    references = language_references(materialize(measure_documents(anonymous)), limits)
    judged, own = references.attach(docs, lang_col)
    widespread = references.widespread

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, data, bounds in text_blocks(batches, text_col):
            kept = judge(measure(data, bounds), rows.column(own), widespread, limits)["kept"]
            yield rows.drop_columns([own]).filter(pa.array(kept))

    return judged.mapInArrow(run, docs.schema)


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts, distances to the language references and verdict of every document in the corpus."""
    return quality_report(tables.read(spark, tables_dir, "documents"))
