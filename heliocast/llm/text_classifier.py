"""Quality classifier: boosted trees over statistics of the text alone.

The statistics are shares, so they say how a text is written and not how long
it is, and one more for its length.  The trees are fitted on a bounded sample of
labelled documents; every document is scored where its text is read.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from heliocast.llm import boosted_trees, tables
from heliocast.llm.arrow_text import text_blocks
from heliocast.llm.boosted_trees import Settings, Trees
from heliocast.llm.quality import measure

# Labelled documents that a model is fitted on at most.
SAMPLE_ROWS = 100_000
# A fifth of all ids is kept out of every fit.
FOLDS = 5
GOOD_SCORE = 0.3


def statistics(data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """One row of numbers for each text of a block."""
    found = measure(data, bounds)
    words, chars = np.maximum(found["n_words"], 1), np.maximum(found["word_chars"], 1)
    return np.column_stack([
        np.log1p(found["n_words"]), found["word_chars"] / words, found["n_symbols"] / chars, found["n_symbols"] / words,
        found["n_dup_lines"] / words, found["n_repeat_words"] / words,
        found["classes"] / chars[:, None], found["common"] / words[:, None]])


def fold(id_col: str) -> F.Column:
    """Number of an id's fold; the ids of fold 0 are held out."""
    return F.crc32(F.col(id_col).cast("string")) % FOLDS


def labelled_sample(docs: DataFrame, labels: DataFrame, sample_rows: int = SAMPLE_ROWS) -> tuple[np.ndarray, np.ndarray]:
    """Statistics and labels of labelled documents outside fold 0.

    ``labels`` has ``doc_id`` and ``label``, 0 or 1; rows where either is null
    don't count.  Beyond ``sample_rows`` labels, a share of the ids is drawn by hash.
    """
    usable = labels.select("doc_id", F.col("label").cast("int").alias("label")).where(fold("doc_id") != 0).dropna()
    share = min(1.0, sample_rows / max(usable.count(), 1))
    place = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 32)) / F.lit(float(1 << 32))
    drawn = usable.where(place < share)
    # The sample is bounded, so it can go to all tasks.
    source = docs.select("doc_id", F.col("text").cast("string").alias("text")).join(F.broadcast(drawn), "doc_id")

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, data, bounds in text_blocks(batches):
            table = statistics(data, bounds).astype(np.float32)
            yield pa.record_batch([rows.column("doc_id"), rows.column("label"), pa.array([x.tobytes() for x in table], pa.binary())],
                                  ["doc_id", "label", "numbers"])

    kind = source.schema["doc_id"].dataType.simpleString()
    found = source.mapInArrow(run, f"doc_id {kind}, label int, numbers binary").toPandas()
    found = found.sort_values(["doc_id", "label", "numbers"])
    width = statistics(np.empty(0, np.uint8), np.zeros(2, np.int64)).shape[1]
    return np.frombuffer(b"".join(found["numbers"]), np.float32).reshape(-1, width), found["label"].to_numpy(np.float64)


def fit_classifier(docs: DataFrame, labels: DataFrame, settings: Settings = Settings(), sample_rows: int = SAMPLE_ROWS) -> Trees:
    """A model of ``labels`` (``doc_id``, ``label``) from the texts of ``docs`` (``doc_id``, ``text``)."""
    return boosted_trees.fit(*labelled_sample(docs, labels, sample_rows), settings)


def score_texts(docs: DataFrame, model: Trees, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(doc_id, score)`` for every row: how likely its text has label 1.

    A null text is scored like an empty one; equal texts get equal scores.
    """
    source = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).cast("string").alias("text"))

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, data, bounds in text_blocks(batches):
            scores = model.score(statistics(data, bounds).astype(np.float32))
            yield pa.record_batch([rows.column("doc_id"), pa.array(scores)], ["doc_id", "score"])

    kind = source.schema["doc_id"].dataType.simpleString()
    return source.mapInArrow(run, f"doc_id {kind}, score double")


def document_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality score of every document in the corpus, by a model of the labelled ones."""
    docs = tables.read(spark, tables_dir, "documents")
    labels = tables.read(spark, tables_dir, "labels").select("doc_id", F.col("quality").alias("label"))
    scored = score_texts(docs, fit_classifier(docs, labels))
    return scored.select("doc_id", F.coalesce(fold("doc_id") == 0, F.lit(False)).alias("held_out"), "score",
                         (F.col("score") >= GOOD_SCORE).cast("int").alias("predicted"))
