"""Training conversations from reply trees.

Self-joins that double their reach enumerate the path from each leaf to its
root, so a thread of a thousand replies takes ten rounds.  The branches of a tree
are ranked by score, and each chosen one becomes one formatted conversation with
a loss mask over the assistant's texts.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from heliocast.sources.sinks import materialize

TURN, TEXT, END = "<|turn|>", "<|text|>", "<|end|>"
# Control strings of this and of other common templates, which no text may hold unescaped.
CONTROL = (TURN, TEXT, END, "<|im_start|>", "<|im_end|>", "<|endoftext|>", "<s>", "</s>", "[INST]", "[/INST]", "<<SYS>>", "<</SYS>>")
_TAILS = "|".join(re.escape(c[1:]) for c in CONTROL)
_PLAIN = re.compile(rf"([<\[])(\\*)({_TAILS})")
_ESCAPED = re.compile(rf"([<\[])\\(\\*)({_TAILS})")
Turn = tuple[str, str]


def escape(text: str) -> str:
    """Put one more backslash after the first character of each control string."""
    return _PLAIN.sub(r"\1\\\2\3", text)


def unescape(text: str) -> str:
    return _ESCAPED.sub(r"\1\2\3", text)


def format_turns(turns: Iterable[Turn], trained: str = "assistant") -> tuple[str, list[tuple[int, int]]]:
    """One conversation as a string, and the start and end of each text to learn from."""
    parts, mask, length = [], [], 0
    for role, text in turns:
        head, body = TURN + escape(role) + TEXT, escape(text)
        if role == trained:
            mask.append((length + len(head), length + len(head) + len(body)))
        parts += [head, body, END]
        length += len(head) + len(body) + len(END)
    return "".join(parts), mask


def read_turns(formatted: str) -> list[Turn]:
    """The turns of a formatted conversation, as they were."""
    turns = []
    for part in formatted.split(TURN)[1:]:
        role, text = part.removesuffix(END).split(TEXT)
        turns.append((unescape(role), unescape(text)))
    return turns


def reply_paths(messages: DataFrame) -> DataFrame:
    """``(leaf, id, height)``: every message on the way from each leaf to its root.

    ``messages`` has unique ``id`` and ``parent``; a parent that is null or
    missing makes a root.  Replies that lead into a circle have no root and are
    left out.
    """
    ids = messages.select("id")
    up = messages.select("id", F.col("parent").alias("to")).join(ids.withColumnRenamed("id", "to"), "to", "left_semi")
    jumps, limit = [materialize(up.select("id", "to"))], messages.count()
    while not jumps[-1].isEmpty() and 1 << len(jumps) <= 2 * limit:
        last = jumps[-1]
        jumps.append(materialize(last.alias("a").join(last.alias("b"), F.col("a.to") == F.col("b.id"))
                                 .select(F.col("a.id").alias("id"), F.col("b.to").alias("to"))))
    endless = jumps[-1].select("id")
    leaves = ids.join(up.select(F.col("to").alias("id")), "id", "left_anti").join(endless, "id", "left_anti")
    paths = leaves.select(F.col("id").alias("leaf"), "id", F.lit(0).cast("bigint").alias("height"))
    for power in reversed(range(len(jumps) - 1)):
        further = (paths.join(jumps[power], "id")
                   .select("leaf", F.col("to").alias("id"), (F.col("height") + (1 << power)).alias("height")))
        paths = materialize(paths.union(further))
    return paths


def conversations(messages: DataFrame, branches: int | None = None) -> DataFrame:
    """``(root, leaf, rank, formatted, mask)``: the best ``branches`` paths of each tree, or all of them.

    ``messages`` has ``id``, ``parent``, ``role``, ``text`` and ``score``.  A path
    scores the mean of its messages, null being 0; the smaller leaf wins a tie.
    Null roles and texts are empty.
    """
    steps = reply_paths(messages).join(messages.select("id", "role", "text", "score"), "id")
    turn = F.struct((-F.col("height")).alias("at"), F.coalesce("role", F.lit("")).alias("role"),
                    F.coalesce("text", F.lit("")).alias("text"))
    paths = steps.groupBy("leaf").agg(F.max_by("id", "height").alias("root"), F.avg(F.coalesce("score", F.lit(0.0))).alias("score"),
                                      F.array_sort(F.collect_list(turn)).alias("turns"))
    best = Window.partitionBy("root").orderBy(F.desc("score"), "leaf")
    paths = paths.withColumn("rank", F.row_number().over(best))
    if branches is not None:
        paths = paths.where(F.col("rank") <= branches)
    paths = paths.select("root", "leaf", "rank", "turns")
    spans = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            made = [format_turns((t["role"], t["text"]) for t in turns.as_py()) for turns in batch.column("turns")]
            masks = [[{"start": a, "end": b} for a, b in mask] for _, mask in made]
            yield pa.record_batch([*(batch.column(c) for c in ("root", "leaf", "rank")),
                                   pa.array([text for text, _ in made], pa.string()), pa.array(masks, spans)],
                                  ["root", "leaf", "rank", "formatted", "mask"])

    kind = paths.schema["root"].dataType.simpleString()
    return paths.mapInArrow(run, f"root {kind}, leaf {kind}, rank int, formatted string, mask array<struct<start: bigint, end: bigint>>")


def conversation_digests(formatted: DataFrame, keep: Sequence[str] = ("leaf",)) -> DataFrame:
    """Counts and digests of the turns and of the texts under the mask, read back from ``formatted``."""
    def digest(text: str) -> str:
        return hashlib.sha256(text.encode()).hexdigest()

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            columns: list[list] = [[] for _ in range(5)]
            for text, mask in zip(batch.column("formatted").to_pylist(), batch.column("mask").to_pylist()):
                turns = read_turns(text)
                learned = "".join(unescape(text[m["start"]:m["end"]]) for m in mask)
                for column, value in zip(columns, (len(turns), digest("".join(f"{r}\n{t}\n" for r, t in turns)),
                                                   len(learned), digest(learned), len(text))):
                    column.append(value)
            kinds = (pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64())
            yield pa.record_batch([*(batch.column(c) for c in keep), *(pa.array(c, k) for c, k in zip(columns, kinds))],
                                  [*keep, "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"])

    kept = ", ".join(f"{c} {formatted.schema[c].dataType.simpleString()}" for c in keep)
    return formatted.mapInArrow(run, f"{kept}, n_turns bigint, turns_sha256 string, loss_chars bigint, "
                                     "loss_sha256 string, formatted_chars bigint")
