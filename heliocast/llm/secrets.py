"""Secret scans: keys, tokens and passwords in texts, found through a trigram index.

Each block of texts is indexed by the trigrams that the rules need.  A rule's
pattern runs only over the texts that its trigram query selects; a rule without
mandatory trigrams runs over all of them.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from heliocast.llm import tables
from heliocast.llm.arrow_text import text_blocks
from heliocast.llm.trigrams import TrigramIndex, compiled, trigram_query


@dataclass(frozen=True)
class Rule:
    """A kind of secret: matches whose ``group`` is shorter than ``least`` are dropped."""

    kind: str
    pattern: str
    least: int = 0
    group: int = 0


RULES = (
    Rule("assign", r"""(?i:(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+))""", 8, 2),
    Rule("access", r"AKIA[A-Z0-9]+", 16),
    Rule("hex", r"[0-9a-f]{32,}"),
    Rule("github", r"gh[oprsu]_[A-Za-z0-9]{36,}"),
    Rule("slack", r"xox[abprs]-[A-Za-z0-9-]{10,}"),
    Rule("google", r"AIza[A-Za-z0-9_-]{35}"),
    Rule("web_token", r"eyJ[A-Za-z0-9_-]{8,}\.eyJ[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]+"),
    Rule("private_key", r"-----BEGIN [A-Z ]*PRIVATE KEY-----"),
)
BASE_KINDS = ("assign", "access", "hex")
Span = tuple[int, int, int]


class Scanner:
    """Finds ``(start, rule, end)`` of the secrets in each text of a block, in code points."""

    def __init__(self, rules: Sequence[Rule]) -> None:
        self.rules = [(rule, compiled(rule.pattern), trigram_query(rule.pattern)) for rule in rules]
        self.index = TrigramIndex([query for _, _, query in self.rules])

    def scan(self, texts: pa.Array, data: np.ndarray, bounds: np.ndarray) -> list[list[Span]]:
        postings = self.index.postings(data, bounds)
        chosen = np.array([self.index.candidates(query, postings) for _, _, query in self.rules])
        found: list[list[Span]] = [[] for _ in range(len(texts))]
        for i in np.flatnonzero(chosen.any(axis=0)).tolist():
            text = texts[i].as_py() or ""
            for number, (rule, pattern, _) in enumerate(self.rules):
                if chosen[number, i]:
                    found[i] += [(m.start(), number, m.end()) for m in pattern.finditer(text)
                                 if m.end(rule.group) - m.start(rule.group) >= rule.least]
            found[i].sort()
        return found


def find_secrets(docs: DataFrame, rules: Sequence[Rule] = RULES, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(doc_id, secrets)`` for every row: the spans by start, then in the order of the rules.

    Matches of one kind don't overlap; those of different kinds may.  A null
    text has no secrets.
    """
    source = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).cast("string").alias("text"))
    span = pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())])

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scanner = Scanner(rules)
        for rows, data, bounds in text_blocks(batches):
            found = [[{"kind": rules[k].kind, "start": a, "end": b} for a, k, b in x]
                     for x in scanner.scan(rows.column("text"), data, bounds)]
            yield pa.record_batch([rows.column("doc_id"), pa.array(found, pa.list_(span))], ["doc_id", "secrets"])

    kind = source.schema["doc_id"].dataType.simpleString()
    return source.mapInArrow(run, f"doc_id {kind}, secrets array<struct<kind: string, start: bigint, end: bigint>>")


def masked(text: str, found: Iterable[Span], mask: str) -> str:
    """The text with each stretch of overlapping spans replaced by one mask."""
    parts, done = [], 0
    for start, _, end in found:
        if start >= done:
            parts += [text[done:start], mask]
        done = max(done, end)
    return "".join([*parts, text[done:]])


def mask_secrets(docs: DataFrame, rules: Sequence[Rule] = RULES, text_col: str = "text",
                 length_col: str = "n_chars", mask: str = "[secret]") -> DataFrame:
    """``docs`` with masked secrets; a column of text lengths, if there is one, follows the new texts."""
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scanner = Scanner(rules)
        for rows, data, bounds in text_blocks(batches, text_col):
            found = scanner.scan(rows.column(text_col), data, bounds)
            if any(found):
                texts = rows.column(text_col).to_pylist()
                for i, x in enumerate(found):
                    if x:
                        texts[i] = masked(texts[i], x, mask)
                place = rows.schema.get_field_index(text_col)
                rows = rows.set_column(place, rows.schema.field(place), pa.array(texts, rows.schema.field(place).type))
            yield rows

    clean = docs.mapInArrow(run, docs.schema)
    if length_col in docs.columns:
        clean = clean.withColumn(length_col, F.length(text_col).cast(docs.schema[length_col].dataType))
    return clean


def document_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Secrets in every document of the corpus: counts of the main kinds, and all spans."""
    found = find_secrets(tables.read(spark, tables_dir, "documents"))
    base = F.filter("secrets", lambda s: s.kind.isin(*BASE_KINDS))

    def listed(spans):
        return F.concat_ws(",", F.transform(spans, lambda s: F.concat_ws(":", s.kind, s.start.cast("string"), s.end.cast("string"))))

    def counted(kind):
        return F.size(F.filter("secrets", lambda s: s.kind == kind)).cast("bigint").alias(f"n_{kind}")

    counts = [counted(kind) for kind in BASE_KINDS]
    return found.select("doc_id", *counts, F.sha2(listed(base), 256).alias("base_sha256"), listed(F.col("secrets")).alias("spans"))
