"""Links between two tokenizers against all pairs of tokens, and whole rows against the libraries."""

import collections
import hashlib
import os
import random
from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from heliocast.llm import bpe, token_alignment
from heliocast.llm.arrow_text import text_blocks
from heliocast.session import work_root

TEXTS = [None, "", " ", "  two  blanks ", "a", "tab\tline\n\nend ", "written out <|endoftext|> </s> <0x41>", "▁ is no blank", "naïve 日本語 🙂 x\x00y",
         "The licensing of internationalisation, 12345 times!", "word " * 3000, "The licensing of internationalisation, 12345 times!"]


def test_links_match_all_overlaps():
    rnd = random.Random(4)
    for _ in range(500):
        n, share = rnd.randint(1, 60), rnd.choice([0.3, 0.7, 0.95])
        a, b = (sorted({n, *(x for x in range(1, n) if rnd.random() < share)}) for _ in range(2))
        i, j, last = token_alignment.align(np.array(a), np.array(b))
        want = [(x, y) for x in range(len(a)) for y in range(len(b)) if max([0, *a][x], [0, *b][y]) < min(a[x], b[y])]
        assert list(zip(i.tolist(), j.tolist())) == want
        assert [a[k] for k in last] == sorted({*a} & {*b})


def test_pieces_equal_the_library_on_whole_texts(docs):
    encoder = token_alignment.SentencePieces(token_alignment.read_model())
    texts = [t for t in TEXTS if t and "▁" not in t]
    found = []
    for _, data, bounds in text_blocks(docs([f" {t}" for t in texts]).toArrow().to_batches()):
        ids, cuts = encoder.encode(data, bounds)
        found += [ids[a:b].tolist() for a, b in zip(cuts[:-1], cuts[1:])]
    assert found == encoder.library.encode(texts)


def test_pieces_are_encoded_together_like_one_by_one():
    pieces = [" The", " internationalisation", "\n\n", " naïve", "日本語", " 🙂", "<|", "x", " ", "\x00", " 12345", " zqxjkvb"] * 100
    library = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], bpe.VOCABULARY))
    encoder, _ = token_alignment._encoders(bpe.read_vocabulary(), token_alignment.read_model())
    ids, counts = encoder.encode_pieces([piece.encode() for piece in pieces])
    found = [x.tolist() for x in np.split(ids, np.cumsum(counts)[:-1])]
    assert found == [library.encode(piece, add_special_tokens=False).ids for piece in pieces]


def test_rows_match_the_libraries(docs):
    folder = os.environ["TOKENIZER_DIR"]
    first = Tokenizer.from_file(os.path.join(folder, bpe.VOCABULARY))
    first.encode_special_tokens = True
    second = SentencePieceProcessor(model_file=os.path.join(folder, token_alignment.PIECE_VOCABULARY))
    tables = bpe.load(bpe.read_vocabulary())
    links, rows = collections.Counter(), {}
    for i, text in enumerate(TEXTS):
        if not text or "▁" in text:
            rows[i] = ((0,) * 3, [], "")
            continue
        a, b = first.encode(f" {text}", add_special_tokens=False).ids, second.encode(text)
        sizes = [1 if second.is_byte(x) else len(second.id_to_piece(x).replace("▁", " ").encode()) for x in b]
        ends_a, ends_b = np.cumsum(tables.sizes[a]), np.cumsum(sizes)
        own = [(a[np.searchsorted(ends_a, end)], b[np.searchsorted(ends_b, end)]) for end in np.union1d(ends_a, ends_b)]
        cuts = [0, *np.intersect1d(ends_a, ends_b)]
        groups = ["|".join(",".join(str(x) for x, end in zip(ids, ends) if low < end <= high) for ids, ends in ((a, ends_a), (b, ends_b)))
                  for low, high in zip(cuts[:-1], cuts[1:])]
        links.update(own)
        rows[i] = (len(a), len(b), len(groups)), own, hashlib.sha256(";".join(groups).encode()).hexdigest()
    best = {b: max(n for (_, other), n in links.items() if other == b) for _, b in links}
    want = {i: (*counts, len(own), sum(links[x] == best[x[1]] for x in own), sum(links[x] for x in own), digest)
            for i, (counts, own, digest) in rows.items()}
    got = {r[0]: tuple(r)[1:] for r in token_alignment.align_tokenizers(docs(TEXTS)).collect()}
    assert got == want
    assert token_alignment.align_tokenizers(docs([])).count() == 0


def test_tasks_hold_few_chapters_at_a_time(spark, docs):
    root = Path(work_root(spark).removeprefix("file:"))
    before = {*root.glob("alignment-*")}
    texts = ["word " * (token_alignment.CHAPTER_BYTES // 5)] * 10
    rows = token_alignment.align_tokenizers(docs(texts).coalesce(1)).collect()
    assert len({tuple(r)[1:] for r in rows}) == 1 and len(rows) == 10
    stored = [pq.ParquetFile(f).metadata for folder in {*root.glob("alignment-*")} - before for f in folder.glob("*.parquet")]
    groups = [meta.row_group(i).num_rows for meta in stored for i in range(meta.num_row_groups)]
    assert sum(groups) == 10 and max(groups) <= token_alignment.CHAPTERS_AT_ONCE
