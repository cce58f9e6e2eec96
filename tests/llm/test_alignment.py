"""Token alignment against a plain version that encodes whole texts and compares all token pairs."""

from __future__ import annotations

import hashlib
import random
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from cloakwork.llm import alignment
from cloakwork.llm.tokens import tokenizer_file

DOCS = "doc_id long, text string, n_a string, pair string"  # the last two clash with names used inside


def _texts() -> list[str | None]:
    """Made-up prose and odd characters: runs of spaces, other white space, special tokens, marks of the vocabularies."""
    rng = random.Random(8)
    parts = ["word", "Wörter", "été,", "don't", "12345", "日本語", "<|endoftext|>", "<s>", "<0x0A>", "é", "😀", "x_y", "...", "a\x00b", "“q”"]
    gaps = [" "] * 9 + ["  ", "\n", "\n ", " \n", "\t", " ", "   ", "　", "\r\n", "   ", "  ", "\x1c ", "\x85 "]
    out = ["".join(rng.choice(parts) + rng.choice(gaps) for _ in range(rng.randint(1, 40))) for _ in range(150)]
    return out + [None, "", " ", "  ", "\n", " a", "a ", "a  ", "a▁b", "▁", out[0], "x" * 5000, "é " * 2000]


def _plain(texts: dict[int, str | None]) -> dict[int, tuple]:
    a, b = Tokenizer.from_file(tokenizer_file("byte_bpe_50k.json")), SentencePieceProcessor(model_file=tokenizer_file("piece_bpe_32k.model"))
    a.encode_special_tokens = True
    byte_of, links, groups, sizes = alignment._byte_characters(), {}, {}, {}
    for i, text in texts.items():
        whole = (" " + text).encode() if text else b""
        x = a.encode(" " + text, add_special_tokens=False).ids if text else []
        y = b.encode(text) if text else []
        x_bytes = [bytes(byte_of[c] for c in a.id_to_token(k)) for k in x]
        y_bytes = [bytes([int(b.id_to_piece(k)[3:5], 16)]) if b.is_byte(k) else b.id_to_piece(k).replace("▁", " ").encode() for k in y]
        if not b"".join(x_bytes) == whole == b"".join(y_bytes):
            x, y, x_bytes, y_bytes = [], [], [], []
        x_end, y_end = np.cumsum([len(k) for k in x_bytes]), np.cumsum([len(k) for k in y_bytes])
        links[i] = [(x[p], y[q]) for p in range(len(x)) for q in range(len(y))
                    if max(x_end[p] - len(x_bytes[p]), y_end[q] - len(y_bytes[q])) < min(x_end[p], y_end[q])] if len(x) < 600 else None
        if links[i] is None:  # too many to compare all pairs: walk both lists
            links[i], p, q = [], 0, 0
            while p < len(x):
                links[i].append((x[p], y[q]))
                p, q = p + (x_end[p] <= y_end[q]), q + (y_end[q] <= x_end[p])
        written, p, q = [], 0, 0
        for end in sorted(set(x_end.tolist()) & set(y_end.tolist())):
            p2, q2 = int(np.searchsorted(x_end, end)) + 1, int(np.searchsorted(y_end, end)) + 1
            written.append(",".join(map(str, x[p:p2])) + "|" + ",".join(map(str, y[q:q2])))
            p, q = p2, q2
        groups[i], sizes[i] = written, (len(x), len(y))
    count = Counter(pair for found in links.values() for pair in set(found))
    best = defaultdict(int)
    for (x, _), n in count.items():
        best[x] = max(best[x], n)
    return {i: (*sizes[i], len(groups[i]), len(links[i]), sum(count[k] == best[k[0]] for k in links[i]), sum(count[k] for k in links[i]),
                hashlib.sha256(";".join(groups[i]).encode()).hexdigest() if groups[i] else "") for i in texts}


@pytest.mark.parametrize("slice_pairs", [1 << 17, 100])
def test_alignment_equals_plain_version(spark, monkeypatch, slice_pairs):
    monkeypatch.setattr(alignment, "SLICE_PAIRS", slice_pairs)
    texts = dict(enumerate(_texts()))
    docs = spark.createDataFrame([(i, t, "x", None) for i, t in texts.items()], DOCS).repartition(5)
    files = tokenizer_file("byte_bpe_50k.json"), tokenizer_file("piece_bpe_32k.model")
    got = {r.doc_id: tuple(r)[1:] for r in alignment.align_documents(docs, *files).collect()}
    assert got == _plain(texts)
    assert alignment.align_documents(docs.limit(0), *files).count() == 0
    assert [tuple(r) for r in alignment.align_documents(docs.where("text = ''"), *files).select("n_a", "groups_sha256").collect()] == [(0, "")]


def test_perfect_hash_numbers_keys_without_gaps():
    keys = np.unique(np.random.default_rng(1).integers(0, 2**40, 50_000))
    levels = alignment.perfect_hash(keys)
    assert sum(int(level.sum()) for level in levels) == len(keys)


def test_forgotten_chunks_are_learnt_again(monkeypatch):
    monkeypatch.setattr(alignment, "REMEMBERED_CHUNKS", 3)
    known = alignment._Known(lambda chunks: {
        "size": np.array(list(map(len, chunks))), "bytes_end": np.cumsum(list(map(len, chunks))),
        "bytes": np.frombuffer(b"".join(chunks), dtype=np.uint8)})
    for text in ("a bb ccc a", "dddd bb", "a eeeee ff bb", "a a a"):
        data, start, end, _ = alignment.chunks_of(pa.array([text]), True)
        rows = known.rows(data, start, end)
        assert known.columns["size"][rows].tolist() == (end - start).tolist()
        assert known.parts("bytes", rows)[0].tobytes() == b" " + text.encode()
