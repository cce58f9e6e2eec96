"""Importance resampling against a plain Python version over small made-up rows."""

from __future__ import annotations

import hashlib
import math
import re
import zlib
from collections import Counter

import pytest

from cloakwork.llm.importance import draw_documents

DOCS = "doc_id long, text string, rank string, score string"  # the last two clash with result columns
LOWER = str.maketrans({chr(i): chr(i + 32) for i in range(65, 91)})


def _features(text: str | None, longest: int) -> tuple[list[str], int]:
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(LOWER))
    return [" ".join(words[i : i + n]) for n in range(1, longest + 1) for i in range(len(words) - n + 1)], len(words)


@pytest.mark.parametrize("longest", [1, 2, 3])
def test_draw_equals_plain_version(spark, longest):
    texts = [None, "", "--- \n", "One", "É É é", "a\x00b 1-2 Ünï日本"] + [
        " ".join(f"{'Wort' if (i * j) % 3 else 'word'}{(i * j) % 17}" for j in range(i % 50)) + "." for i in range(150)]
    texts += texts[-3:]
    target = ["word1 word2 word3", "Word0, word5", None, ""]
    docs = spark.createDataFrame([(i, t, "x", None) for i, t in enumerate(texts)], DOCS).repartition(4)
    items = spark.createDataFrame([(t,) for t in target], "text string")

    s, t = Counter(), Counter()
    for counts, rows in ((s, texts), (t, target)):
        for text in rows:
            counts.update(zlib.crc32(f.encode()) % 100 for f in _features(text, longest)[0])
    gain = {b: math.floor(1000 * math.log((t[b] + 1) * (s.total() + 100) / ((s[b] + 1) * (t.total() + 100)))) for b in range(100)}
    want, scores = {}, []
    for i, text in enumerate(texts):
        features, n_words = _features(text, longest)
        weight = sum(gain[zlib.crc32(f.encode()) % 100] for f in features) // len(features) if features else 0
        h = int(hashlib.sha256(f"2024:{i}".encode()).hexdigest()[:8], 16)
        score = weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32)))
        want[i] = [len(features), weight, score, None]
        if n_words >= 20:
            scores.append((-score, i))
    for rank, (_, i) in enumerate(sorted(scores)[: 30 * len(scores) // 100], 1):
        want[i][3] = rank
    got = draw_documents(docs, items, percent=30, longest=longest, buckets=100).collect()
    assert {r.doc_id: [r.n_features, r.weight, r.score, r["rank"]] for r in got} == want


def test_repeated_rows_and_empty_tables(spark):
    docs = spark.createDataFrame([(1, "w " * 30, None, None)] * 4 + [(None, "w " * 30, None, None)], DOCS)
    got = draw_documents(docs, docs.limit(0), percent=100).collect()
    assert sorted(r["rank"] for r in got) == [1, 2, 3, 4, 5] and len({r.score for r in got}) == 2
    assert draw_documents(docs.limit(0), docs).count() == 0
