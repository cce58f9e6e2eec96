"""Corpus jobs return, over whole tables, the values and digests that plain Python works out from the texts."""

from __future__ import annotations

import re
from hashlib import sha256
from zlib import crc32

from cloakwork.llm import decontamination, queries
from cloakwork.sources.tables import read_table

_LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def _rows(spark, folder, table, *columns):
    return [tuple(r) for r in read_table(spark, folder, table).select(*columns).collect()]


def _digest(text: str) -> str:
    return sha256(text.encode()).hexdigest()


def test_kept_words_of_repeated_passages(spark, sf0001):
    docs = {i: re.findall(r"[^\x20\x09-\x0D]+", t or "") for i, t in _rows(spark, sf0001, "documents", "doc_id", "text")}
    first, want = {}, {}
    for i in sorted(docs):
        w = docs[i]
        gone = set()
        for k in range(len(w) - 49):
            if first.setdefault(tuple(w[k : k + 50]), i) < i:
                gone.update(range(k, k + 50))
        want[i] = (len(w), len(gone), _digest(" ".join(x for k, x in enumerate(w) if k not in gone)))
    assert {r[0]: tuple(r)[1:] for r in queries.earlier_passages(spark, sf0001).collect()} == want


def test_benchmark_items_of_each_document(spark, sf0001):
    def words(text):
        return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(_LOWER))

    items = {}
    for name, text in _rows(spark, sf0001, "benchmark", "item_id", "text"):
        w = words(text)
        n = min(10, len(w))
        for k in range(len(w) - n + 1 if w else 0):
            items.setdefault(tuple(w[k : k + n]), set()).add(str(name))
    sizes, want = {len(x) for x in items}, {}
    for i, text in _rows(spark, sf0001, "documents", "doc_id", "text"):
        w, hit, found = words(text), set(), set()
        for n in sizes:
            for k in range(len(w) - n + 1):
                if names := items.get(tuple(w[k : k + n])):
                    hit.update(range(k, k + n))
                    found |= names
        want[i] = (len(w), len(hit), len(found), _digest(",".join(sorted(found))), bool(hit))
    assert any(x[-1] for x in want.values())
    assert {r[0]: tuple(r)[1:] for r in queries.benchmark_overlap(spark, sf0001).collect()} == want


def _passes_luhn(digits: str) -> bool:
    doubled = [int(d) * (1 + k % 2) for k, d in enumerate(reversed(digits))]
    return sum(d - 9 if d > 9 else d for d in doubled) % 10 == 0


def test_fixed_formats_of_personal_data(spark, sf0001):
    def digits(text):
        return re.sub("[^0-9]", "", text)

    kinds = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
        "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(x) <= 255 for x in m.split("."))),
        "card": (r"[0-9]([\x20-]?[0-9])+", lambda m: 13 <= len(digits(m)) <= 19 and _passes_luhn(digits(m))),
        "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 9 <= len(digits(m)) <= 15),
    }
    want = {}
    for i, text in _rows(spark, sf0001, "documents", "doc_id", "text"):
        spans = {k: [f"{k}:{m.start()}:{m.end()}" for m in re.finditer(p, text or "") if good(m[0])] for k, (p, good) in kinds.items()}
        want[i] = (*map(len, spans.values()), _digest(",".join(sum(spans.values(), []))))
    assert any(sum(x[:4]) for x in want.values())
    assert {r[0]: tuple(r)[1:6] for r in queries.personal_data_spans(spark, sf0001).collect()} == want


def test_longest_rule_decides_on_a_page(spark, sf0001):
    rules = {host + path: (host, path, verdict) for host, path, verdict in queries.URL_RULES}
    want = {}
    for i, url in _rows(spark, sf0001, "pages", "page_id", "url"):
        host, path = re.match(r"([^/?#]*)([^?#]*)", url.split("://", 1)[1]).groups() if url and "://" in url else ("", "")
        host = host.translate(_LOWER)
        fits = [r for r, (h, p, _) in rules.items() if f".{host}".endswith(f".{h}") and path.startswith(p)]
        want[i] = (host, path, max(fits, key=len, default=None))
    got = {r.page_id: r for r in queries.page_verdicts(spark, sf0001).collect()}
    assert {i: (r.host, r.path, r.rule) for i, r in got.items()} == want
    assert all(r.verdict == rules[r.rule][2] for r in got.values() if r.rule)
    assert {r.verdict for r in got.values()} <= {"allow", "block"}


def test_held_out_documents(spark, sf0001):
    rows = queries.toxicity_scores(spark, sf0001).collect()
    assert len(rows) == read_table(spark, sf0001, "documents").count()
    assert all(r.held_out == (crc32(str(r.doc_id).encode()) % 5 == 0) for r in rows)
    assert all(0 <= r.score <= 1 and r.predicted == (r.score >= 0.5) for r in rows)


def test_longest_matches_say_where_a_document_repeats_an_item(spark):
    # Made-up texts: 25 words of item a, a whole short item b, nine words only.
    item = [f"w{i}" for i in range(40)]
    docs = spark.createDataFrame([(1, "x y " + " ".join(item[5:30]) + " z"), (2, "so Short, ITEM here"), (3, " ".join(item[:9])), (4, None)], "doc_id long, text string")
    items = spark.createDataFrame([("a", " ".join(item)), ("b", "short item"), ("c", "")], "item_id string, text string")
    found = decontamination.longest_matches(docs, items).collect()
    assert sorted(map(tuple, found)) == [(1, "a", 2, 5, 25), (2, "b", 1, 0, 2)]
