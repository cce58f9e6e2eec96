"""Corpus operators against brute force, over small rows made up here."""

from __future__ import annotations

import random
import re
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from cloakwork.llm import (
    components, decontamination, near_duplicates, packing, passages, personal_data, quality, suffixes, token_files, toxicity, url_filter,
)
from cloakwork.llm.tokens import tokenizer_file

WORDS = re.compile(r"[^\x20\x09-\x0D]+")
LOWER = str.maketrans({chr(i): chr(i + 32) for i in range(65, 91)})
DOCS = "doc_id long, text string, source string, start string"  # the last two clash with names used inside


def _texts() -> list[str | None]:
    """Made-up prose with copies, shared passages, odd characters, empty and very long texts."""
    rng = random.Random(5)
    vocabulary = ["".join(rng.choices("abcdeéß日", k=rng.randint(1, 7))) for _ in range(900)]

    def prose(n: int) -> str:
        return "".join(w + rng.choice([" ", " ", ". ", "\n", "  "]) for w in rng.choices(vocabulary, k=n))

    passage, base = prose(60), prose(300)
    out = [prose(rng.randint(1, 260)) for _ in range(60)] + [prose(60) + passage + prose(60) for _ in range(6)]
    for edits in (0, 1, 2, 4, 8, 20):
        words = base.split(" ")
        for _ in range(edits):
            words[rng.randrange(len(words))] = "edited"
        out.append(" ".join(words))
    return out + [None, "", " \n\t ", "one", "One", "same " * 400, "A b c d e f", prose(30_000), "it's <|endoftext|> 12-34 'x", out[0], out[0]]


@pytest.fixture(scope="module")
def texts():
    return dict(enumerate(_texts()))


@pytest.fixture(scope="module")
def docs(spark, texts):
    return spark.createDataFrame([(i, t, "s", None) for i, t in texts.items()], DOCS).repartition(5).cache()


@pytest.fixture(scope="module")
def none(spark):
    return spark.createDataFrame([], DOCS)


def _words(text: str | None, lower: bool = False) -> list[str]:
    return WORDS.findall((text or "").translate(LOWER) if lower else text or "")


def _windows(texts, n: int = 50):
    return {(i, k): tuple(w[k : k + n]) for i, w in ((i, _words(t)) for i, t in texts.items()) for k in range(len(w) - n + 1)}


def test_repeated_passages_go_from_later_documents(docs, texts, none):
    windows, first = _windows(texts), {}
    for (i, _), w in sorted(windows.items()):
        first.setdefault(w, i)
    gone = {(i, k + j) for (i, k), w in windows.items() if first[w] < i for j in range(50)}
    want = {i: " ".join(w for k, w in enumerate(_words(t)) if (i, k) not in gone) for i, t in texts.items()}
    got = {r.doc_id: r for r in passages.drop_repeated_passages(docs).collect()}
    assert {i: r.text for i, r in got.items()} == want
    assert gone and sum(r.n_removed for r in got.values()) == len(gone)
    assert passages.drop_repeated_passages(none).count() == 0


def _repeated_words(texts):
    """Every word inside a run of 50 that stands in two places or more, with the first document that has the run."""
    seen = {}
    windows = _windows(texts)
    for (i, k), w in windows.items():
        seen.setdefault(w, set()).add((i, k))
    return {(i, k + j): min(seen[w])[0] for (i, k), w in windows.items() if len(seen[w]) > 1 for j in range(50)}


def test_shared_passages_cover_every_repeated_window(docs, texts, none):
    rows = suffixes.shared_passages(docs).collect()
    assert {(r.doc_id, k) for r in rows for k in range(r.first_word, r.first_word + r.n_words)} == set(_repeated_words(texts))
    assert suffixes.shared_passages(none).count() == 0


def test_passages_that_one_document_repeats_and_that_many_share(spark):
    # Made-up texts: a passage twice in one document, one in 300 documents, a loop of three words.
    def run(name, n):
        return " ".join(f"{name}{i}" for i in range(n))

    texts = {1: f"{run('a', 70)} {run('b', 9)} {run('a', 70)}", 2: "x y z " * 40, 3: run("c", 49) + " d " + run("c", 49), 4: "", 5: None}
    texts |= {i: f"{run(f'p{i}q', i % 7)} {run('h', 60)} {run(f'r{i}q', i % 5)}" for i in range(10, 310)}
    table = spark.createDataFrame([(t, i, 0) for i, t in texts.items()] * 2, "text string, doc_id long, place int").repartition(5)
    rows = suffixes.shared_passages(table).collect()
    want = _repeated_words({i: t or "" for i, t in texts.items()})
    assert {(r.doc_id, k): r.first_doc for r in rows for k in range(r.first_word, r.first_word + r.n_words)} == want
    assert sorted((r.first_word, r.n_words) for r in rows if r.doc_id == 1) == [(0, 70), (79, 70)]
    assert len(rows) == 2 + 1 + 300


def test_near_duplicates_equal_all_pairs(docs, texts, none):
    sets = {}
    for i, t in texts.items():
        w = _words(t, lower=True)
        sets[i] = {tuple(w[k : k + 5]) for k in range(max(1, len(w) - 4))} if w else set()
    lead = {i: i for i in sets}
    for a in sets:
        for b in range(a):
            if sets[a] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]) and lead[a] != lead[b]:
                old, new = max(lead[a], lead[b]), min(lead[a], lead[b])
                lead = {i: new if x == old else x for i, x in lead.items()}
    got = near_duplicates.near_duplicates(docs).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in got} == {i: (len(s), lead[i], lead[i] == i) for i, s in sets.items()}
    kept = near_duplicates.drop_near_duplicates(docs.union(docs.where("doc_id < 3")))
    assert sorted(r.doc_id for r in kept.collect()) == [i for i in lead if lead[i] == i]
    assert kept.columns == docs.columns and near_duplicates.near_duplicates(none).count() == 0


def test_families_hold_every_similar_pair_of_a_band(spark):
    # Made-up documents of ten out of thirty shared passages; some have a near copy.
    rng = random.Random(11)
    shared = [" ".join(f"w{rng.randrange(10**6)}" for _ in range(30)) for _ in range(30)]
    mixes = [rng.sample(shared, 10) for _ in range(600)]
    mixes += [x[:9] + [x[9] + " end"] for x in mixes[::20]]
    table = spark.createDataFrame([(i, " ".join(x)) for i, x in enumerate(mixes)], "doc_id long, text string")
    nodes = near_duplicates._sketches(table).withColumnRenamed("doc_id", "node").cache()
    family = {r.node: r.family for r in near_duplicates._families(nodes).collect()}
    rows, bands = {r.node: r for r in nodes.collect()}, {}
    for r in rows.values():
        for band in r.bands:
            bands.setdefault(band, []).append(r.node)
    pairs = sorted({(a, b) for x in bands.values() for a in x for b in x if a < b})
    left, right = (np.frombuffer(b"".join(rows[x[k]].registers for x in pairs), np.uint16).reshape(len(pairs), -1) for k in (0, 1))
    near = [x for x, s in zip(pairs, near_duplicates.similarity(left, right)) if s >= near_duplicates.FAMILY]
    assert len(near) > 30 and all(family.get(a, a) == family.get(b, b) for a, b in near)


def test_pipeline_drops_documents_that_share_four_fifths(spark):
    words = [f"w{i}" for i in range(1004)]  # 1,000 shingles; the second text has 820 of them, the last 780 of the third's
    table = spark.createDataFrame([(i, " ".join(words[:n])) for i, n in ((1, 1004), (2, 824))] + [
        (3, " ".join(f"x{i}" for i in range(1004))), (4, " ".join(f"x{i}" for i in range(784)))], "doc_id long, text string")
    assert sorted(r.doc_id for r in corpus_pipeline.drop_duplicates(spark, table, "").collect()) == [1, 3, 4]


def test_rows_that_share_an_id_lose_only_copies(spark):
    a, b, c = (" ".join(f"{x}{i}" for i in range(40)) for x in "abc")
    rows = [(1, a), (1, b), (1, b), (2, b), (None, c), (None, c + " end"), (None, None), (3, ""), (3, " "), (4, a)]
    kept = near_duplicates.drop_near_duplicates(spark.createDataFrame(rows, "doc_id long, text string").repartition(3)).collect()
    texts = sorted((r.text or "").split(" ")[0] for r in kept)
    assert texts == ["", "", "", "a0", "b0", "c0"]


def test_batches_of_blank_texts(spark, docs):
    blank = spark.createDataFrame([(10_000 + i, t, "s", None) for i, t in enumerate([None, "", " \n", "few words"])], DOCS).coalesce(1)
    for find in (passages.drop_repeated_passages, suffixes.shared_passages):
        assert find(blank).where("n_words > 2").count() == 0
        assert find(docs.unionAll(blank)).where("doc_id < 10000").count() == find(docs).count()


def test_sites_named_like_mirrors_stay_apart(spark):
    rules = spark.createDataFrame([("m.de", "/", "block")], "host string, path string, verdict string")
    pages = [(i, f"http://{host}/x", None) for i, host in enumerate(["m.de", "mobile.de", "amp.de", "www.m.de", "de"])]
    got = url_filter.judge_pages(spark.createDataFrame(pages, "page_id long, url string, html string"), rules).collect()
    assert {r.page_id for r in got if r.verdict == "block"} == {0, 3}


def test_components_of_chains_and_stars(spark):
    edges = [(i, i + 1) for i in range(100, 160)] + [(7, i) for i in range(8, 40)] + [(3, 3), (None, 5)]
    got = components.components(spark.createDataFrame(edges, "a long, b long")).collect()
    assert {r.node: r.component for r in got} == {i: 100 for i in range(100, 161)} | {i: 7 for i in range(7, 40)}


def test_benchmark_windows_and_short_items(spark, docs, texts, none):
    split = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
    items = {"10": texts[3], "9": texts[62][200:420], "2": "one", "5": "b, C d", "6": None, "7": "..."}
    read = lambda t: split.findall((t or "").translate(LOWER))
    windows = [(i, tuple(w[k : k + 10])) for i, w in ((i, read(t)) for i, t in items.items()) if w for k in range(max(1, len(w) - 9))]
    want = {}
    for i, t in texts.items():
        w, hit, found = read(t), set(), set()
        for n in {len(x) for _, x in windows}:
            places = {}
            for k in range(len(w) - n + 1):
                places.setdefault(tuple(w[k : k + n]), []).append(k)
            for item, x in windows:
                for k in places.get(x, []) if len(x) == n else []:
                    hit.update(range(k, k + n))
                    found.add(item)
        want[i] = (len(w), len(hit), sorted(found))
    bench = spark.createDataFrame(list(items.items()), "item_id string, text string")
    assert {r.doc_id: (r.n_words, r.n_hit, r["items"]) for r in decontamination.contamination(docs, bench).collect()} == want
    clean = decontamination.remove_contaminated(docs, bench)
    assert clean.columns == docs.columns and sorted(r.doc_id for r in clean.collect()) == [i for i, x in want.items() if not x[1]]
    assert decontamination.contamination(docs, bench.limit(0)).where("n_hit > 0").count() == 0
    assert decontamination.contamination(none, bench).count() == 0


def test_token_files_round_trip_and_packing(docs, texts, none):
    tokenizer = Tokenizer.from_file(tokenizer_file())
    ids = {i: tokenizer.encode(t or "", add_special_tokens=False).ids + [1] for i, t in texts.items()}
    crc = lambda x: zlib.crc32(b"".join(i.to_bytes(4, "little") for i in x))
    start, want = 0, {}
    for i in sorted(ids):
        want[i] = (start, len(ids[i]), crc(ids[i]))
        start += len(ids[i])
    assert {r[0]: tuple(r[1:]) for r in token_files.token_index(docs, tokenizer_file()).collect()} == want
    rows = packing.pack_documents(docs, tokenizer_file()).collect()
    assert {(r.doc_id, r.piece): (r.start, r.length, r.ids_crc32) for r in rows} == {
        (i, k // 4096): (k, len(x[k : k + 4096]), crc(x[k : k + 4096])) for i, x in ids.items() for k in range(0, len(x), 4096)}
    filled = {}
    for r in sorted(rows, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == filled.get(r.sequence_id, 0)
        filled[r.sequence_id] = r.offset + r.length
    assert max(filled.values()) <= 4096 and len(filled) <= -(-start // 4096) + 1
    assert packing.pack_documents(none, tokenizer_file()).count() == 0 == token_files.token_index(none, tokenizer_file()).count()


def test_personal_data_matches_plain_search(spark, none):
    # Made-up identifiers and credentials.
    lines = ["mail a@b.c%d@e.f or x@y", "ip 1.2.3.4.5.6.7.8 and 999.1.1.1", "日🎉 card 4111 1111 1111 1111, not 4111111111111112", "12--34 +1 (411) 555-0107, +1 2",
             None, "", *(f"login password=abc{i}def99887766 end" for i in range(8)), "hidden in prose abc7def99887755 here"]
    plain = {"email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
             "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]"}
    table = spark.createDataFrame(list(enumerate(lines)), "doc_id long, text string")
    rows = {r.doc_id: r for r in personal_data.find_personal_data(table).collect()}
    for i, text in enumerate(lines):
        for kind, pattern in plain.items():
            found = [m for m in re.finditer(pattern, text or "") if _valid(kind, m[0])]
            assert [(s.start, s.end) for s in rows[i][kind]] == [m.span() for m in found], (i, kind)
    assert [len(rows[i].credential) for i in range(6, len(lines))] == [1] * 9  # the last one by its shape
    masked = {r.doc_id: r.text for r in personal_data.mask_personal_data(table).collect()}
    assert masked[2] == "日🎉 card <CARD>, not 4111111111111112" and masked[4] is None and masked[14] == "hidden in prose <CREDENTIAL> here"
    assert personal_data.find_personal_data(none).count() == 0


def test_texts_with_thousands_of_mentions(spark):
    # Made-up addresses and credentials, more than fit into one block of matches, with overlapping kinds.
    items = ["é a.b-{0}x@mail.org,", "10.0.{1}.7 🎉", "password=abc{0}def99", "+1 411 555 0{0}", "word{0}zz9876543"]
    text = " ".join(items[i % 5].format(1000 + i, i % 256) for i in range(3000))
    table = spark.createDataFrame([(1, text), (2, text[:5000])], "doc_id long, text string")
    found = personal_data.find_personal_data(table).where("doc_id = 1").first()
    for kind, pattern in (("email", r"[\w.-]+@[\w.]+"), ("ip", r"10\.0\.\d+\.7"), ("credential", r"(?<=password=)\w+")):
        want = [m.span() for m in re.finditer(pattern, text, re.A)]
        got = [(s.start, s.end) for s in found[kind]]
        assert got == want if kind != "credential" else set(want) <= set(got)
    spans, at, out = sorted((s.start, s.end, f"<{kind.upper()}>") for kind in personal_data.KINDS for s in found[kind]), 0, ""
    for start, end, tag in spans:
        out += text[at:start] + tag if start >= at else ""
        at = max(at, end)
    assert personal_data.mask_personal_data(table).where("doc_id = 1").first().text == out + text[at:]


def test_long_runs_of_numbers_are_one_match(spark):
    text = "1 " * 2001 + "4111 1111 1111 1111"  # a made-up card number at the end of a row of numbers
    table = spark.createDataFrame([(1, text), (2, text[-19:])], "doc_id long, text string")
    assert {r.doc_id: len(r.card) for r in personal_data.find_personal_data(table).collect()} == {1: 0, 2: 1}


def _valid(kind: str, value: str) -> bool:
    digits = [int(x) for x in re.sub("[^0-9]", "", value)]
    if kind == "card":
        total = sum((x * 2 - 9 if x > 4 else x * 2) if i % 2 else x for i, x in enumerate(digits[::-1]))
        return 13 <= len(digits) <= 19 and total % 10 == 0
    return all(int(x) <= 255 for x in value.split(".")) if kind == "ip" else kind == "email" or 9 <= len(digits) <= 15


def test_url_rules_and_aliases(spark):
    rules = spark.createDataFrame([("bad.net", "/", "block"), ("bad.net", "/ok/", "allow"), ("good.net", "/", "allow")], "host string, path string, verdict string")
    pages = [(1, "http://BAD.net/x?q", None), (2, "https://a.bad.net/ok/1#f", None), (3, "http://notbad.net/", None), (4, None, None), (5, "bad.net/x", None),
             (6, "http://copy.org/x", "<link rel='canonical' href='http://bad.net/x'>"), (7, "http://copy.org/y", '<link rel=canonical href="http://bad.net/y">'),
             (8, "http://copy.org/y", '<meta http-equiv="refresh" content="0; url=http://good.net/y">'), (9, "http://bad.net", "")]
    got = url_filter.judge_pages(spark.createDataFrame(pages, "page_id long, url string, html string"), rules).collect()
    assert {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in got} == {
        1: ("bad.net", "/x", "bad.net/", "block"), 2: ("a.bad.net", "/ok/1", "bad.net/ok/", "allow"), 3: ("notbad.net", "/", None, "allow"),
        4: ("", "", None, "allow"), 5: ("", "", None, "allow"), 6: ("copy.org", "/x", None, "block"), 7: ("copy.org", "/y", None, "allow"),
        8: ("copy.org", "/y", None, "allow"), 9: ("bad.net", "", None, "allow")}


def test_alias_targets_are_resolved_like_links(spark):
    rules = spark.createDataFrame([("bad.net", "/", "block"), ("site.org", "/no/", "block")], "host string, path string, verdict string")
    canonical = lambda target, more="": f'{more}<link rel="canonical" href="{target}">'
    pages = [(1, "http://site.org/a/1", canonical("/no/1")), (2, "http://site.org/a/b/2", canonical("../../no/2?x=http://y/")),
             (3, "http://copy.org/3", canonical("//bad.net/3")), (4, "http://site.org/no/4", '<meta http-equiv="refresh" content="0; url=/new">'),
             (5, "http://site.org/new", None), (6, "http://copy.org/6", canonical("HTTP://www.bad.org/a/")), (7, "http://bad.org/a", canonical("//bad.net/7")),
             (8, "http://copy.org/8", canonical("8", '<base href="//bad.net/x/">')), (9, "http://copy.org/no/9", canonical("mailto:a")),
             (10, "http://site.org", canonical("no/10")), (11, "http://copy.org/11?q", canonical("#top")), (12, None, canonical("/no/1")),
             (13, "http://site.org/x/../new", None)]
    got = url_filter.judge_pages(spark.createDataFrame(pages, "page_id long, url string, html string"), rules).collect()
    assert {r.page_id for r in got if r.verdict == "block"} == {1, 2, 3, 4, 5, 6, 7, 8, 10, 13}
    links = {(r.a, r.b) for r in url_filter.alias_links(spark.createDataFrame(pages, "page_id long, url string, html string")).collect()}
    assert ("site.org/a/b/2", "site.org/no/2") in links and ("www.bad.org/a/", "bad.org/a") in links
    assert not any(a.startswith(("/", "copy.org/no", "copy.org/11")) for a, _ in links)


def test_quality_signs_and_held_out_labels(spark, docs, texts, data_root):
    empty = spark.createDataFrame([], "doc_id long, quality int")
    for r in quality.judge_quality(docs, empty).collect():
        w, lines = _words(texts[r.doc_id]), [x for x in (texts[r.doc_id] or "").split("\n") if WORDS.search(x)]
        runs = [tuple(w[k : k + 8]) for k in range(len(w) - 7)]
        many = {x for x in runs if runs.count(x) > 1} if len(set(runs)) < len(runs) else set()
        hit = {k + j for k, x in enumerate(runs) if x in many for j in range(8)}
        assert (r.n_words, r.word_chars, r.n_dup_lines, r.n_repeat_words) == (len(w), sum(map(len, w)), len(lines) - len(set(lines)), len(hit))
        assert r.kept == (len(w) >= 20 and 100 * len(hit) <= 30 * len(w))
    table, labels = (spark.read.parquet(f"{data_root}/sf0.1/{x}.parquet") for x in ("documents", "labels"))
    held = F.col("doc_id") % 4 == 0
    scored = quality.judge_quality(table, labels.where(~held)).join(labels.where(held & F.col("quality").isNotNull()), "doc_id")
    assert scored.where("not base_failed").agg(F.avg((F.col("kept") == (F.col("quality") == 1)).cast("int"))).first()[0] > 0.95


def test_toxicity_on_held_out_labels(spark, none, data_root):
    table, labels = (spark.read.parquet(f"{data_root}/sf0.1/{x}.parquet") for x in ("documents", "labels"))
    held = F.col("doc_id") % 4 == 0
    scored = toxicity.score_documents(table, labels.where(~held)).join(labels.where(held & F.col("toxic").isNotNull()), "doc_id")
    right = {r.toxic: r.share for r in scored.groupBy("toxic").agg(F.avg(((F.col("score") >= 0.5).cast("int") == F.col("toxic")).cast("int")).alias("share")).collect()}
    assert right[0] > 0.98 and right[1] > 0.8
    assert toxicity.score_documents(none, labels.limit(0)).count() == 0


def test_grammar_weighs_clauses_not_words():
    assert toxicity.clause_matches(["insult"])["insult"] == 1
    assert toxicity.clause_matches(["target", "gap", "insult"])["attack"] == 1
    assert toxicity.clause_matches(["negation", "insult"])["denied"] == 1
    assert toxicity.clause_matches(["negation", "gap", "insult"])["insult"] == 1
    assert toxicity.clause_matches(["report", "target", "insult"])["quoted"] == 1
