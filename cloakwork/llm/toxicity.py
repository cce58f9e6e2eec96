"""Toxicity of whole texts by a weighted grammar over clauses.

A lexicon marks the words of a clause as insults, threats, targets, negations or speech
verbs; all other words only count as distance.  Three small transducers, composed into
one, rewrite the marks of a clause: a negation just before an insult denies it, a
speech verb makes what follows a quotation, and a target in the same clause makes an
insult an attack.  A document is scored by the clauses that match, not by single words.

Labels teach two things, from at most ``SAMPLE`` labelled rows: which words and word
beginnings are insults (those that toxic texts have far more often than chance allows),
and the weight of each kind of match, by logistic regression drawn towards ``PRIOR``.
"""

from __future__ import annotations

from collections import Counter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cloakwork.llm.shared import columns_of, in_shared_folder, map_batches
from cloakwork.llm.words import ALPHANUMERIC, Words, mix, range_hashes, small_batches, words

#: Most labelled rows that the lexicon and the weights are fitted on, chosen by a hash of doc_id.
SAMPLE = 20_000
#: Lengths in bytes of the word beginnings that may become lexicon entries.
STEMS = (4, 5, 6, 7)
#: Least log-likelihood ratio of an entry: the evidence of about six toxic texts and no clean one.
EVIDENCE = 26.0
#: Words between a negation and the insult that it still denies.
REACH = 3

#: Marks that do not depend on labels, in English, French, German and Spanish.
MARKS = {
    "insult": "idiot moron stupid loser scum idiote connard crétin imbécile dummkopf trottel arschloch estúpido imbécil",
    "threat": "kill hurt destroy tuer frapper détruire töten schlagen vernichten matar golpear destruir",
    "target": "you your yourself they them people tu toi vous ils eux du dich euch ihr sie usted ustedes ellos vosotros",
    "negation": "not never isn aren wasn pas jamais nicht nie kein keine nunca jamás tampoco",
    "report": "said says wrote called claims dit disait écrit sagte schrieb nannte dijo dice escribió llamó",
}
SYMBOLS = [*MARKS, "gap"]
KINDS = ("insult", "attack", "threat", "denied", "quoted")
#: Weights that the fit starts from and returns to without evidence: a base, then one for each kind.
PRIOR = np.array([-3.0, 4.0, 5.0, 4.0, 1.5, 1.5])

Arcs = dict[tuple[int, str], tuple[int, str]]


def _transducer(states: int, symbols: list[str], changes: Arcs) -> Arcs:
    """Arcs that copy every symbol and keep the state, except for ``changes``."""
    return {(s, x): (s, x) for s in range(states) for x in symbols} | changes


def compose(first: Arcs, second: Arcs, states: int) -> Arcs:
    """One transducer that reads what ``first`` reads and writes what ``second`` makes of it.

    ``states`` is the number of states of ``second``; an empty symbol is written as "".
    """
    out: Arcs = {}
    for (a, symbol), (to, written) in first.items():
        for b in range(states):
            c, final = second[b, written] if written else (b, "")
            out[a * states + b, symbol] = (to * states + c, final)
    return out


_DENIAL = _transducer(2, SYMBOLS, {
    (0, "negation"): (1, ""), (1, "negation"): (0, ""), (0, "gap"): (0, ""), (1, "gap"): (0, ""),
    (1, "insult"): (0, "denied"), (1, "threat"): (0, "denied")})
_QUOTATION = _transducer(2, [*SYMBOLS, "denied"], {
    (0, "report"): (1, ""), (1, "report"): (1, ""), (1, "insult"): (1, "quoted"), (1, "threat"): (1, "quoted")})
_ATTACK = _transducer(3, [*SYMBOLS, "denied", "quoted"], {  # 1: target seen, 2: insult seen
    (0, "target"): (1, ""), (1, "target"): (1, ""), (2, "target"): (1, "attack"),
    (0, "insult"): (2, "insult"), (1, "insult"): (1, "attack")})
GRAMMAR = compose(compose(_DENIAL, _QUOTATION, 2), _ATTACK, 3)


def clause_matches(symbols: list[str]) -> Counter:
    """What the grammar finds in the marks of one clause."""
    state, found = 0, Counter()
    for symbol in symbols:
        state, written = GRAMMAR[state, symbol]
        found[written] += written in KINDS
    return found


def _units(w: Words) -> list[np.ndarray]:
    """Keys of each word: itself and its beginnings (0 where the word is shorter)."""
    keys = [w.hash]
    for size in STEMS:
        stem = mix(range_hashes(w.data, w.start, np.minimum(w.end, w.start + size)), size)
        keys.append(np.where(w.end - w.start > size, stem, np.uint64(0)))
    return keys


class Lexicon:
    """Marks by word key, looked up for whole batches."""

    def __init__(self, insults: np.ndarray):
        keys, marks = [insults], [np.zeros(len(insults), np.int8)]
        for i, names in enumerate(MARKS.values()):
            w = words(pa.array([names]), ALPHANUMERIC, lower=True)
            keys.append(w.hash)
            marks.append(np.full(len(w.hash), i, np.int8))
        keys, marks = np.concatenate(keys), np.concatenate(marks)
        self.keys, first = np.unique(keys, return_index=True)
        self.marks = marks[first]
        self.maybe = np.zeros(1 << 16, dtype=bool)
        self.maybe[self.keys >> np.uint64(48)] = True

    def mark(self, w: Words) -> tuple[np.ndarray, np.ndarray]:
        """Marked words and their marks (an index into ``SYMBOLS``)."""
        out = np.full(len(w.hash), -1, dtype=np.int8)
        for keys in reversed(_units(w)):
            at = np.flatnonzero(self.maybe[keys >> np.uint64(48)])
            place = np.minimum(np.searchsorted(self.keys, keys[at]), len(self.keys) - 1)
            known = self.keys[place] == keys[at]
            out[at[known]] = self.marks[place[known]]
        found = np.flatnonzero(out >= 0)
        return found, out[found]


_CLAUSE_END = np.zeros(256, dtype=bool)
_CLAUSE_END[list(b".,;:!?\n")] = True


def features(texts: pa.Array, lexicon: Lexicon) -> np.ndarray:
    """Per text: 1, then the logarithm of one more than the matches of each kind."""
    w = words(texts, ALPHANUMERIC, lower=True)
    out = np.zeros((len(texts), 1 + len(KINDS)))
    at, mark = lexicon.mark(w)
    doc = np.searchsorted(w.first, at, side="right") - 1
    ends = np.flatnonzero(_CLAUSE_END[w.data])
    clause = np.searchsorted(ends, w.start[at])
    new = np.ones(len(at), dtype=bool)
    new[1:] = (np.diff(doc) != 0) | (np.diff(clause) != 0)
    group = np.cumsum(new) - 1
    live = np.zeros(int(group[-1]) + 1 if len(group) else 0, dtype=bool)
    live[group[mark < 2]] = True  # clauses with an insult or a threat
    keep = live[group] if len(group) else np.zeros(0, dtype=bool)
    held, last = [], None
    for i, word, m, c in zip(doc[keep].tolist(), at[keep].tolist(), mark[keep].tolist(), group[keep].tolist()):
        if last is None or c != last[0]:
            if held:
                out[last[2], 1:] += [(found := clause_matches(held))[k] for k in KINDS]
            held = []
        elif word - last[1] > REACH:
            held.append("gap")
        held.append(SYMBOLS[m])
        last = (c, word, i)
    if held:
        found = clause_matches(held)
        out[last[2], 1:] += [found[k] for k in KINDS]
    out = np.log1p(out)
    out[:, 0] = 1
    return out


def _fit(x: np.ndarray, y: np.ndarray, strength: float = 0.5) -> np.ndarray:
    """Logistic regression by Newton's method, with weights drawn towards ``PRIOR``."""
    weights = PRIOR.copy()
    for _ in range(25):
        p = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
        slope = x.T @ (p - y) + strength * (weights - PRIOR)
        weights = weights - np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + strength * np.eye(len(weights)), slope)
    return np.maximum(weights, np.append(-np.inf, np.zeros(len(KINDS))))  # a match never lowers the score


def learn(docs: DataFrame, labels: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Lexicon entries (as word keys) and weights from ``labels`` (``doc_id, toxic``)."""
    chosen = labels.where("toxic is not null and doc_id is not null").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    chosen = chosen.orderBy(F.xxhash64("doc_id"), "doc_id").limit(SAMPLE)
    sample = in_shared_folder(
        docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("text", F.col("toxic").cast("int").alias("toxic")),
        "toxicity-sample")

    def units(batches):
        for batch in small_batches(batches):
            w = words(batch.column("text"), ALPHANUMERIC, lower=True)
            doc = np.repeat(np.arange(batch.num_rows, dtype=np.uint64), w.count())
            toxic = np.repeat(batch.column("toxic").to_numpy(), w.count())
            for keys in _units(w):
                _, once = np.unique(mix(doc) ^ keys, return_index=True)
                once = once[keys[once] != 0]
                unit, code = np.unique(keys[once], return_inverse=True)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(unit.view(np.int64)), pa.array(np.bincount(code, toxic[once] == 1, len(unit)).astype(np.int64)),
                     pa.array(np.bincount(code, toxic[once] != 1, len(unit)).astype(np.int64))], names=["unit", "t", "c"])

    n = sample.agg(F.sum("toxic"), F.count(F.lit(1))).first()
    toxic, clean = n[0] or 0, n[1] - (n[0] or 0)
    insults = np.zeros(0, dtype=np.uint64)
    if toxic and clean:
        counts = map_batches(sample, units, "unit long, t long, c long").groupBy("unit").agg(F.sum("t").alias("t"), F.sum("c").alias("c"))
        share = toxic / (toxic + clean)
        ratio = F.expr(f"2 * (t * ln(t / ((t + c) * {share!r}D)) + if(c = 0, 0D, c * ln(c / ((t + c) * {1 - share!r}D))))")
        strong = counts.where("t > 0 and c <= 0.05 * t").where(ratio >= EVIDENCE)
        insults = np.array([row.unit for row in strong.select("unit").collect()], dtype=np.int64).view(np.uint64)

    def rows(batches):
        lexicon = Lexicon(insults)
        for batch in small_batches(batches):
            x = features(batch.column("text"), lexicon)
            yield pa.RecordBatch.from_arrays(
                [pa.array(list(x), pa.list_(pa.float64())), batch.column("toxic")], names=["x", "toxic"])

    seen = map_batches(sample, rows, "x array<double>, toxic int").groupBy("x", "toxic").count().collect()
    if not seen:
        return insults, PRIOR
    times = [r["count"] for r in seen]
    return insults, _fit(np.repeat([r.x for r in seen], times, axis=0), np.repeat([r.toxic == 1 for r in seen], times))


def _scores(texts: pa.Array, lexicon: Lexicon, weights: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(features(texts, lexicon) @ weights, -30, 30)))


def score_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``doc_id, score`` of every document: 0 to 1, higher when a toxic label is likelier.

    Only text is scored.  Null and empty texts get the score of a text without matches;
    repeated rows are each scored; labels without a document or value teach nothing, and
    without any labels the fixed marks and weights apply.
    """
    insults, weights = learn(docs, labels)

    def score(batches):
        lexicon = Lexicon(insults)
        for batch in small_batches(batches):
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").cast(pa.int64()), pa.array(_scores(batch.column("text"), lexicon, weights))],
                names=["doc_id", "score"])

    return map_batches(docs.select("doc_id", "text"), score, "doc_id long, score double")


def remove_toxic(docs: DataFrame, labels: DataFrame, threshold: float = 0.5) -> DataFrame:
    """``docs`` without the documents that score ``threshold`` or more; all columns are kept."""
    insults, weights = learn(docs, labels)

    def clean(batches):
        lexicon = Lexicon(insults)
        for batch in small_batches(batches):
            yield batch.filter(pc.less(pa.array(_scores(batch.column("text"), lexicon, weights)), threshold))

    return map_batches(docs, clean, columns_of(docs))
