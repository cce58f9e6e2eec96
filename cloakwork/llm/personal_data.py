"""Personal data in whole texts: fixed formats first, then what their contexts reveal.

Fixed formats (e-mail, IP address, payment card, phone number) are found by pattern and
check.  Credentials have no format of their own, so they are bootstrapped:

1. Mentions are words of eight or more characters with a digit.  Each has a left context
   (the word before it and any ``=`` or ``:``, within 40 characters) and a shape (kind of
   characters, length).
2. Some mentions are seeds: values assigned to a name such as ``password``, and access
   keys with a known prefix.
3. Contexts and shapes form a graph, weighted by mentions.  In turns, a context scores the
   share of its mentions whose shape is trusted, and a shape the share whose context is.
4. Mentions of a trusted shape or in a trusted context are credentials too, whatever
   name they stand behind.

Everything is DataFrame expressions.  Text is read once; the graph holds counts only.
Arrays of matches are worked on in blocks, so that very long texts take little more than
their share of time.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cloakwork.llm.shared import in_shared_folder
from cloakwork.sources.tables import sized_broadcast

#: Patterns of the fixed formats.  Each starts where a run of its characters starts or the
#: last match ended, which finds the same matches as trying every character.
PATTERNS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?:\G|(?<![0-9]))[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9]++(?:[\x20-][0-9]++)*+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
MENTION = r"(?<![A-Za-z0-9_-])(?=[A-Za-z_-]*+[0-9])[A-Za-z0-9_-]{8,}+"
SEED_NAMES = "password|passwd|pwd|secret|token|api_?key|access_?key|credential"
SEED_VALUE = r"^AKIA[0-9A-Z]{16}$"
TURNS, TRUSTED = 3, 0.8
#: Mentions that a context or shape needs before it can be trusted for more than its seeds.
SUPPORT = 5

#: Matches of a text that are worked on at a time.
BLOCK = 64

_SPANS = "array<struct<start:int,end:int,value:string,before:string>>"


def _let(value: Column, body) -> Column:
    """``body`` of a value that is computed once."""
    return F.transform(F.array(value), body)[0]


def _blocks(items: Column) -> Column:
    """An array cut into arrays of at most ``BLOCK`` items; one empty array at least."""
    last = F.floor((F.greatest(F.size(items), F.lit(1)) - 1) / BLOCK).cast("int")
    return F.transform(F.sequence(F.lit(0), last), lambda i: F.slice(items, i * BLOCK + 1, BLOCK))


def _matches(text: Column, pattern: str) -> Column:
    """Every match with its place in code points and the end of the text before it."""
    parts = F.zip_with(F.regexp_extract_all(text, F.lit(pattern), F.lit(0)), F.split(text, pattern, -1),
                       lambda match, gap: F.struct(match.alias("match"), gap.alias("gap")))

    def add(state: Column, part: Column) -> Column:
        start = state["at"] + F.length(part["gap"])
        end = start + F.coalesce(F.length(part["match"]), F.lit(0))
        span = F.struct(start.alias("start"), end.alias("end"), part["match"].alias("value"), F.right(part["gap"], F.lit(40)).alias("before"))
        return F.struct(end.alias("at"), F.when(part["match"].isNull(), state["spans"]).otherwise(
            F.concat(state["spans"], F.array(span))).alias("spans"))

    def spans_in(block: Column) -> Column:
        """The length of a block's text, and its matches as if the text began there."""
        return F.aggregate(block, F.struct(F.lit(0).alias("at"), F.array().cast(_SPANS).alias("spans")), add)

    def next_start(starts: Column, block: Column) -> Column:
        return F.concat(starts, F.array(F.element_at(starts, -1) + block["at"]))

    def moved(block: Column, start: Column) -> Column:
        return F.transform(F.coalesce(block["spans"], F.array().cast(_SPANS)), lambda s: F.struct(
            (s["start"] + start).alias("start"), (s["end"] + start).alias("end"), s["value"].alias("value"), s["before"].alias("before")))

    return _let(_let(parts, lambda p: F.transform(_blocks(p), spans_in)), lambda blocks: F.flatten(
        F.zip_with(blocks, F.aggregate(blocks, F.array(F.lit(0)), next_start), moved)))


def _apart_from(spans: Column, known: Column) -> Column:
    """The spans that no ``known`` span overlaps."""
    def overlaps(a: Column, start: Column, end: Column) -> Column:
        return (a["start"] < end) & (start < a["end"])

    def apart(block: Column) -> Column:
        near = F.filter(known, lambda k: overlaps(k, block[0]["start"], F.element_at(block, -1)["end"]))
        return _let(near, lambda near: F.filter(block, lambda m: ~F.exists(near, lambda k: overlaps(k, m["start"], m["end"]))))

    return F.when(F.size(known) == 0, spans).when(F.size(spans) == 0, spans).otherwise(F.flatten(F.transform(_blocks(spans), apart)))


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _luhn(value: Column) -> Column:
    """Whether the digits pass the Luhn check."""
    digits = F.reverse(_digits(value))

    def part(i: Column) -> Column:
        digit = F.substring(digits, i, F.lit(1)).cast("int") * F.when(i % 2 == 0, 2).otherwise(1)
        return F.when(digit > 9, digit - 9).otherwise(digit)

    total = F.aggregate(F.sequence(F.lit(1), F.length(digits)), F.lit(0), lambda s, i: s + part(i))
    return F.length(digits).between(13, 19) & (total % 10 == 0)


_CHECKS = {
    "ip": lambda value: F.forall(F.split(value, r"\."), lambda part: F.coalesce(part.try_cast("int"), F.lit(256)) <= 255),
    "card": _luhn,
    "phone": lambda value: F.length(_digits(value)).between(9, 15),
}
#: Cheap tests that a text must pass before its pattern is tried.
_HINTS = {"email": "@", "ip": r"[0-9]\.[0-9]", "card": r"[0-9][0-9\x20-]{11}", "phone": r"\+[0-9]"}


def _passing(spans: Column, check) -> Column:
    return F.filter(spans, lambda span: check(span["value"]))


def fixed_formats(text: Column) -> dict[str, Column]:
    """Spans of each fixed format in ``text``, leftmost first."""
    out = {}
    for kind, pattern in PATTERNS.items():
        spans = _matches(text, pattern)
        if kind in _CHECKS:
            spans = _passing(spans, _CHECKS[kind])
        out[kind] = F.when(text.rlike(_HINTS[kind]), spans).otherwise(F.array().cast(_SPANS))
    return out


def _trusted(mentions: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Contexts and shapes that the mention graph trusts."""
    edges = in_shared_folder(mentions.groupBy("context", "shape").agg(
        F.count(F.lit(1)).alias("n"), F.sum(F.col("seed").cast("int")).alias("seeds")), "contexts")

    def share(side: str, other: DataFrame | None) -> DataFrame:
        """Trust of each context or shape: its mentions that are seeds or trusted from the other side."""
        known = edges.withColumn("good", F.col("seeds").cast("double"))
        if other is not None:
            key = other.columns[0]
            known = edges.join(other, key, "left").withColumn(
                "good", F.greatest("seeds", F.col("n") * F.coalesce("trust", F.lit(0.0))))
        return known.groupBy(side).agg((F.sum("good") / F.sum("n")).alias("trust"), F.sum("n").alias("support")).where(
            (F.col("trust") >= TRUSTED) & (F.col("support") >= SUPPORT)).select(side, "trust")

    contexts, shapes = share("context", None), share("shape", None)
    for _ in range(TURNS):
        contexts, shapes = (in_shared_folder(share("context", shapes), "contexts"), in_shared_folder(share("shape", contexts), "shapes"))
    return contexts.select("context"), shapes.select("shape")


def find_personal_data(docs: DataFrame) -> DataFrame:
    """All personal data of ``doc_id, text``: one row per document with ``spans``.

    Columns: ``doc_id, text_key, email, ip, card, phone, credential``; each kind is an
    array of ``start, end, value`` in code points, end exclusive, in order.  ``text_key``
    is a hash of the text, which tells rows with equal ids apart.  Null and empty texts
    have no spans; equal rows are each reported; other columns are ignored.
    """
    text = F.coalesce("text", F.lit(""))
    found = fixed_formats(text)
    mentions = F.when(text.rlike("[0-9]"), _matches(text, MENTION)).otherwise(F.array().cast(_SPANS))
    rows = in_shared_folder(docs.select(
        "doc_id", F.xxhash64(text).alias("text_key"), *(c.alias(kind) for kind, c in found.items()), mentions.alias("mentions")), "personal-data")

    apart = _let(F.concat(*PATTERNS), lambda known: _apart_from(F.col("mentions"), known))
    own = rows.where(F.size("mentions") > 0).select("doc_id", "text_key", F.explode(apart).alias("span")).distinct()
    value, before = F.col("span.value"), F.lower("span.before")
    name = F.regexp_extract(before, r"([\p{L}_-]+)\s*([=:]?)\s*[\"']?$", 1)
    sign = F.regexp_extract(before, r"([\p{L}_-]+)\s*([=:]?)\s*[\"']?$", 2)
    letters = (F.when(value.rlike("^[0-9_-]+$"), "digits").when(value.rlike("^[0-9a-f]+$"), "hex")
               .when(value.rlike("^[0-9A-Z]+$"), "capitals").otherwise("mixed"))
    own = in_shared_folder(own.select(
        "doc_id", "text_key", "span", F.concat(name, sign).alias("context"), F.concat_ws(":", letters, F.length(value)).alias("shape"),
        (((sign != "") & name.rlike(f"({SEED_NAMES})$")) | value.rlike(SEED_VALUE)).alias("seed")), "mentions")
    contexts, shapes = _trusted(own)
    marked = own.join(contexts.withColumn("by_context", F.lit(True)), "context", "left").join(
        shapes.withColumn("by_shape", F.lit(True)), "shape", "left")
    credentials = marked.where("seed or by_shape or (by_context and (context like '%=' or context like '%:'))").groupBy(
        "doc_id", "text_key").agg(F.array_sort(F.collect_list("span")).alias("credential"))
    both = rows.drop("mentions").alias("r").join(
        credentials.alias("c"), F.col("r.doc_id").eqNullSafe(F.col("c.doc_id")) & (F.col("r.text_key") == F.col("c.text_key")), "left")
    return both.select("r.*", F.coalesce("credential", F.array().cast(_SPANS)).alias("credential"))


KINDS = (*PATTERNS, "credential")


def mask_personal_data(docs: DataFrame) -> DataFrame:
    """``docs`` with every found span of ``text`` replaced by a tag such as ``<EMAIL>``; all columns are kept.

    Where spans overlap, the one that starts first stands for all.
    """
    def tagged(kind: str) -> Column:
        return F.transform(kind, lambda s: F.struct(
            s["start"].alias("start"), s["end"].alias("end"), F.lit(f"<{kind.upper()}>").alias("tag")))

    spans = find_personal_data(docs).select(
        F.col("doc_id").alias("_doc"), F.col("text_key").alias("_key"), F.array_sort(F.concat(*map(tagged, KINDS))).alias("_spans"))
    spans = in_shared_folder(spans.where(F.size("_spans") > 0).distinct(), "spans")

    def put_block(state: Column, block: Column) -> Column:
        """Add the text up to the end of a block of spans, with their tags."""
        end = F.array_max(F.transform(block, lambda s: s["end"]))
        part = F.struct(state["at"].alias("start"), F.substring(F.col("text"), state["at"] + 1, F.greatest(end - state["at"], F.lit(0))).alias("text"))

        def put(part: Column, done: Column, span: Column) -> Column:
            text = F.concat(done["text"], F.substring(part["text"], done["at"] - part["start"] + 1, span["start"] - done["at"]), span["tag"])
            clear = span["start"] >= done["at"]
            return F.struct(F.when(clear, text).otherwise(done["text"]).alias("text"), F.greatest(done["at"], span["end"]).alias("at"))

        tagged_part = _let(part, lambda p: F.aggregate(block, F.struct(F.lit("").alias("text"), p["start"].alias("at")), lambda d, s: put(p, d, s)))
        return _let(tagged_part, lambda done: F.struct(F.concat(state["texts"], F.array(done["text"])).alias("texts"), done["at"].alias("at")))

    masked = F.aggregate(_blocks(F.col("_spans")), F.struct(F.array().cast("array<string>").alias("texts"), F.lit(0).alias("at")), put_block,
                         lambda s: F.concat(F.array_join(s["texts"], ""), F.substring(F.col("text"), s["at"] + 1, F.length("text"))))
    joined = docs.join(sized_broadcast(spans), F.col("doc_id").eqNullSafe(F.col("_doc")) & (F.xxhash64(F.coalesce("text", F.lit(""))) == F.col("_key")), "left")
    return joined.withColumn("text", F.when(F.col("_spans").isNull(), F.col("text")).otherwise(masked)).select(docs.columns)
