"""Finding columns that hold personal data, and suggesting rules for them.

Each non-NULL value is classified once, by the first pattern it matches (e-mail
address, IP address, nine-digit insurance number, phone number, URL, person's
name), and the classes are counted per column in one pass with map-side
combining.  A column's *kind* is its most frequent class when that covers at
least half of its values.  A name-like column whose values repeat so often that two
rows picked at random are likely to agree (genders, departments, codes) is a category
instead; that likelihood does not depend on the number of rows.  Whole-number columns
say little by their digits, so their kind is their own name: what rules do to a column
of that name in one table is suggested for the others.

Existing rule sets are the training data: for every kind, the rule most often
given to columns of that kind becomes the suggestion for unruled columns of the
same kind.  Suggestions are joined on the kind (an equi-join over a table with one
row per column), never by comparing columns pairwise.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType, StringType

KIND_PATTERNS = [
    ("email", r"^\s*[^@\s]+@[^@\s]+\.[^@\s]+\s*$"),
    ("ip_address", r"^\s*(?:\d{1,3}(?:\.\d{1,3}){3}|[0-9A-Fa-f:]*:[0-9A-Fa-f:]+)\s*$"),
    ("national_id", r"^\s*\d{3}[\s-]?\d{3}[\s-]?\d{3}\s*$"),
    ("phone", r"^\s*\+?[\d\s().-]{7,}\d\s*$"),
    ("url", r"^\s*(?i)(?:https?:?/?/?|www\.)\S*$"),
    ("person_name", r"^\s*\p{L}[\p{L}'\- ]{0,40}\s*$"),
]
#: Substring tests implied by a kind's pattern: cheap checks that skip the regex.
KIND_GUARDS = {
    "email": lambda v: v.contains("@"),
    "ip_address": lambda v: v.contains(".") | v.contains(":"),
    "url": lambda v: F.lower(v).contains("http") | F.lower(v).contains("www."),
}
MIN_SHARE = 0.5
#: Least chance that two rows of a name-like column agree for it to be a category.
CATEGORY_AGREEMENT = 0.03


def profile_columns(df: DataFrame, table_name: str) -> DataFrame:
    """``table_name, column_name, kind, share`` for every text and whole-number column."""
    columns = [f.name for f in df.schema.fields if isinstance(f.dataType, StringType)]
    numbers = [f.name for f in df.schema.fields if isinstance(f.dataType, IntegralType)]

    def kind_of(value):
        # The first matching kind, in the order of KIND_PATTERNS; later patterns are not tried,
        # and a pattern whose required characters are absent is not run at all.
        expr = F.when(value.isNull(), F.lit(None))
        for kind, pattern in KIND_PATTERNS:
            guard = KIND_GUARDS.get(kind)
            test = value.rlike(pattern) if guard is None else guard(value) & value.rlike(pattern)
            expr = expr.when(test, F.lit(kind))
        return expr.otherwise(F.lit("other"))

    cells = F.array(*[F.struct(F.lit(c).alias("column_name"), kind_of(F.col(f"`{c}`")).alias("kind"))
                      for c in columns])
    # One small (column, kind) count per task, combined map-side.
    counts = (df.select(F.explode(cells).alias("cell")).select("cell.*")
              .where(F.col("kind").isNotNull())
              .groupBy("column_name", "kind").agg(F.count(F.lit(1)).alias("hits")))
    per_column = Window.partitionBy("column_name")
    long = counts.select("column_name", "kind", (F.col("hits") / F.sum("hits").over(per_column)).alias("share"))
    names = df.sparkSession.createDataFrame([(c,) for c in columns], "column_name string")
    best = Window.partitionBy("column_name").orderBy(F.col("share").desc(), F.col("kind"))
    ranked = (long.where(F.col("kind") != "other")
              .withColumn("_rn", F.row_number().over(best)).where(F.col("_rn") == 1).drop("_rn"))
    ranked = names.join(ranked, "column_name", "left").select(
        "column_name", F.coalesce("kind", F.lit("other")).alias("kind"), F.coalesce("share", F.lit(0.0)).alias("share"),
    ).checkpoint(eager=True)
    likely = ranked.where(F.col("share") >= MIN_SHARE)
    candidates = [r.column_name for r in likely.where("kind = 'person_name'").collect()]  # column names of one table
    values = df.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(f"`{c}`").alias("value")) for c in candidates
    ])).alias("cell")).select("cell.*") if candidates else df.sparkSession.createDataFrame([], "column_name string, value string")
    n = F.col("n").cast("double")
    agreement = (values.where("value is not null").groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("n"))
                 .groupBy("column_name").agg((F.sum(n * (n - 1)) / F.greatest(F.sum(n) * (F.sum(n) - 1), F.lit(1.0))).alias("agree")))
    kind = (F.when(F.col("share") < MIN_SHARE, F.lit("none"))
            .when(F.col("agree") >= CATEGORY_AGREEMENT, F.lit("category"))
            .otherwise(F.col("kind")))
    texts = ranked.join(agreement, "column_name", "left").select("column_name", kind.alias("kind"), F.col("share").cast("double").alias("share"))
    counted = df.sparkSession.createDataFrame([(c, f"number:{c.lower()}", 1.0) for c in numbers], "column_name string, kind string, share double")
    return texts.unionByName(counted).select(F.lit(table_name).alias("table_name"), "column_name", "kind", "share")


def suggest_rules(profiles: DataFrame, table_rules: DataFrame, known_tokens: tuple[str, ...]) -> DataFrame:
    """Join profiles with existing rules and suggest the usual rule of each kind.

    ``table_rules``: ``table_name, column_key`` (lower case) and ``rule_token``.
    Only rules with a token in ``known_tokens`` teach a suggestion.
    Output: ``table_name, column_name, kind, share, current_rule, suggested_rule``.
    """
    keyed = profiles.withColumn("column_key", F.lower("column_name"))
    ruled = keyed.join(table_rules, ["table_name", "column_key"], "left")
    votes = (
        ruled.where(F.col("rule_token").isin(*known_tokens) & (F.col("kind") != "none"))
        .groupBy("kind", "rule_token").agg(F.count(F.lit(1)).alias("_votes"))
    )
    pick = Window.partitionBy("kind").orderBy(F.col("_votes").desc(), F.col("rule_token"))
    learned = (votes.withColumn("_rn", F.row_number().over(pick)).where(F.col("_rn") == 1)
               .select("kind", F.col("rule_token").alias("learned_rule")))
    return ruled.join(learned, "kind", "left").select(
        "table_name", "column_name", "kind", "share",
        F.col("rule_token").alias("current_rule"),
        F.when(F.col("rule_token").isNull() & (F.col("kind") != "none"), F.col("learned_rule"))
        .alias("suggested_rule"),
    )
