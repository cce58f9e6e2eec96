"""SQL mask functions return exactly what the Column masks return."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from cloakwork.functions import masks, sql
from cloakwork.sources.tables import read_table

COLUMNS = ["firstname", "lastname", "dept", "ipaddress", "url", "email", "phone", "sin"]


@pytest.fixture(scope="module")
def registered(spark):
    return sql.register_masks(spark, key="abc", prefix="cwt_")


def test_sql_masks_match_column_masks(spark, registered, data_root):
    members = read_table(spark, os.path.join(data_root, "sf0.01"), "member_history").select(*COLUMNS)
    members.createOrReplaceTempView("members_for_sql_masks")
    column_masks = {
        "substitute": lambda c: masks.substitute(c, masks.DEPT_ALIASES),
        "shift": masks.shift, "base64": masks.base64_text, "digest": masks.digest_hex,
        "digest_literal": masks.digest_literal,
        "hmac_md5": lambda c: masks.hmac_md5(c, "abc"), "hmac_sha256": lambda c: masks.hmac_sha256(c, "abc"),
    }
    for name, mask in column_masks.items():
        via_sql = spark.sql(", ".join(f"cwt_{name}({c}) AS {c}" for c in COLUMNS).join(
            ["SELECT ", " FROM members_for_sql_masks"])).collect()
        via_columns = members.select(*[mask(F.col(c)).alias(c) for c in COLUMNS]).collect()
        assert via_sql == via_columns, name


def test_sql_masks_on_odd_values(spark, registered):
    # Made-up values: quotes, backslashes, control characters, non-ASCII and an emoji.
    values = ["O'Brien", 'say "hi"', "back\\slash", "tab\tnew\nline", "Émile 😀", "", None, "x" * 70]
    df = spark.createDataFrame([(v,) for v in values], "v string")
    df.createOrReplaceTempView("odd_values_for_sql_masks")
    got = spark.sql("SELECT cwt_shift(v) AS s, cwt_base64(v) AS b, cwt_digest_literal(v) AS d, "
                    "cwt_nullify(v) AS n FROM odd_values_for_sql_masks").collect()
    want = df.select(masks.shift("v").alias("s"), masks.base64_text("v").alias("b"),
                     masks.digest_literal("v").alias("d"), masks.nullify("v").alias("n")).collect()
    assert got == want
