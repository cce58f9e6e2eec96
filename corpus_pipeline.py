"""From raw documents to training sequences, in five stages.

Each stage takes ``(spark, docs, data_dir)`` and returns a DataFrame that is written before
the next stage reads it, so a lost executor never costs more than one stage:

1. ``toxicity`` drops documents that the toxicity grammar rejects.
2. ``near_duplicates`` keeps one document of each group that shares 80 percent or more.
3. ``decontamination`` drops documents that hold benchmark passages.
4. ``personal_data`` replaces personal data in texts by tags.
5. ``packing`` lays the remaining documents into training sequences.

All but the last return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cloakwork.llm.decontamination import remove_contaminated
from cloakwork.llm.near_duplicates import drop_near_duplicates
from cloakwork.llm.packing import pack_documents
from cloakwork.llm.personal_data import mask_personal_data
from cloakwork.llm.shared import in_shared_folder
from cloakwork.llm.tokens import tokenizer_file
from cloakwork.llm.toxicity import remove_toxic
from cloakwork.sources.tables import read_table


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    return remove_toxic(docs, read_table(spark, data_dir, "labels"))


def drop_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    return drop_near_duplicates(docs, percent=80)


def drop_contaminated(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    return remove_contaminated(docs, read_table(spark, data_dir, "benchmark"))


def mask_personal(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    masked = mask_personal_data(docs)
    return masked.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)) if "n_chars" in docs.columns else masked


def pack(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    return pack_documents(docs, tokenizer_file())


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_duplicates),
    ("decontamination", drop_contaminated),
    ("personal_data", mask_personal),
    ("packing", pack),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to ``documents`` and return the packed pieces."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = in_shared_folder(stage(spark, docs, data_dir), f"stage-{name}")
    return docs
