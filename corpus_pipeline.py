"""From raw documents to packed training sequences.

Each stage takes the documents that the one before it kept and returns those that it keeps, with the
same columns; the last one returns the pieces of the packed sequences.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from authtally.llm import decontamination, near_duplicates, packing, personal_data, quality
from authtally.llm.storage import discard, written
from authtally.llm.texts import fold, table


def sized(documents: DataFrame, like: DataFrame) -> DataFrame:
    """`documents` with `n_chars` as long as the changed text, where there is such a column."""
    if "n_chars" not in like.columns:
        return documents
    return documents.withColumn("n_chars", F.length("text").cast(like.schema["n_chars"].dataType))


def keep_good_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    model = quality.train(docs, table(spark, sf_dir, "labels").filter(fold("doc_id", 5) != 0))
    return quality.keep_good(docs, model)


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return near_duplicates.without_near_duplicates(docs)


def remove_benchmark_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return sized(decontamination.without_benchmark(docs, table(spark, sf_dir, "benchmark")), docs)


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return sized(personal_data.masked(docs), docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return packing.pack(docs, packing.read_ranks())


STAGES = [
    ("quality", keep_good_text),
    ("near-duplicates", keep_one_of_near_duplicates),
    ("decontamination", remove_benchmark_text),
    ("personal data", mask_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the table `documents`, each written to shared storage before the next reads it and deleted after that."""
    docs = table(spark, sf_dir, "documents")
    for _, stage in STAGES[:-1]:
        earlier, docs = docs, written(stage(spark, docs, sf_dir))
        discard(earlier)
    return STAGES[-1][1](spark, docs, sf_dir)
