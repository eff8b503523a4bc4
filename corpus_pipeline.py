"""From raw documents to packed training sequences, in stages that each write a Parquet table.

Every stage takes `(spark, docs, sf_dir)`. `docs` is what the stage before it kept, `sf_dir` the folder of the corpus
tables. All stages but the last return the columns of `documents`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from telcoflow.llm.common import broadcast_if_small, durable, read_table, shared_folder
from telcoflow.llm.decontamination import contamination, is_contaminated
from telcoflow.llm.language import identify_languages
from telcoflow.llm.packing import pack_documents
from telcoflow.llm.simhash import near_duplicates
from telcoflow.llm.surrogates import replace_personal_data


def _without(docs: DataFrame, dropped: DataFrame) -> DataFrame:
    """`docs` without the ids in `dropped`; texts are shuffled only if the ids are too many to send round."""
    return docs.join(broadcast_if_small(durable(dropped.select("doc_id"))), "doc_id", "left_anti").select(docs.columns)


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents without letters, and those that fit no language of the corpus."""
    return _without(docs, identify_languages(docs, docs).where("not accepted"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the least id of every near-duplicate group."""
    return _without(docs, near_duplicates(docs).where("doc_id <> component_id"))


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents of which a twentieth or more stands in benchmark items."""
    return _without(docs, contamination(docs, read_table(spark, sf_dir, "benchmark")).where(is_contaminated()))


def hide_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace personal data by surrogates and bring `n_chars` up to date."""
    changed = replace_personal_data(docs, spark.conf.get("telcoflow.surrogateKey", "telcoflow"))
    length = F.when(F.col("n_replaced") > 0, F.length("text").cast(docs.schema["n_chars"].dataType)).otherwise(F.col("n_chars"))
    return changed.withColumn("n_chars", length).select(docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Place all document pieces in sequences of 4096 tokens."""
    return pack_documents(docs)


STAGES = [
    ("language_id", keep_known_languages),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("personal_data", hide_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to `documents` and return the packed sequences.

    Each stage's table is written to the session's shared folder and read again, so a later failure never repeats it.
    """
    docs, folder = read_table(spark, sf_dir, "documents"), shared_folder(spark)
    for number, (name, stage) in enumerate(STAGES):
        path = f"{folder}/{number}_{name}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
