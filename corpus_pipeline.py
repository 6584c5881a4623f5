"""Turn raw documents into packed training sequences, stage by stage.

Every stage reads what the one before it kept, written as Parquet in the session's
shared folder, so a lost executor never repeats more than one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from routewise.llm import language, leaks, lines, packing, simhash, tokens
from routewise.session import scratch_path
from routewise.sources.tables import table_path


def identify_language(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Drop documents whose language cannot be told, such as those without letters."""
    return language.keep_identified(docs, language.learn_languages(docs))


def remove_repeated_lines(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Drop lines that many documents share, and documents that consist of nothing else."""
    clean = lines.drop_repeated_lines(docs)
    return clean.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def remove_near_duplicates(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Keep one document of each group of near-duplicates."""
    return simhash.drop_near_duplicates(docs, words=3, radius=2)


def remove_benchmark_leaks(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Drop documents that hold passages of the benchmark."""
    return leaks.drop_leaks(docs, spark.read.parquet(table_path(tables, "benchmark")))


def pack_sequences(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Pack what is left into training sequences; one row per piece."""
    return packing.pack_documents(docs, tokens.default_tokenizer())


STAGES = [
    ("language identification", identify_language),
    ("line de-duplication", remove_repeated_lines),
    ("near-duplicate removal", remove_near_duplicates),
    ("benchmark decontamination", remove_benchmark_leaks),
    ("sequence packing", pack_sequences),
]


def run(spark: SparkSession, tables: str) -> DataFrame:
    """All stages over the documents of a folder of Parquet tables."""
    docs = spark.read.parquet(table_path(tables, "documents"))
    for name, stage in STAGES:
        folder = scratch_path(spark, name.replace(" ", "-"))
        stage(spark, docs, tables).write.parquet(folder)
        docs = spark.read.parquet(folder)
    return docs
