"""Ready-made corpus jobs: (spark, folder of Parquet tables) -> DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from routewise.llm import language, leaks, lines, packing, passages, ranking, secrets, shards, simhash, token_files, tokens, vectors
from routewise.session import scratch_path
from routewise.sources.tables import table_path


def documents(spark: SparkSession, tables: str) -> DataFrame:
    return spark.read.parquet(table_path(tables, "documents"))


def token_frames(spark: SparkSession, tables: str) -> DataFrame:
    """Write all documents as token-id files and report what the files hold per document."""
    folder = scratch_path(spark, "token-files")
    token_files.write_token_files(documents(spark, tables), folder, tokens.default_tokenizer())
    return token_files.read_token_files(spark, folder).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def document_shards(spark: SparkSession, tables: str) -> DataFrame:
    """Deal all documents into 16 shards of nearly equal bytes, equal texts together."""
    return shards.assign_shards(documents(spark, tables), 16).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def document_secrets(spark: SparkSession, tables: str) -> DataFrame:
    """Secrets in all documents, from a new ledger: counts and positions per document."""
    found = secrets.scan_secrets(documents(spark, tables), scratch_path(spark, "secret-ledger"))
    base = [r.kind for r in secrets.RULES if r.base]
    written = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    count = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("bigint").alias(f"n_{kind}")
    return found.select("doc_id", *map(count, base),
                        F.sha2(written(F.filter("spans", lambda s: s["kind"].isin(base))), 256).alias("base_sha256"),
                        written(F.col("spans")).alias("spans"))


def packed_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Pack all documents into training sequences of at most 4,096 tokens."""
    return packing.pack_documents(documents(spark, tables), tokens.default_tokenizer())


def similar_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Groups of near-duplicate documents by SimHash over three-word shingles."""
    return simhash.near_duplicates(documents(spark, tables), words=3, radius=2)


def repeated_document_lines(spark: SparkSession, tables: str) -> DataFrame:
    """Lines that documents share with others, equal or one edit apart, with their classes, per document."""
    return lines.repeated_lines(documents(spark, tables))


def leaked_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Documents that hold passages of benchmark items."""
    return leaks.find_leaks(documents(spark, tables), spark.read.parquet(table_path(tables, "benchmark")))


def document_languages(spark: SparkSession, tables: str) -> DataFrame:
    """Predicted language of all documents, learned from three quarters of the labelled ones."""
    docs = documents(spark, tables)
    held_out = language.held_out(F.col("doc_id"))
    samples = language.learn_languages(docs.where(~held_out))
    return language.identify_languages(docs, samples).select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def repeated_passages(spark: SparkSession, tables: str) -> DataFrame:
    """Remove 400-byte strings that occur more than once in all documents; what is left is named by its SHA-256."""
    kept = passages.remove_repeated_passages(documents(spark, tables))
    return kept.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def nearest_embeddings(spark: SparkSession, tables: str) -> DataFrame:
    """The five embeddings nearest by inner product to every fiftieth one."""
    rows = spark.read.parquet(table_path(tables, "embeddings"))
    return vectors.nearest_vectors(rows.where("vec_id % 50 = 0"), rows)


def benchmark_search(spark: SparkSession, tables: str) -> DataFrame:
    """The ten documents that best match the words of each benchmark item."""
    return ranking.rank_documents(documents(spark, tables), spark.read.parquet(table_path(tables, "benchmark")))
