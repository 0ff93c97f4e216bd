"""The corpus operators applied to whole tables of a folder, with the settings used in production."""

from __future__ import annotations

from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelspark.llm import centroid_clusters, decontamination, filter_interactions, hash_forest, host_quality, license_scan, pitman_yor, repeated_passages, secret_scan, shingle_join, source_mixing, token_counts, web_archives
from panelspark.session import ensure_checkpoint_dir
from panelspark.shipping import ship_package


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    ship_package(spark)
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def quality_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rule counts of every document and whether it is kept, given its own and its host's failures."""
    return host_quality.judge(_table(spark, tables_dir, "documents"))


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document, how many of its words lie inside passages of benchmark items, and of which items."""
    index = decontamination.benchmark_index(_table(spark, tables_dir, "benchmark"))
    found = decontamination.report(_table(spark, tables_dir, "documents"), index)
    return found.select(F.col("id").alias("doc_id"), "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        decontamination.items_digest(F.col("items")).alias("items_sha256"),
                        (F.col("n_hit") > 0).alias("contaminated"))


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of each document a mix by source weights takes."""
    return source_mixing.mix(_table(spark, tables_dir, "documents"))


def document_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document the secrets found: counts of the common kinds and all spans."""
    found = secret_scan.find_secrets(_table(spark, tables_dir, "documents"))
    common = ("assign", "access", "hex")
    kinds = F.transform("secrets", lambda s: s["kind"])
    counts = [(F.size("secrets") - F.size(F.array_remove(kinds, kind))).cast("long").alias(f"n_{kind}") for kind in common]
    base = F.filter("secrets", lambda s: s["kind"].isin(*common))
    return found.select("doc_id", *counts, F.sha2(secret_scan.spans_text(base), 256).alias("base_sha256"),
                        secret_scan.spans_text(F.col("secrets")).alias("spans"))


def similar_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document its number of word shingles and the group of similar documents it belongs to."""
    return shingle_join.similar_groups(_table(spark, tables_dir, "documents"), width=3, percent=90)


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archive all pages, normalise the archives, and read every record back through the index."""
    folder = f"{ensure_checkpoint_dir(spark)}/archives-{uuid4().hex}"
    web_archives.write_archives(_table(spark, tables_dir, "pages"), f"{folder}/monolithic")
    index = web_archives.normalise(spark, f"{folder}/monolithic", f"{folder}/records")
    return web_archives.read_records(index).select(
        web_archives.page_id(F.col("record_id")).alias("page_id"), "payload_bytes", "payload_digest", "record_type",
        web_archives.page_id(F.col("refers_to")).alias("refers_to"))


def document_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds a context of 4096 tokens."""
    counts = token_counts.count_tokens(_table(spark, tables_dir, "documents"))
    return counts.withColumn("over_limit", F.col("n_tokens") > 4096)


def shared_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Passages of 50 words or more that a document shares with one of smaller id."""
    return repeated_passages.repeated_passages(_table(spark, tables_dir, "documents"))


def document_licences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document the licences it states, and the likeliest one with its score."""
    found = license_scan.find_licences(_table(spark, tables_dir, "documents"))
    best = F.get("licences", F.lit(0))
    return found.select("doc_id", F.size("licences").cast("long").alias("n_licences"), best["licence"].alias("licence"),
                        best["score"].alias("score"), F.transform("licences", lambda x: x["licence"]).alias("licences"))


def language_model_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Log probability of every document under a language model of the corpus, beside that of plain word counts."""
    return pitman_yor.score_corpus(_table(spark, tables_dir, "documents"))


def filter_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per source and order of the text filters, what each filter removes and what it costs in good documents."""
    masks = filter_interactions.failure_masks(_table(spark, tables_dir, "documents"), _table(spark, tables_dir, "labels"))
    return filter_interactions.interactions(masks)


def vector_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every embedding's cluster around one of eight centroids."""
    return centroid_clusters.cluster(_table(spark, tables_dir, "embeddings"))


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 embeddings nearest to every twentieth one."""
    return hash_forest.nearest(_table(spark, tables_dir, "embeddings"), F.col("vec_id") % 20 == 0)
