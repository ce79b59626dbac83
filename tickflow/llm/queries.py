"""Corpus jobs over the stored tables: each takes a session and the tables' folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickflow.llm import (
    chat_repair,
    decontaminate,
    fingerprints,
    jaccard_join,
    licenses,
    line_quality,
    mixing,
    ranked_search,
    resharding,
    sanitize,
    substring_dedup,
    toxicity,
)


def _table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root}/{name}.parquet")


def _held_out():
    """A third of all documents, on which the classifier is judged and never fitted."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 3 == 1, F.lit(False))


def benchmark_leaks(spark: SparkSession, root: str) -> DataFrame:
    """Words of each document that also stand in benchmark items, and these items."""
    found = decontaminate.benchmark_overlaps(_table(spark, root, "documents"), _table(spark, root, "benchmark"))
    return found.select(
        "doc_id", "n_words", decontaminate.n_hit().alias("n_hit"),
        F.size("hit_items").cast("long").alias("n_items"),
        F.sha2(F.array_join(F.array_sort("hit_items"), ","), 256).alias("items_sha256"),
        (F.size("hit_spans") > 0).alias("contaminated"))


def near_duplicate_groups(spark: SparkSession, root: str) -> DataFrame:
    """Group of near duplicates of each document, named by its smallest id."""
    return jaccard_join.similarity_groups(_table(spark, root, "documents")).select(
        "doc_id", "n_shingles", "component_id")


def quality_scores(spark: SparkSession, root: str) -> DataFrame:
    """Quality score of each document from a line classifier fitted on the labelled ones."""
    docs = _table(spark, root, "documents")
    field = line_quality.fit_line_quality(docs, _table(spark, root, "labels").where(~_held_out()))
    scored = line_quality.score_quality(docs.select("doc_id", "text"), field)
    return scored.select("doc_id", _held_out().alias("held_out"), "score",
                         (F.col("score") >= 0.5).cast("int").alias("predicted"))


def equal_shards(spark: SparkSession, root: str) -> DataFrame:
    """Eight shards of equal bytes, made from hashed ones by moving as little as possible."""
    docs = _table(spark, root, "documents").select("doc_id", "text")
    rows = resharding.reshard(docs, 8).select(
        "doc_id", resharding.text_bytes_and_end().alias("size"),
        F.crc32(F.coalesce("text", F.lit(""))).alias("text_crc32"), F.lit("bytes").alias("law"),
        "shard", "old_shard")
    return resharding.with_slots(rows, ["doc_id", "text_crc32", "size"]).select(
        "doc_id", "size", "text_crc32", "law", "shard", "slot", F.lit(None).cast("int").alias("grown_shard"),
        "old_shard")


def source_mix(spark: SparkSession, root: str) -> DataFrame:
    """How often the mix of sources takes each document."""
    plan = mixing.mixing_plan(_table(spark, root, "documents").select("doc_id", "source", "text"))
    return plan.select("doc_id", "size", "source_size", "target",
                       (F.col("size") * F.col("copies")).alias("taken"), "copy_shards")


def document_fingerprints(spark: SparkSession, root: str) -> DataFrame:
    """Fingerprint of each document, and how much it resembles an edited copy and its neighbour.

    The edited copy's second half is the beginning of the next document.
    """
    docs = _table(spark, root, "documents").select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    docs = docs.withColumn("bytes", fingerprints.fingerprint("text"))
    pairs = fingerprints.with_next(docs, ["text", "bytes"]).withColumn("n_chars", F.char_length("text").cast("long"))
    half = F.floor(F.col("n_chars") / 2).cast("int")
    edited = F.concat(F.substring("text", F.lit(1), F.col("n_chars").cast("int") - half),
                      F.substring("next_text", F.lit(1), half))
    pairs = pairs.select("doc_id", "n_chars", "bytes", "next_bytes", edited.alias("edited"))
    pairs = pairs.withColumn("edited_bytes", fingerprints.fingerprint("edited"))
    return pairs.select(
        "doc_id", "n_chars", F.sha2("edited", 256).alias("edited_sha256"),
        fingerprints.packed("bytes").alias("fingerprint"), fingerprints.packed("edited_bytes").alias("edited_fingerprint"),
        fingerprints.likeness("bytes", "edited_bytes").alias("near_edited"),
        fingerprints.likeness("bytes", "next_bytes").alias("near_next"))


def personal_data(spark: SparkSession, root: str) -> DataFrame:
    """Personal data in each document, and the terms that would give it away."""
    found = sanitize.disclosures(_table(spark, root, "documents"))
    names = F.array(*map(F.lit, sanitize.KINDS))
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(
        ":", F.get(names, s.kind), s.start.cast("string"), s.end.cast("string"))), ",")
    number = lambda kind: F.size(F.filter("spans", lambda s: s.kind == kind)).cast("long")
    return found.select(
        "doc_id", *[number(k).alias(f"n_{name}") for k, name in enumerate(sanitize.KINDS[:4])],
        F.sha2(listed("spans"), 256).alias("base_sha256"),
        listed(F.array_sort(F.concat("spans", "revealing"))).alias("spans"))


def repaired_conversations(spark: SparkSession, root: str) -> DataFrame:
    """Every turn of every conversation in its repaired role, rendered as training text."""
    return chat_repair.repaired_chats(_table(spark, root, "conversations"))


def passage_dedup(spark: SparkSession, root: str) -> DataFrame:
    """What is left of each document without the passages that earlier documents have."""
    kept = substring_dedup.without_repeated_passages(_table(spark, root, "documents").select("doc_id", "text"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))


def licence_scan(spark: SparkSession, root: str) -> DataFrame:
    """Licence notices in each document, with their families."""
    docs = _table(spark, root, "documents").select("doc_id", "text")
    found = licenses.licence_notices(docs, licenses.fit_licences(docs))
    return found.select("doc_id", F.array_sort(F.array_distinct("licences.family")).alias("families"), "licences")


def toxicity_scores(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity of each document from a factorization machine fitted on three quarters of the labelled ones."""
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))
    docs = _table(spark, root, "documents").select("doc_id", "text")
    machine = toxicity.fit_toxicity(docs, _table(spark, root, "labels").where(~held_out))
    return toxicity.score_toxicity(docs, machine).select(
        "doc_id", held_out.alias("held_out"), F.col("toxicity").alias("score"),
        (F.col("toxicity") >= 0.3).cast("int").alias("predicted"))


def search_results(spark: SparkSession, root: str) -> DataFrame:
    """The fifty documents that match each benchmark item best."""
    return ranked_search.best_documents(_table(spark, root, "documents"), _table(spark, root, "benchmark"))
