"""Corpus jobs over a folder of tables; each takes ``(spark, base_dir)`` and returns a DataFrame."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fuelstar.llm import (
    decontamination,
    language_model,
    license_scan,
    manifest,
    mixing,
    ngram_join,
    page_text,
    ranked_search,
    sharding,
    substrings,
    toxicity,
    vector_search,
    warc,
)
from fuelstar.llm.storage import new_folder


def _table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{base_dir.rstrip('/')}/{name}.parquet")


def top_products(spark: SparkSession, base_dir: str) -> DataFrame:
    """The ten nearest embeddings of every hundredth id, by whole-number inner product."""
    vectors = vector_search.scaled_vectors(_table(spark, base_dir, "embeddings"))
    return vector_search.search_top_k(vectors, vectors.where("vec_id % 100 = 0"), k=10)


def near_duplicate_groups(spark: SparkSession, base_dir: str) -> DataFrame:
    """Documents grouped by 4-word shingles at a Jaccard similarity of 0.85 or more."""
    return ngram_join.ngram_components(_table(spark, base_dir, "documents"), size=4, percent=85)


def document_shards(spark: SparkSession, base_dir: str) -> DataFrame:
    """All documents in eight shards of near-equal bytes."""
    docs = _table(spark, base_dir, "documents").select("doc_id", "text")
    crc = F.crc32(F.coalesce(F.col("text"), F.lit("")).cast("binary"))
    return sharding.shard_by_size(docs.withColumn("text_crc32", crc), shards=8).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )


def source_mix(spark: SparkSession, base_dir: str) -> DataFrame:
    """Words that a mix of 1.5 times the corpus takes from each document, sources weighing 5, 2, 1 in turn."""
    docs = _table(spark, base_dir, "documents").select("doc_id", "source", "text")
    return mixing.mix_sources(docs, weights=(5, 2, 1), share=1.5, most=2).select("doc_id", "size", "source_size", "target", "taken")


def passages_removed(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document without the words of 50-word windows that a smaller document holds, as a digest."""
    kept = substrings.drop_repeated_passages(_table(spark, base_dir, "documents"), window=50)
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))


def page_archives(spark: SparkSession, base_dir: str) -> DataFrame:
    """All pages written as WARC archives and read back, one row per record."""
    pages = _table(spark, base_dir, "pages")
    records = pages.select(
        F.concat(F.lit("urn:page:"), F.coalesce(F.col("page_id").cast("string"), F.lit(""))).alias("record_id"),
        F.col("page_id").alias("order_id"), "url", F.col("html").cast("binary").alias("payload"),
    )
    read = warc.read_archives(warc.write_archives(records, new_folder(spark, "warc")), payloads=False)
    number = lambda name: F.nullif(F.substring_index(name, ":", -1), F.lit("")).cast("long")
    return read.select(
        number("record_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type", number("refers_to").alias("refers_to"), "intact"
    )


def _remainder(divisor: int) -> Column:
    return F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit("")).cast("binary")) % divisor


def model_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """Log-probabilities of every document by a language model learned from four fifths of them."""
    docs = _table(spark, base_dir, "documents")
    return language_model.score_documents(docs, _remainder(5) == 1)


def toxicity_model(spark: SparkSession, base_dir: str) -> toxicity.ToxicityModel:
    """The model learned from labelled documents; a fifth of them is held out."""
    labels = _table(spark, base_dir, "labels").groupBy("doc_id").agg((F.max("toxic") == 1).alias("toxic"))
    docs = _table(spark, base_dir, "documents").select("doc_id", "text").where(_remainder(5) != 0)
    return toxicity.train(docs.join(labels, "doc_id"))


def toxicity_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """Toxicity of every document."""
    docs = _table(spark, base_dir, "documents").select("doc_id", "text", (_remainder(5) == 0).alias("held_out"))
    return toxicity.score_texts(docs, toxicity_model(spark, base_dir)).select("doc_id", "held_out", "score", "predicted")


def page_texts(spark: SparkSession, base_dir: str) -> DataFrame:
    """The main text of every page."""
    texts = page_text.extract_text(_table(spark, base_dir, "pages"))
    return texts.withColumn("n_chars", F.length("text").cast("long"))


def benchmark_leaks(spark: SparkSession, base_dir: str) -> DataFrame:
    """Benchmark items found in documents."""
    return decontamination.find_items(_table(spark, base_dir, "documents"), _table(spark, base_dir, "benchmark"))


def license_notices(spark: SparkSession, base_dir: str) -> DataFrame:
    """Licence names and notices in every document; the score is 1 for a notice, 0.5 for a name alone."""
    found = license_scan.scan_licenses(_table(spark, base_dir, "documents"))
    names = F.filter("matches", lambda m: m["kind"] == license_scan.NAME)
    starts = names.getField("first_word")
    labels = lambda matches: F.array_join(F.array_sort(F.array_distinct(matches.getField("label"))), ",")
    noticed = F.exists("matches", lambda m: m["kind"] == license_scan.NOTICE)
    return found.select(
        "doc_id", "n_words", F.size(names).cast("long").alias("n_base"),
        F.array_min(starts).alias("first_word"), F.array_max(starts).alias("last_word"),
        labels(names).alias("base_labels"), labels(F.col("matches")).alias("labels"),
        F.when(noticed, 1.0).when(F.size("matches") > 0, 0.5).otherwise(0.0).alias("score"),
    )


def dataset_manifest(spark: SparkSession, base_dir: str) -> DataFrame:
    """A Merkle tree over all documents by language, each checked against the root with its proof.

    To show that changes are found, a seventh of the documents is checked as
    if its character count were one higher.
    """
    docs = _table(spark, base_dir, "documents").select("doc_id", "source", "lang", "n_chars", "text")
    digest = lambda n_chars: manifest.row_digest(F.col("doc_id"), F.col("source"), F.col("lang"), n_chars, F.col("text"))
    changed = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7 == 0
    leaves = docs.select("doc_id", "lang", digest(F.col("n_chars")).alias("leaf"), F.when(changed, digest(F.col("n_chars") + 1)).alias("changed"))
    proved = manifest.build_manifest(leaves, "lang", "doc_id", "leaf")
    folded = manifest.fold(F.coalesce("changed", "leaf"), F.col("proof"))
    checked = proved.select("doc_id", "leaf", "subroot", "root", F.sha2(manifest.siblings(F.col("proof")), 256).alias("proof_sha256"), folded.alias("folded_root"))
    return checked.withColumn("verified", F.col("folded_root") == F.col("root"))


def ranked_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """The twenty documents that match each benchmark item best."""
    return ranked_search.rank_documents(_table(spark, base_dir, "documents"), _table(spark, base_dir, "benchmark"), k=20)
