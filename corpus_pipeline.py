"""From raw documents to shards of a training mix, in five stages.

Each stage takes ``(spark, docs, sf_dir)``, works on all rows that the stage
before it kept, and returns a DataFrame.  ``run`` stores every stage's rows as
Parquet in the session's shared folder and hands them to the next one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fuelstar.llm import decontamination, jobs, mixing, ngram_join, sharding, toxicity
from fuelstar.llm.storage import stored


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Leave out documents that a model learned from the folder's labels takes for toxic."""
    return toxicity.score_texts(docs, jobs.toxicity_model(spark, sf_dir)).where("predicted = 0").select(docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document, that with the smallest id, of each group whose word 5-grams are 80 percent similar.

    Repeated rows go too.  Rows without an id stay unless a document with an id has their text.
    """
    groups = ngram_join.ngram_components(docs, size=5, percent=80)
    kept = groups.where(F.col("doc_id").eqNullSafe(F.col("component_id"))).select(F.col("doc_id").alias("kept_id")).distinct()
    return docs.join(kept, F.col("doc_id").eqNullSafe(F.col("kept_id")), "left_semi").dropDuplicates(["doc_id", "text"])


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Leave out documents that hold an item of the benchmark."""
    leaks = decontamination.find_items(docs, spark.read.parquet(f"{sf_dir.rstrip('/')}/benchmark.parquet"))
    return docs.join(leaks.select("doc_id").distinct(), "doc_id", "left_anti").select(docs.columns)


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat or leave out documents so that the sources, weighing 5, 2 and 1 in turn, fill 1.5 times the corpus."""
    mixed = mixing.mix_sources(docs, weights=(5, 2, 1), share=1.5, most=2).where("taken > 0")
    times = F.sequence(F.lit(1), (F.col("taken") / F.col("size")).cast("int"))
    return mixed.withColumn("__copy", F.explode(times)).select(docs.columns)


def cut_into_shards(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Give every row a shard of near-equal bytes and a slot in it."""
    return sharding.shard_by_size(docs, shards=8)


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("source mix", mix_to_weights),
    ("shards", cut_into_shards),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the folder's documents."""
    docs = spark.read.parquet(f"{sf_dir.rstrip('/')}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
