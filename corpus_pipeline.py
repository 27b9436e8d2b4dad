"""From raw documents to shards for training, in five stages.

Each stage takes the documents its predecessor left and is saved before the
next one starts. All but the last return documents with unchanged columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spindlewise.llm.decontaminate import benchmark_leaks
from spindlewise.llm.jaccard_join import jaccard_components
from spindlewise.llm.jobs import mix_by_weight
from spindlewise.llm.quality import score_quality
from spindlewise.llm.rows import one_row_per_id
from spindlewise.llm.sharding import shard_documents
from spindlewise.llm.storage import at_hand, saved


def _without(docs: DataFrame, ids: DataFrame) -> DataFrame:
    ids = saved(ids.select("doc_id").distinct(), "corpus_dropped")
    return docs.join(at_hand(ids), "doc_id", "left_anti").select(docs.columns)


def keep_good(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Drop documents that the quality classifier rejects."""
    scores = score_quality(docs, spark.read.parquet(f"{base}/labels.parquet"))
    return _without(docs, scores.filter("predicted = 0"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Keep the document with the smallest id of each group of similar ones."""
    return _without(one_row_per_id(docs, "doc_id"), jaccard_components(docs).filter("doc_id != component_id"))


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Drop documents that contain a benchmark item."""
    return _without(docs, benchmark_leaks(docs, spark.read.parquet(f"{base}/benchmark.parquet")))


def mix(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Repeat or drop documents so that forms, languages and sources meet their weights."""
    picked = saved(mix_by_weight(docs).select("doc_id", "copies"), "corpus_mix")
    read = docs.join(at_hand(picked), "doc_id").withColumn("_epoch", F.explode(F.sequence(F.lit(1), F.col("copies"))))
    return read.select(docs.columns)


def shard(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Deal the documents into shards of near equal size."""
    return shard_documents(docs)


STAGES = [
    ("quality", keep_good),
    ("near duplicates", drop_near_duplicates),
    ("decontamination", drop_benchmark_leaks),
    ("mixing", mix),
    ("sharding", shard),
]


def run(spark: SparkSession, base: str) -> DataFrame:
    """Run all stages on the documents in ``base``; returns the shard of each document."""
    docs = spark.read.parquet(f"{base}/documents.parquet")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, base), f"corpus_{name.replace(' ', '_')}")
    return docs
