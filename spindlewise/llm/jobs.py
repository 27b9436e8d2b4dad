"""Named corpus jobs: each takes the session and the folder of the tables.

The tables are ``documents`` (doc_id, text, lang, source), ``labels`` (doc_id,
quality), ``benchmark`` (item_id, text) and ``embeddings`` (vec_id, embedding,
label), one Parquet file or folder each.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spindlewise.llm.decontaminate import benchmark_leaks
from spindlewise.llm.digests import digest_lists
from spindlewise.llm.jaccard_join import jaccard_components
from spindlewise.llm.language_model import score_texts
from spindlewise.llm.mixing import mix_sources
from spindlewise.llm.near_vectors import near_vectors
from spindlewise.llm.phrases import collocations
from spindlewise.llm.prefix_trie import prefix_trie
from spindlewise.llm.quality import score_quality
from spindlewise.llm.repeated_passages import remove_repeated_passages
from spindlewise.llm.secrets import find_secrets
from spindlewise.llm.sharding import shard_documents
from spindlewise.llm.top_products import top_products

#: Texts from this many characters on are long-form.
LONG_FORM = 8000
#: Share of the training tokens that each form should have; languages and sources follow from their size.
FORM_WEIGHTS = {("long",): 0.4, ("short",): 0.6}


def _table(spark: SparkSession, base: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{base}/{name}.parquet")


def find_benchmark_leaks(spark: SparkSession, base: str) -> DataFrame:
    """Documents that contain a benchmark item, with the item."""
    return benchmark_leaks(_table(spark, base, "documents"), _table(spark, base, "benchmark"))


def group_similar_documents(spark: SparkSession, base: str) -> DataFrame:
    """The group of near-duplicate documents that each document belongs to."""
    return jaccard_components(_table(spark, base, "documents"))


def cut_repeated_passages(spark: SparkSession, base: str) -> DataFrame:
    """How much remains of each document without passages that an earlier one has, and a digest of it."""
    return digest_words(remove_repeated_passages(_table(spark, base, "documents")))


def digest_words(docs: DataFrame) -> DataFrame:
    """``docs`` with ``kept_sha256`` instead of ``text``: the SHA-256 of its words, joined by single spaces."""
    words = F.trim(F.regexp_replace("text", r"[\x20\x09-\x0D]+", " "))
    return docs.withColumn("kept_sha256", F.sha2(words, 256)).drop("text")


def mix_by_weight(docs: DataFrame) -> DataFrame:
    """How often to read each of ``docs`` so that forms, languages and sources are in balance."""
    form = F.when(F.length("text") >= LONG_FORM, "long").otherwise("short")
    return mix_sources(docs, {"form": form, "lang": F.col("lang"), "source": F.col("source")}, FORM_WEIGHTS)


def mix_documents(spark: SparkSession, base: str) -> DataFrame:
    """Documents of the training mix, and how often each is read."""
    return mix_by_weight(_table(spark, base, "documents"))


def group_similar_embeddings(spark: SparkSession, base: str) -> DataFrame:
    """Links and group of each embedding among those of its label."""
    return near_vectors(_table(spark, base, "embeddings"))


def assign_shards(spark: SparkSession, base: str) -> DataFrame:
    """Shard of each document and its place there."""
    return shard_documents(_table(spark, base, "documents"))


def scan_secrets(spark: SparkSession, base: str) -> DataFrame:
    """Where each document holds passwords, keys and tokens."""
    return find_secrets(_table(spark, base, "documents"))


def score_likelihood(spark: SparkSession, base: str) -> DataFrame:
    """Log probability of each document under a language model of the corpus."""
    return score_texts(_table(spark, base, "documents"))


def classify_quality(spark: SparkSession, base: str) -> DataFrame:
    """Quality score of each document, learned from the labelled ones."""
    return score_quality(_table(spark, base, "documents"), _table(spark, base, "labels"))


def share_openings(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """What conversations with shared openings save, for every node of their trie, with a digest of those that end there."""
    nodes, ends = prefix_trie(turns, conversations)
    return nodes.join(digest_lists(ends, ["high", "low"], "conv_id"), ["high", "low"], "left").select(
        "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", F.col("saved_bytes").alias("saved_tokens"),
        F.coalesce("sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256"))


def mine_collocations(spark: SparkSession, base: str) -> DataFrame:
    """Phrases of each language whose words belong together most."""
    return collocations(_table(spark, base, "documents"))


def search_embeddings(spark: SparkSession, base: str) -> DataFrame:
    """The 20 embeddings with the largest products with each twentieth one, in steps of 1/64."""
    vectors = _table(spark, base, "embeddings")
    sound = "embedding is not null and forall(embedding, x -> x is not null and not isnan(x) and abs(x) < double('infinity'))"
    steps = F.transform("embedding", lambda x: F.floor(64 * x.cast("double")))
    vectors = vectors.filter(sound).select("vec_id", steps.alias("vector"))
    return top_products(vectors, vectors.filter("vec_id % 20 = 0"))
