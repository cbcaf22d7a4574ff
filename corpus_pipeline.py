"""Prepare a training corpus: filter by quality, drop near duplicates, redact personal
data, mix the sources and encode tokens. Each stage reads what the one before stored.

A mix that repeats a document gives one row for each time it is taken.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridewx.llm import byte_bpe, personal_data, quality
from ridewx.llm.shingle_join import similar_texts
from ridewx.llm.source_mix import mix_sources
from ridewx.llm.storage import stored
from ridewx.session import table_path


def good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the co-trained quality classifiers accept."""
    labels = spark.read.parquet(table_path(sf_dir, "labels"))
    return quality.quality_scores(docs, labels).filter("quality >= 0.5").select(*docs.columns)


def without_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The document with the smallest id of each group of near duplicates."""
    kept = similar_texts(docs).filter("doc_id = class_id").select("doc_id")
    return docs.join(kept, "doc_id", "left_semi").select(*docs.columns)


def without_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents with personal data replaced by its kind."""
    found = personal_data.find_personal_data(docs)
    text = personal_data.redacted(F.col("text"), F.col("spans"))
    return found.withColumn("text", text).withColumn("n_chars", F.length("text").cast("long")).select(*docs.columns)


def mixed_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents as often as the mix takes them; one that is taken in part stays whole."""
    taken = mix_sources(docs).filter("taken > 0").select("doc_id", F.ceil(F.col("taken") / F.col("size")).cast("int").alias("times"))
    return (docs.join(taken, "doc_id").withColumn("times", F.explode(F.sequence(F.lit(1), F.col("times"))))
            .select(*docs.columns))


def encoded(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of each document, with the text's byte count after decoding them."""
    coded = byte_bpe.encode_and_decode(docs, byte_bpe.read_ranks())
    return coded.select("doc_id", "lang", "source", "token_ids", F.size("token_ids").cast("long").alias("n_tokens"),
                        F.octet_length("decoded").cast("long").alias("n_bytes"))


STAGES = [
    ("good_quality", good_quality),
    ("without_near_duplicates", without_near_duplicates),
    ("without_personal_data", without_personal_data),
    ("mixed_sources", mixed_sources),
    ("encoded", encoded),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents, storing each result."""
    docs = spark.read.parquet(table_path(sf_dir, "documents"))
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name)
    return docs
