"""Jobs over the stored tables: each takes (spark, tables_dir) and returns its whole result."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ridewx.llm import byte_bpe, hamming_search, personal_data, quality, token_files, toxicity
from ridewx.llm.extendible_shards import assign_shards
from ridewx.llm.shingle_join import similar_texts
from ridewx.llm.source_mix import mix_sources
from ridewx.llm.storage import stored
from ridewx.llm.vector_near_dups import near_duplicates
from ridewx.session import new_run_folder, table_path

# One row in so many is a query of the search job.
QUERY_EVERY = 50
# The id that ends each document in stored token files.
END_ID = 2


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, name))


def nearest_sign_codes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten nearest sign codes of every fiftieth embedding, by exact Hamming distance."""
    codes = stored(hamming_search.sign_codes(_table(spark, tables_dir, "embeddings")), "codes")
    return hamming_search.nearest_codes(codes, codes.filter(F.col("id") % QUERY_EVERY == 0), k=10)


def token_digests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token count of each document, with digests of its token ids and of the bytes decoded from them."""
    docs = _table(spark, tables_dir, "documents").select("doc_id", "text")
    coded = byte_bpe.encode_and_decode(docs, byte_bpe.read_ranks())
    return coded.select("doc_id", F.size("token_ids").cast("long").alias("n_tokens"),
                        F.sha2(F.array_join(F.col("token_ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
                        F.sha2("decoded", 256).alias("decoded_sha256"))


def stored_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Place, length and checksum of each document's token ids, read back from the files that store them."""
    folder = new_run_folder(spark, "token_files")
    token_files.write_token_files(_table(spark, tables_dir, "documents"), folder, token_files.read_tokenizer(), END_ID)
    return token_files.with_checksum(token_files.read_token_files(spark, folder))


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words that a mix of all sources by weight takes of each document."""
    return mix_sources(_table(spark, tables_dir, "documents")).select("doc_id", "size", "source_size", "target", "taken")


def document_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The shard of each document, with no shard above 32 MiB of text."""
    return assign_shards(_table(spark, tables_dir, "documents"))


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality of each document by co-trained content and metadata classifiers."""
    docs = _table(spark, tables_dir, "documents").select("doc_id", "text", "lang", "source")
    return (quality.quality_scores(docs, _table(spark, tables_dir, "labels"))
            .select("doc_id", "quality", "content_quality", "metadata_quality", (F.col("quality") >= 0.5).alias("keep")))


def near_duplicate_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of embeddings of equal label with cosine 0.93 or more."""
    return near_duplicates(_table(spark, tables_dir, "embeddings"))


def _listed(spans: str) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")


def personal_data_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Personal data in each document: counts by kind and the places of all spans."""
    found = personal_data.find_personal_data(_table(spark, tables_dir, "documents").select("doc_id", "text"))
    kinds = F.col("spans.kind")
    counts = [(F.size(kinds) - F.size(F.array_remove(kinds, kind))).cast("long").alias(f"n_{kind}") for kind in personal_data.KINDS]
    return found.select("doc_id", *counts, F.sha2(_listed("base_spans"), 256).alias("base_sha256"), _listed("spans").alias("spans"))


def similar_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents that share four fifths of their five-word shingles, with each one's links."""
    return similar_texts(_table(spark, tables_dir, "documents"))


def toxic_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of each document; a third of the ids is held out from learning."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    docs = _table(spark, tables_dir, "documents").select("doc_id", "text")
    labels = _table(spark, tables_dir, "labels").select("doc_id", "toxic").filter(~held_out)
    return toxicity.toxicity_scores(docs, labels).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted"))
