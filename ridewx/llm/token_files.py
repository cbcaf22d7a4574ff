"""Token ids of whole texts in Parquet files made for training readers.

Rows lie in ascending order of their id, over all files. The lists of token ids are
dictionary encoded, the plain columns delta encoded, in row groups and pages
of a set size. Parquet's page indexes then let a reader skip to a few documents or
read lengths and offsets alone. A small table beside the files says where each one starts in the whole
sequence of tokens; it is written last, so a folder without it is incomplete.

A null or empty text has only the end id. Rows with a null id come first. Rows of
equal id are ordered by a hash of their text, so that reruns agree. Columns other than
the two named ones are ignored. An empty table gives files without rows.
"""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator
from functools import lru_cache
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ridewx.llm import byte_bpe

ROW_GROUP_BYTES = 32 << 20
PAGE_BYTES = 128 << 10
# Chunks of text given to the tokenizer at once.
CHUNKS_AT_ONCE = 10_000
_FILE_SCHEMA = "file int, {id} {kind}, place long, n_tokens long, token_ids array<int>"


class _Encoder(byte_bpe._Codec):
    """A tokenizer that encodes each distinct chunk of text once per worker."""

    def __init__(self, tokenizer: str):
        # Spark already runs a task on each core; more threads only get in each other's way.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(tokenizer)
        self.tokenizer.encode_special_tokens = True  # their names in a text are ordinary text
        self.encoded = byte_bpe._Memory(self._encode_chunks)

    def _encode_chunks(self, chunks: pa.Array) -> pa.Array:
        lists = []
        for at in range(0, max(len(chunks), 1), CHUNKS_AT_ONCE):
            texts = chunks[at:at + CHUNKS_AT_ONCE].cast(pa.string()).to_pylist()
            lists.append(pa.array([e.ids for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)], pa.list_(pa.int32())))
        return pa.concat_arrays(lists)


@lru_cache(maxsize=2)
def _encoder(tokenizer: str) -> _Encoder:
    return _Encoder(tokenizer)


def read_tokenizer(folder: str | None = None, name: str = "byte_bpe_50k.json") -> str:
    """A byte-level tokenizer's JSON file; the folder defaults to TOKENIZER_DIR."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as file:
        return file.read()


def _with_end(ids: pa.ListArray, end_id: int) -> pa.ListArray:
    """Each list with the end id after it."""
    ends = np.cumsum(ids.value_lengths().to_numpy())
    return byte_bpe._lists(pa.array(np.insert(ids.flatten().to_numpy(), ends, end_id)), np.diff(ends, prepend=0) + 1)


def _encoded(tokenizer: str, end_id: int) -> Callable:
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        file, place = TaskContext.get().partitionId(), 0
        for batch in batches:
            for block in byte_bpe._blocks(batch, "text", 1):
                ids = _with_end(_encoder(tokenizer).encode(block.column("text")), end_id)
                sizes = ids.value_lengths().to_numpy().astype(np.int64)
                places = place + np.cumsum(sizes) - sizes
                place += int(sizes.sum())
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(len(ids), file, np.int32)), block.column(0), pa.array(places), pa.array(sizes), ids],
                    ["file", block.schema.names[0], "place", "n_tokens", "token_ids"])
    return encode


def write_token_files(docs: DataFrame, folder: str, tokenizer: str, end_id: int, doc_id: str = "doc_id",
                      text: str = "text", row_group_bytes: int = ROW_GROUP_BYTES, page_bytes: int = PAGE_BYTES) -> None:
    """Encode each whole text, end it with ``end_id`` and write all to the new ``folder``."""
    spark, kind = docs.sparkSession, docs.schema[doc_id].dataType.simpleString()
    ordered = (docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"), F.xxhash64(text).alias("tie"))
               .repartitionByRange("doc_id", "tie").sortWithinPartitions("doc_id", "tie").drop("tie"))
    options = {"parquet.block.size": row_group_bytes, "parquet.page.size": page_bytes, "parquet.writer.version": "PARQUET_2_0",
               **{f"parquet.enable.dictionary#{c}": False for c in ("doc_id", "place", "n_tokens")}}
    (ordered.mapInArrow(_encoded(tokenizer, end_id), _FILE_SCHEMA.format(id="doc_id", kind=kind))
     .write.options(**options).parquet(f"{folder}/tokens"))
    # One row for each file.
    sizes = spark.read.parquet(f"{folder}/tokens").groupBy("file").agg(F.sum("n_tokens").alias("size"))
    before = F.sum("size").over(Window.orderBy("file").rowsBetween(Window.unboundedPreceding, -1))
    sizes.select("file", F.coalesce(before, F.lit(0)).alias("file_start")).coalesce(1).write.parquet(f"{folder}/files")


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """doc_id, start (tokens of all documents before it), n_tokens and token_ids of each document.

    Only the columns and documents that a query asks for are read.
    """
    starts = spark.read.parquet(f"{folder}/files")
    return (spark.read.parquet(f"{folder}/tokens").join(starts, "file")
            .select("doc_id", (F.col("file_start") + F.col("place")).alias("start"), "n_tokens", "token_ids"))


def with_checksum(rows: DataFrame, ids: str = "token_ids", checksum: str = "ids_crc32") -> DataFrame:
    """Replace the lists of ids by the CRC-32 of their little-endian 32-bit values, to compare stored files."""
    def summed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            column = batch.column(ids)
            data = memoryview(np.ascontiguousarray(column.flatten().to_numpy(), "<u4")).cast("B")
            ends = 4 * np.cumsum(column.value_lengths().to_numpy())
            sums = [crc32(data[a:b]) for a, b in zip([0, *ends[:-1].tolist()], ends.tolist())]
            others = {n: c for n, c in zip(batch.schema.names, batch.columns) if n != ids}
            yield pa.RecordBatch.from_pydict({**others, checksum: pa.array(sums, pa.int64())})
    return rows.mapInArrow(summed, T.StructType([f for f in rows.schema.fields if f.name != ids]
                                                + [T.StructField(checksum, T.LongType())]))
