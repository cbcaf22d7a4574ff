"""Stored token files: exact round trip, order, layout and odd rows. All texts are made up."""

import glob
import random
from zlib import crc32

import numpy as np
import pyarrow.parquet as pq
import pytest

from ridewx.llm import token_files

TEXTS = [None, "", " ", "plain words", "<|endoftext|> is text", "日本語 😀 été x", "a" * 5000, "two\n\nlines  here "]


@pytest.fixture(scope="module")
def tokenizer():
    return token_files.read_tokenizer()


def expected(tokenizer, texts):
    from tokenizers import Tokenizer
    plain = Tokenizer.from_str(tokenizer)
    plain.encode_special_tokens = True
    return [e.ids + [2] for e in plain.encode_batch([t or "" for t in texts], add_special_tokens=False)]


def test_ids_come_back_in_order_of_the_document_ids(spark, out_dir, tokenizer):
    rng = random.Random(7)
    texts = TEXTS + ["".join(rng.choices("ab 1\n.'é", k=rng.randint(0, 80))) for _ in range(300)]
    rows = [(i * 3, t, "clash", 1) for i, t in enumerate(texts)]
    rng.shuffle(rows)
    docs = spark.createDataFrame(rows, "doc_id long, text string, file string, start int").repartition(5)
    token_files.write_token_files(docs, f"{out_dir}/t", tokenizer, end_id=2)
    stored = token_files.read_token_files(spark, f"{out_dir}/t")
    found = stored.orderBy("doc_id").collect()
    lists = expected(tokenizer, texts)
    starts = np.cumsum([0] + [len(ids) for ids in lists])
    assert [(r.doc_id, r.start, r.n_tokens, r.token_ids) for r in found] == [
        (i * 3, starts[i], len(ids), ids) for i, ids in enumerate(lists)]
    in_files = [i for f in sorted(glob.glob(f"{out_dir}/t/tokens/*.parquet")) for i in pq.read_table(f)["doc_id"].to_pylist()]
    assert in_files == sorted(in_files) and len(in_files) == len(texts)
    sums = {r.doc_id: r.ids_crc32 for r in token_files.with_checksum(stored).collect()}
    assert sums == {i * 3: crc32(np.array(ids, "<u4").tobytes()) for i, ids in enumerate(lists)}


def test_files_have_the_layout_that_selective_readers_need(spark, out_dir, tokenizer):
    rng = random.Random(8)
    docs = spark.createDataFrame([(i, "".join(rng.choices("abcdefgh ", k=400))) for i in range(3000)], "doc_id long, text string")
    token_files.write_token_files(docs.coalesce(1), f"{out_dir}/t", tokenizer, end_id=2, row_group_bytes=200_000, page_bytes=20_000)
    files = [pq.ParquetFile(f).metadata for f in glob.glob(f"{out_dir}/t/tokens/*.parquet")]
    assert sum(f.num_row_groups for f in files) > len(files)
    for column in (files[0].row_group(0).column(i) for i in range(files[0].num_columns)):
        assert column.has_offset_index and column.has_column_index
        if column.path_in_schema.startswith("token_ids"):
            assert "RLE_DICTIONARY" in column.encodings
        elif column.path_in_schema != "file":
            assert column.encodings == ("DELTA_BINARY_PACKED",)
    plan = token_files.read_token_files(spark, f"{out_dir}/t").filter("doc_id = 7").select("start", "n_tokens")
    text = plan._jdf.queryExecution().executedPlan().toString()
    assert "EqualTo(doc_id,7)" in text and "token_ids" not in text
    assert plan.count() == 1


def test_null_and_repeated_ids_and_an_empty_table(spark, out_dir, tokenizer):
    docs = spark.createDataFrame([(5, "b"), (None, "x"), (5, "a"), (5, "a"), (1, None)], "doc_id long, text string")
    for run in ("t", "again"):
        token_files.write_token_files(docs.repartition(3), f"{out_dir}/{run}", tokenizer, end_id=2)
    found, again = (token_files.read_token_files(spark, f"{out_dir}/{run}").orderBy("start").collect() for run in ("t", "again"))
    assert [r.doc_id for r in found] == [None, 1, 5, 5, 5] and found == again
    token_files.write_token_files(docs.limit(0), f"{out_dir}/none", tokenizer, end_id=2)
    assert token_files.read_token_files(spark, f"{out_dir}/none").count() == 0
