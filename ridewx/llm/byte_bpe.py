"""Byte-level byte-pair encoding and decoding with recursive queries.

Each task encodes its own rows. A text is cut before white space that follows
a visible character, where the split pattern always starts a new match, so equal
pieces are encoded once per block of rows. Pieces outside the vocabulary become
token-position rows, and a recursive DuckDB query contracts the leftmost
lowest-rank pair of each piece until none is left. An ordered aggregation
decodes. Workers remember what they have encoded and decoded. The query keeps all of
its steps, so long pieces, as in texts without spaces, are contracted in arrays instead,
in memory proportional to their length.

Null and empty texts have no tokens and decode to zero bytes. Output columns
replace input columns of the same name; all other columns pass through. Rows
are independent, so repeated rows give repeated results.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import types as T

SPLIT_PATTERN = (r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+"""
                 r"""|\s+(?!\S)|\s+""")

# Rows are handled in blocks of about this many text bytes or tokens.
BLOCK_BYTES = 6 << 20
# Pieces with more bytes than this are contracted in arrays.
LONG_PIECE = 96
# The steps that a recursive query keeps grow with the sum of the squared lengths of its pieces.
SQUARES_PER_QUERY = 6_000_000
NO_PAIR = np.iinfo(np.int32).max
# A worker's memory of results starts afresh beyond this many entries.
REMEMBERED = 300_000

# Token-position rows know their right neighbour and the token that both would
# merge into. A step replaces, in every piece, the leftmost pair of lowest rank.
CONTRACT_PAIRS = """
WITH RECURSIVE contracted AS (
    SELECT piece, pos, token, next_pos, next_token, merges.merged, 0 AS step
    FROM (SELECT *, lead(pos) OVER neighbours AS next_pos, lead(token) OVER neighbours AS next_token
          FROM piece_bytes WINDOW neighbours AS (PARTITION BY piece ORDER BY pos)) AS pairs
    LEFT JOIN merges ON merges.pair = (token::BIGINT << 20) | next_token
    UNION ALL
    SELECT piece, pos, token, next_pos, next_token, merges.merged, step + 1
    FROM (
        SELECT c.piece, c.pos, c.step,
               CASE WHEN c.pos = best.pos THEN best.merged ELSE c.token END AS token,
               CASE WHEN c.pos = best.pos THEN best.after_pos ELSE c.next_pos END AS next_pos,
               CASE WHEN c.pos = best.pos THEN best.after_token
                    WHEN c.next_pos = best.pos THEN best.merged ELSE c.next_token END AS next_token
        FROM contracted AS c
        JOIN (SELECT lowest.piece, (rank_pos & 4294967295)::INT AS pos, (rank_pos >> 32)::INT AS merged,
                     gone, absorbed.next_pos AS after_pos, absorbed.next_token AS after_token
              FROM (SELECT piece, min((merged::BIGINT << 32) | pos) AS rank_pos,
                           arg_min(next_pos, (merged::BIGINT << 32) | pos) AS gone
                    FROM contracted WHERE merged IS NOT NULL GROUP BY piece) AS lowest
              JOIN contracted AS absorbed ON absorbed.piece = lowest.piece AND absorbed.pos = gone
             ) AS best ON best.piece = c.piece
        WHERE c.pos <> best.gone) AS replaced
    LEFT JOIN merges ON merges.pair = (token::BIGINT << 20) | next_token
)
SELECT piece, list(token ORDER BY pos) AS tokens
FROM contracted JOIN (SELECT piece, max(step) AS step FROM contracted GROUP BY piece) USING (piece, step)
GROUP BY piece ORDER BY piece
"""

JOIN_BYTES = """
SELECT run, unhex(string_agg(hex, '' ORDER BY pos)) AS bytes
FROM run_tokens JOIN vocabulary USING (token) GROUP BY run ORDER BY run
"""


def _lists(values: pa.Array, lengths: np.ndarray) -> pa.Array:
    offsets = np.zeros(len(lengths) + 1, np.int32)
    np.cumsum(lengths, out=offsets[1:])
    return pa.ListArray.from_arrays(pa.array(offsets), values)


def _distinct_runs(data: np.ndarray, starts: np.ndarray, width: int) -> tuple[np.ndarray, pa.Array]:
    """Index of each run among the distinct runs of ``data`` that begin at ``starts``."""
    offsets = np.append(starts, len(data)).astype(np.int32) * np.int32(width)
    runs = pa.Array.from_buffers(pa.binary(), len(starts),
                                 [None, pa.py_buffer(offsets), pa.py_buffer(np.ascontiguousarray(data))])
    coded = runs.dictionary_encode()
    return coded.indices, coded.dictionary


class _Memory:
    """Results by key, so that a worker computes each distinct key once."""

    def __init__(self, compute: Callable[[pa.Array], pa.Array]):
        self.compute, self.keys, self.values = compute, None, None

    def __call__(self, keys: pa.Array) -> pa.Array:
        """Results of distinct keys, in their order."""
        if self.keys is None:
            self.keys, self.values = keys, self.compute(keys)
            return self.values
        at = pc.index_in(keys, value_set=self.keys)
        if at.null_count:
            new = keys.filter(at.is_null())
            at = at.to_numpy(zero_copy_only=False)
            at[np.isnan(at)] = len(self.keys) + np.arange(len(new))
            at = pa.array(at.astype(np.int32))
            self.keys = pa.concat_arrays([self.keys, new])
            self.values = pa.concat_arrays([self.values, self.compute(new)])
        values = self.values.take(at)
        if len(self.keys) > REMEMBERED:
            self.keys, self.values = keys, values
        return values


class _Codec:
    """The vocabulary as DuckDB tables, kept by each Python worker."""

    def __init__(self, ranks_file: bytes):
        import duckdb
        import regex

        self.ranks = {base64.b64decode(token): int(rank)
                      for token, rank in map(bytes.split, ranks_file.splitlines())}
        self.single = np.array([self.ranks[bytes([b])] for b in range(256)], np.int32)
        self.split = regex.compile(SPLIT_PATTERN).findall
        pairs = [(self.ranks[token[:i]] << 20 | self.ranks[token[i:]], rank)
                 for token, rank in self.ranks.items() for i in range(1, len(token))
                 if token[:i] in self.ranks and token[i:] in self.ranks]
        self.starts_word = np.zeros(max(self.ranks.values()) + 1, bool)
        self.starts_word[[r for t, r in self.ranks.items() if t[:1] in (b" ", b"\n")]] = True
        self.contracted = _Memory(self._contract)
        self.encoded = _Memory(self._encode_chunks)
        self.decoded = _Memory(self._decode_runs)
        self.db = duckdb.connect()
        self.db.execute("SET threads = 1").fetchall()
        pairs.sort()
        self.pairs, self.merged = np.array([p for p, _ in pairs], np.int64), np.array([m for _, m in pairs], np.int32)
        self._table("merge_rows", pair=self.pairs, merged=self.merged)
        self.db.execute("CREATE TABLE merges AS SELECT * FROM merge_rows").fetchall()
        self._table("vocabulary_rows", token=np.array(list(self.ranks.values()), np.int32),
                    hex=[t.hex() for t in self.ranks])
        self.db.execute("CREATE TABLE vocabulary AS SELECT * FROM vocabulary_rows").fetchall()

    def _table(self, name: str, **columns) -> None:
        self.db.register(name, pa.table(columns))

    def _contract(self, pieces: pa.Array) -> pa.Array:
        lengths = pc.binary_length(pieces).to_numpy().astype(np.int64)
        # One query or array round takes neighbouring places of this order: short pieces first.
        order = np.argsort(lengths, kind="stable")
        short = int((lengths <= LONG_PIECE).sum())
        query = np.cumsum(lengths[order[:short]] ** 2) // SQUARES_PER_QUERY
        cuts = [0, *(np.flatnonzero(np.diff(query)) + 1), short]
        lists = [_lists(pa.array([], pa.int32()), np.zeros(0, np.int32))]
        for start, end in zip(cuts, cuts[1:]):
            if start == end:
                continue
            part = pieces.take(pa.array(order[start:end])).to_pylist()
            rows = self._positions(np.array([len(p) for p in part]))
            self._table("piece_bytes", piece=rows[0], pos=rows[1],
                        token=self.single[np.frombuffer(b"".join(part), np.uint8)])
            lists += self.db.sql(CONTRACT_PAIRS).to_arrow_table()["tokens"].cast(lists[0].type).chunks
            self.db.unregister("piece_bytes")
        if short < len(pieces):
            lists.append(self._contract_long(pieces.take(pa.array(order[short:])).to_pylist()))
        return pa.concat_arrays(lists).take(pa.array(np.argsort(order)))

    def _merged(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The token that each pair merges into, which is also its rank, or NO_PAIR."""
        pair = left.astype(np.int64) << 20 | right
        at = np.minimum(np.searchsorted(self.pairs, pair), len(self.pairs) - 1)
        return np.where(self.pairs[at] == pair, self.merged[at], NO_PAIR)

    def _contract_long(self, pieces: list[bytes]) -> pa.Array:
        """Contract all places of the lowest rank at once, from left to right, in all pieces together.

        Tokens are a linked list over the places of their first bytes. If a merge would open a pair of
        still lower rank, which comes next, only the first place is contracted.
        """
        lengths = np.array([len(p) for p in pieces])
        n = int(lengths.sum())
        token = np.append(self.single[np.frombuffer(b"".join(pieces), np.uint8)], np.int32(0))
        after, before = np.arange(1, n + 2), np.arange(-1, n)
        alive, last = np.ones(n, bool), np.zeros(n + 1, bool)
        last[np.cumsum(lengths) - 1] = last[n] = True
        rank = np.where(last[:n], NO_PAIR, self._merged(token[:-1], token[1:])).astype(np.int32)
        while (lowest := rank.min()) != NO_PAIR:
            at = np.flatnonzero(rank == lowest)
            # Of places that overlap in a row, every other one is taken, from the first.
            index = np.arange(len(at))
            first = np.maximum.accumulate(np.where(np.append(True, after[at[:-1]] != at[1:]), index, 0))
            at = at[(index - first) % 2 == 0]
            if len(at) > 1:
                merged = np.full(len(at), lowest)
                beyond = token[np.minimum(after[after[at]], n)]
                opened = (self._merged(merged, beyond), self._merged(token[before[at]], merged), self._merged(merged[:1], merged[:1]))
                if min(o.min() for o in opened) < lowest:
                    at = at[:1]
            gone = after[at]
            token[at], last[at], after[at] = lowest, last[gone], after[gone]
            before[after[at]] = at
            alive[gone], rank[gone] = False, NO_PAIR
            rank[at] = np.where(last[at], NO_PAIR, self._merged(token[at], token[after[at]]))
            left = before[at]
            inside = (left >= 0) & ~last[left]
            rank[left[inside]] = self._merged(token[left[inside]], token[at[inside]])
        return _lists(pa.array(token[:n][alive]), np.add.reduceat(alive, np.cumsum(lengths) - lengths, dtype=np.int64))

    @staticmethod
    def _positions(lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The list and the place in it of each item of lists with these lengths."""
        first = np.cumsum(lengths) - lengths
        return (np.repeat(np.arange(len(lengths), dtype=np.int32), lengths),
                (np.arange(lengths.sum()) - np.repeat(first, lengths)).astype(np.int32))

    def _encode_pieces(self, pieces: list[bytes]) -> pa.Array:
        whole = np.array([self.ranks.get(p, -1) for p in pieces], np.int32)
        unknown = whole < 0
        known = _lists(pa.array(whole[~unknown]), np.ones((~unknown).sum(), np.int32))
        rest = self.contracted(pa.array([p for p, u in zip(pieces, unknown) if u], pa.binary()))
        at = np.where(unknown, len(known) + np.cumsum(unknown) - 1, np.cumsum(~unknown) - 1)
        return pa.concat_arrays([known, rest]).take(pa.array(at))

    def _encode_chunks(self, chunks: pa.Array) -> pa.Array:
        pieces: dict[str, int] = {}
        found, counts = [], []
        for chunk in chunks.cast(pa.string()).to_pylist():
            split = self.split(chunk)
            counts.append(len(split))
            found += [pieces.setdefault(piece, len(pieces)) for piece in split]
        tokens = self._encode_pieces([p.encode() for p in pieces]).take(pa.array(found))
        sizes = np.add.reduceat(tokens.value_lengths().to_numpy(), np.cumsum([0, *counts[:-1]]))
        return _lists(tokens.flatten(), sizes)

    def encode(self, texts: pa.Array) -> pa.Array:
        """Token ids of each text."""
        texts = texts.cast(pa.large_binary()).fill_null(b"")
        ends = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
        if ends[0] == ends[-1]:
            return _lists(pa.array([], pa.int32()), np.zeros(len(texts), np.int32))
        data = np.frombuffer(texts.buffers()[2], np.uint8)[ends[0]:ends[-1]]
        ends = ends - ends[0]
        starts = np.zeros(len(data) + 1, bool)
        # White space after a character that is surely visible. A multi-byte
        # character can be white space itself if its last byte but one is 80, 81, 9A or C2.
        starts[1:-1] = ((data[1:] == 32) | (data[1:] == 10)) & (data[:-1] > 32)
        wide = np.flatnonzero(starts[1:-1] & (data[:-1] > 127))
        starts[1 + wide[np.isin(data[wide - 1], (0x80, 0x81, 0x9A, 0xC2))]] = False
        starts[ends] = True
        starts = np.flatnonzero(starts[:-1])
        index, chunks = _distinct_runs(data, starts, 1)
        tokens = self.encoded(chunks).take(index)
        total = np.concatenate([[0], np.cumsum(tokens.value_lengths().to_numpy())])
        return _lists(tokens.flatten(), np.diff(total[np.searchsorted(starts, ends)]))

    def _decode_runs(self, runs: pa.Array) -> pa.Array:
        rows = self._positions(pc.binary_length(runs).to_numpy() // 4)
        self._table("run_tokens", run=rows[0], pos=rows[1], token=np.frombuffer(b"".join(runs.to_pylist()), np.int32))
        decoded = self.db.sql(JOIN_BYTES).to_arrow_table()["bytes"].combine_chunks()
        self.db.unregister("run_tokens")
        return decoded.cast(pa.binary())

    def decode(self, ids: pa.Array) -> pa.Array:
        """The bytes that each list of token ids stands for."""
        ends = np.concatenate([[0], np.cumsum(ids.value_lengths().fill_null(0).to_numpy(zero_copy_only=False))])
        data = ids.flatten().to_numpy().astype(np.int32, copy=False)
        if not len(data):
            return pa.array([b""] * len(ids), pa.binary())
        starts = np.append(self.starts_word[data], True)
        starts[ends] = True
        starts = np.flatnonzero(starts[:-1])
        index, runs = _distinct_runs(data, starts, 4)
        decoded = self.decoded(runs).take(index)
        offsets = np.frombuffer(decoded.buffers()[1], np.int32)[np.searchsorted(starts, ends)]
        return pa.Array.from_buffers(pa.binary(), len(ids), [None, pa.py_buffer(offsets), decoded.buffers()[2]])


@lru_cache(maxsize=2)
def _codec(ranks_file: bytes) -> _Codec:
    return _Codec(ranks_file)


def _blocks(batch: pa.RecordBatch, column: str, item_bytes: int) -> Iterator[pa.RecordBatch]:
    """Slices of a batch with about BLOCK_BYTES in ``column``, one row at least."""
    values = batch.column(column)
    lengths = pa.compute.binary_length(values) if item_bytes == 1 else pa.compute.list_value_length(values)
    block = np.cumsum(lengths.fill_null(0).to_numpy(zero_copy_only=False).astype(np.int64)) * item_bytes // BLOCK_BYTES
    cuts = [0, *(np.flatnonzero(np.diff(block)) + 1), batch.num_rows]
    for start, end in zip(cuts, cuts[1:]):
        if end > start:
            yield batch.slice(start, end - start)
            pa.default_memory_pool().release_unused()


def _with_column(batch: pa.RecordBatch, name: str, values: pa.Array) -> pa.RecordBatch:
    columns = {n: c for n, c in zip(batch.schema.names, batch.columns) if n != name}
    return pa.RecordBatch.from_pydict({**columns, name: values})


def _encoder(ranks_file: bytes, text: str, ids: str) -> Callable:
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in _blocks(batch, text, 1):
                yield _with_column(block, ids, _codec(ranks_file).encode(block.column(text)))
    return encode


def _decoder(ranks_file: bytes, ids: str, decoded: str) -> Callable:
    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in _blocks(batch, ids, 4):
                yield _with_column(block, decoded, _codec(ranks_file).decode(block.column(ids)))
    return decode


def _schema(df: DataFrame, **added: T.DataType) -> T.StructType:
    return T.StructType([f for f in df.schema.fields if f.name not in added]
                        + [T.StructField(n, t) for n, t in added.items()])


def read_ranks(folder: str | None = None, name: str = "byte_bpe_multi_50k.tiktoken") -> bytes:
    """A rank file of base64 tokens and ranks; the folder defaults to TOKENIZER_DIR."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as file:
        return file.read()


def encode_texts(df: DataFrame, ranks_file: bytes, text: str = "text", ids: str = "token_ids") -> DataFrame:
    """Add the token ids of each text."""
    return df.mapInArrow(_encoder(ranks_file, text, ids), _schema(df, **{ids: T.ArrayType(T.IntegerType())}))


def decode_ids(df: DataFrame, ranks_file: bytes, ids: str = "token_ids", decoded: str = "decoded") -> DataFrame:
    """Add the bytes of each list of token ids; ids outside the vocabulary have none."""
    return df.mapInArrow(_decoder(ranks_file, ids, decoded), _schema(df, **{decoded: T.BinaryType()}))


def encode_and_decode(df: DataFrame, ranks_file: bytes, text: str = "text",
                      ids: str = "token_ids", decoded: str = "decoded") -> DataFrame:
    """Encode each text and decode its ids again, in one pass over the rows."""
    encode, decode = _encoder(ranks_file, text, ids), _decoder(ranks_file, ids, decoded)
    return df.mapInArrow(lambda batches: decode(encode(batches)),
                         _schema(df, **{ids: T.ArrayType(T.IntegerType()), decoded: T.BinaryType()}))
