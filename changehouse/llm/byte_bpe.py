"""Byte-level BPE encoding and decoding with recursive DuckDB queries inside Spark tasks.

A text is cut by the vocabulary's split pattern and each piece is merged on its own.
Every task keeps one in-process DuckDB: pieces it has not met yet become lists of tokens,
a recursive query joins adjacent tokens with the merge table and contracts the leftmost
pair of lowest rank of each piece until no pair merges.  Pieces repeat a lot, so their ids
are remembered, up to a fixed number of entries.  Decoding looks up the bytes of tokens and
puts them together with an ordered aggregation.

Token ids travel as one binary value per text, little-endian unsigned 32-bit, the layout
of token files.  A null text encodes like an empty one, to no ids; null ids decode to
no bytes.  An id outside the vocabulary raises an error.
"""

from __future__ import annotations

import base64
from collections.abc import Iterable, Iterator

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# How the public byte-level vocabularies cut a text before merging.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

_REMEMBERED = 250_000
_LONG = 256
# What one query works on: the lists of all rounds, and the tokens to decode.
_LISTED = 20_000_000
_DECODED = 1_000_000

# Every round, each piece loses its leftmost pair of lowest rank.  A piece is one row with a
# list of tokens.  The key orders pairs by rank, then by position; both fit their share of a
# 64-bit number.
_MERGE_PIECES = """
    with recursive states as (
        select w, toks, 0 as step from pieces
        union all
        (
            with pairs as (
                select w, unnest(toks[:-2]) * 4294967296 + unnest(toks[2:]) as pair, unnest(range(1, len(toks))) as i
                from states
            ), best as (
                select w, min(merged * 4294967296 + i) as pick from pairs join merges using (pair) group by w
            )
            select w, toks[:pick % 4294967296 - 1] || [pick // 4294967296] || toks[pick % 4294967296 + 2:] as toks, step + 1
            from states join best using (w)
        )
    )
    select w, arg_max(toks, step) as ids from states group by w
"""

# The same contraction for long pieces, taking every non-overlapping occurrence of the
# lowest-ranked pair from left to right at once: they would be next anyway.
_CONTRACT_ALL = """
    with pairs as (
        select t.i, t.tok, m.merged, row_number() over (order by t.i) as place
        from (select *, lead(tok) over (order by i) as following from long_piece) t
        left join merges m on m.pair = t.tok * 4294967296 + t.following
    ), hits as (
        select place, place - row_number() over (order by place) as run
        from pairs where merged = (select min(merged) from pairs)
    ), taken as (
        select place from (select place, row_number() over (partition by run order by place) as k from hits) where k % 2 = 1
    )
    select p.i, case when t.place is not null then p.merged else p.tok end as tok
    from pairs p left join taken t on t.place = p.place left join taken swallowed on swallowed.place = p.place - 1
    where swallowed.place is null
"""


def read_ranks(spark: SparkSession, path: str) -> dict[bytes, int]:
    """The token bytes and ranks of a ``.tiktoken`` file, which has one token a line."""
    if "://" not in path:
        path = f"file://{path}"
    lines = spark.read.text(path).where("value != ''").collect()
    return {base64.b64decode(token): int(rank) for token, rank in (r.value.split() for r in lines)}


class _Codec:
    """Encodes and decodes in one Python worker."""

    def __init__(self, ranks: dict[bytes, int], pattern: str):
        self.ranks = ranks
        self.pattern = regex.compile(pattern)
        self.chunks: dict[str, bytes | None] = {}
        self.pieces: dict[str, bytes] = {}
        self.single = np.array([ranks[bytes([b])] for b in range(256)], np.int64)
        self.known = np.zeros(max(ranks.values()) + 1, bool)
        self.known[list(ranks.values())] = True
        self.db = duckdb.connect(config={"threads": 1, "memory_limit": "400MB"})
        merges = [
            (head << 32 | tail, rank)
            for token, rank in ranks.items()
            for cut in range(1, len(token))
            if (head := ranks.get(token[:cut])) is not None and (tail := ranks.get(token[cut:])) is not None
        ]
        self._table("merges", dict(zip(("pair", "merged"), np.array(merges, np.int64).reshape(-1, 2).T, strict=True)))
        # Bytes as characters of the same number, so they can be aggregated as text.
        self._table("vocabulary", {"id": list(ranks.values()), "token": [t.decode("latin-1") for t in ranks]})

    def _table(self, name: str, columns: dict) -> None:
        self.db.register("incoming", pa.table(columns))
        self.db.execute(f"create or replace table {name} as select * from incoming")
        self.db.unregister("incoming")

    # Encoding

    def encode(self, texts: Iterable[str | None]) -> list[bytes]:
        """Ids of each text.

        Texts are cut at single blanks first: between a visible character and a blank
        the split pattern always has a border, so each chunk can be looked up whole.
        Texts with blanks next to other white space are cut by the pattern alone.
        """
        cut = [(t or "").split(" ") for t in texts]
        # Only the first chunk has no blank before it; the mark keeps it apart.
        for chunks in cut:
            chunks[0] = " " + chunks[0]
        self._learn_chunks({c for chunks in cut for c in chunks})
        out = []
        for chunks in cut:
            try:
                out.append(b"".join([self.chunks[c] for c in chunks]))
            except TypeError:
                pieces = self.pattern.findall(" ".join(chunks)[1:])
                self._learn_pieces(set(pieces))
                out.append(b"".join([self.pieces[p] for p in pieces]))
        return out

    def _learn_chunks(self, wanted: set[str]) -> None:
        if len(self.chunks) > _REMEMBERED:
            self.chunks.clear()
        cut: dict[str, list[str]] = {}
        for chunk in wanted.difference(self.chunks):
            first = chunk[:1] == " "
            if chunk == " ":
                self.chunks[chunk] = b""
            elif not chunk or chunk[-1].isspace() or (not first and chunk[0].isspace()):
                self.chunks[chunk] = None
            else:
                cut[chunk] = self.pattern.findall(chunk[1:] if first else " " + chunk)
        self._learn_pieces({p for pieces in cut.values() for p in pieces})
        for chunk, pieces in cut.items():
            self.chunks[chunk] = b"".join([self.pieces[p] for p in pieces])

    def _learn_pieces(self, wanted: set[str]) -> None:
        if len(self.pieces) > _REMEMBERED:
            self.pieces = {p: self.pieces[p] for p in wanted if p in self.pieces}
        fresh: dict[str, bytes] = {}
        work = 0
        for piece in wanted.difference(self.pieces):
            raw = piece.encode("utf-8")
            rank = self.ranks.get(raw)
            if rank is not None:
                self.pieces[piece] = rank.to_bytes(4, "little")
            elif len(raw) > _LONG:
                self.pieces[piece] = self._merge_long(raw)
            else:
                fresh[piece] = raw
                work += len(raw) ** 2
                if work > _LISTED:
                    self._merge(fresh)
                    fresh, work = {}, 0
        if fresh:
            self._merge(fresh)

    def _merge(self, fresh: dict[str, bytes]) -> None:
        tokens = self.single[np.frombuffer(b"".join(fresh.values()), np.uint8)]
        ends = np.cumsum([0, *map(len, fresh.values())])
        self._table("pieces", {"w": np.arange(len(fresh)), "toks": pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(tokens))})
        found = self.db.sql(_MERGE_PIECES).to_arrow_table().combine_chunks()
        ids = found["ids"].combine_chunks()
        packed = ids.flatten().to_numpy().astype("<u4").tobytes()
        ends = np.cumsum([0, *ids.value_lengths().to_pylist()]) * 4
        pieces = list(fresh)
        for w, a, b in zip(found["w"].to_pylist(), ends[:-1].tolist(), ends[1:].tolist(), strict=True):
            self.pieces[pieces[w]] = packed[a:b]

    def _merge_long(self, raw: bytes) -> bytes:
        self._table("long_piece", {"i": np.arange(len(raw)), "tok": self.single[np.frombuffer(raw, np.uint8)]})
        size, before = len(raw), -1
        while size != before:
            self.db.execute(f"create or replace table long_piece as {_CONTRACT_ALL}")
            before, size = size, self.db.execute("select count(*) from long_piece").fetchall()[0][0]
        return np.array([r[0] for r in self.db.execute("select tok from long_piece order by i").fetchall()], "<u4").tobytes()

    # Decoding

    def decode(self, texts: Iterable[bytes | None]) -> list[bytes]:
        """Bytes of each id sequence."""
        packed = [t or b"" for t in texts]
        ids = np.frombuffer(b"".join(packed), "<u4")
        if not self.known[ids].all():
            raise IndexError("a token id is not in the vocabulary")
        owner = np.repeat(np.arange(len(packed)), [len(p) // 4 for p in packed])
        parts: list[list[bytes]] = [[] for _ in packed]
        for start in range(0, len(ids), _DECODED):
            part = slice(start, start + _DECODED)
            self._table("tokens", {"r": owner[part], "i": np.arange(len(ids[part])), "id": ids[part]})
            for r, text in self.db.execute(
                "select r, string_agg(token, '' order by i) from tokens join vocabulary using (id) group by r"
            ).fetchall():
                parts[r].append(text.encode("latin-1"))
        return [b"".join(p) for p in parts]


_codecs: dict[tuple, _Codec] = {}


def _codec(shared, pattern: str) -> _Codec:
    """The worker's codec for a vocabulary; tasks that reuse the worker share what it remembers."""
    key = (shared.id, pattern)
    if key not in _codecs:
        _codecs.clear()
        _codecs[key] = _Codec(shared.value, pattern)
    return _codecs[key]


class ByteBpe:
    """Column functions for one vocabulary.

    ``encode`` turns a text column into packed ids, ``decode`` packed ids into bytes.
    """

    def __init__(self, spark: SparkSession, ranks_path: str, pattern: str = SPLIT_PATTERN):
        ranks = read_ranks(spark, ranks_path)
        missing = [b for b in range(256) if bytes([b]) not in ranks]
        if missing:
            raise ValueError(f"the vocabulary lacks single bytes, such as {missing[0]}")
        shared = _Shared(spark.sparkContext.broadcast(ranks))

        @F.pandas_udf("binary")
        def encode(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
            codec = _codec(shared, pattern)
            for texts in batches:
                yield pd.Series(
                    [ids for k in range(0, len(texts), 500) for ids in codec.encode(texts.iloc[k : k + 500])], dtype=object
                )

        @F.pandas_udf("binary")
        def decode(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
            codec = _codec(shared, pattern)
            for texts in batches:
                yield pd.Series(
                    [raw for k in range(0, len(texts), 500) for raw in codec.decode(texts.iloc[k : k + 500])], dtype=object
                )

        self._encode, self._decode = encode, decode

    def encode(self, text: Column | str) -> Column:
        return self._encode(text)

    def decode(self, ids: Column | str) -> Column:
        return self._decode(ids)


class _Shared:
    """A broadcast value with a number that tells vocabularies apart inside a worker."""

    def __init__(self, broadcast):
        self.broadcast = broadcast
        self.id = broadcast._jbroadcast.id()

    def __getstate__(self):
        return {"broadcast": self.broadcast, "id": self.id}

    @property
    def value(self):
        return self.broadcast.value


def encode_and_decode(docs: DataFrame, bpe: ByteBpe, text: str = "text") -> DataFrame:
    """Add ``ids`` (packed token ids) and ``decoded`` (the bytes they stand for) to every row."""
    return docs.drop("ids", "decoded").withColumn("ids", bpe.encode(F.col(text))).withColumn("decoded", bpe.decode("ids"))
