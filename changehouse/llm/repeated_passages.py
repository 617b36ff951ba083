"""Remove passages that an earlier document already holds, byte for byte.

A passage is any string of ``length`` bytes; a byte goes when some passage over it also
starts in a document with a smaller id.  Texts are judged as they came in.

Suffixes are sampled by content: among the suffixes that start in a passage, the one whose
first bytes hash lowest stands for it, so equal passages are represented alike.
Neighbouring passages with the same representative form a run, and runs, not bytes, are
what is indexed.  The index is a logarithmic family of sorted suffix arrays: each batch of
documents comes with its own array, arrays of equal size are merged, and batches are
scanned against the family.  It is dealt over the cluster by the hash of the sampled suffix.

Equal runs decide whole stretches.  Where runs share the suffix but not their extent, at
the edges of copied text, their passages are looked up one by one in a second, much
smaller index of the same kind.

Defined results: a null text counts as empty; documents that share an id are never
earlier than each other; a null id counts as larger than all others.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from changehouse.llm.memory import tidied

LENGTH = 50
_SAMPLED = 24
_SLICE = 1 << 17
_CHUNK_BYTES = 4_000_000
_BUCKET_BYTES = 12_000_000
_LAST = 2**63 - 1
_HASH = np.random.default_rng(8).integers(1, 2**64, 256, np.uint64)
_BASE = 0x9E3779B97F4A7C15
_SPANS = T.ArrayType(T.StructType([T.StructField("start", T.LongType()), T.StructField("stop", T.LongType())]))
_BLOCKS = "chunk long, bucket long, keys binary, docs binary, suffixes binary"
_ANSWERS = "chunk long, bucket long, keys binary, docs binary, mixed binary"


def _mix(h: np.ndarray) -> np.ndarray:
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return h ^ (h >> np.uint64(32))


@cache
def _powers(base: int, size: int) -> np.ndarray:
    powers = np.full(size + 1, base, np.uint64)
    powers[0] = 1
    return np.cumprod(powers, out=powers)


class _Slice:
    """Hashes of the substrings of up to ``size`` bytes of text, from prefix sums."""

    def __init__(self, data: np.ndarray, size: int):
        self.sums = np.zeros(len(data) + 1, np.uint64)
        self.down = _powers(pow(_BASE, -1, 2**64), size)
        np.cumsum(_HASH[data] * _powers(_BASE, size)[: len(data)], out=self.sums[1:])

    def hashes(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return _mix((self.sums[ends] - self.sums[starts]) * self.down[starts])

    def all_of(self, length: int) -> np.ndarray:
        """Hash of every substring of one length."""
        n = len(self.sums) - length
        return _mix((self.sums[length:] - self.sums[:n]) * self.down[:n])


def _lowest(h: np.ndarray, width: int) -> np.ndarray:
    """The minimum of every ``width`` neighbours."""
    n, reach = len(h) - width + 1, 1
    while 2 * reach <= width:
        h = np.minimum(h[:-reach], h[reach:])
        reach *= 2
    return np.minimum(h[:n], h[width - reach : width - reach + n])


@dataclass
class _Runs:
    """Runs of passages: first and last start in the text, document, bucket, and two hashes.

    ``key`` is the hash of all the run's bytes and alone tells runs apart; ``suffix``
    brings together the runs of one sampled suffix.
    """

    first: np.ndarray
    last: np.ndarray
    doc: np.ndarray
    bucket: np.ndarray
    key: np.ndarray
    suffix: np.ndarray


class _Chunk:
    """The documents of one chunk as one stretch of bytes."""

    def __init__(self, table: pa.Table, length: int):
        self.length = length
        self.size = max(_SLICE, 2 * length)
        self.texts = [(t or "").encode("utf-8") for t in table["text"].to_pylist()]
        self.ids = np.array([_LAST if i is None else i for i in table["doc_id"].to_pylist()], np.int64)
        self.data = np.frombuffer(b"".join(self.texts), np.uint8)
        self.limits = np.concatenate([[0], np.cumsum([len(t) for t in self.texts], dtype=np.int64)])

    def slices(self) -> Iterator[tuple[int, _Slice]]:
        step = self.size - self.length
        for start in range(0, max(len(self.data) - self.length + 1, 0), step):
            yield start, _Slice(self.data[start : start + step + self.length - 1], self.size)

    def runs(self, buckets: int) -> _Runs:
        found = [self._slice_runs(start, part, buckets) for start, part in self.slices()]
        if not found:
            none = np.zeros(0, np.int64)
            return _Runs(none, none, none, none, none.view(np.uint64), none.astype(np.uint32))
        return _Runs(*(np.concatenate(x) for x in zip(*found, strict=True)))

    def _slice_runs(self, start: int, part: _Slice, buckets: int) -> tuple[np.ndarray, ...]:
        sampled = _lowest(part.all_of(_SAMPLED), self.length - _SAMPLED + 1)
        # Cut at document borders, and leave out passages that would cross one.
        borders = self.limits[np.searchsorted(self.limits, start, "right") : np.searchsorted(self.limits, start + len(sampled), "left")] - start
        new = np.concatenate([[True], sampled[1:] != sampled[:-1]])
        new[borders] = True
        first = np.flatnonzero(new)
        last = np.append(first[1:], len(sampled)) - 1
        doc = np.searchsorted(self.limits, first + start, "right") - 1
        last = np.minimum(last, self.limits[doc + 1] - start - self.length)
        keep = last >= first
        first, last, doc = first[keep], last[keep], doc[keep]
        suffix = _mix(sampled[first] + np.uint64(1))
        content = part.hashes(first, last + self.length)
        bucket = ((suffix >> np.uint64(32)) * np.uint64(buckets) >> np.uint64(32)).astype(np.int64)
        return first + start, last + start, doc, bucket, content, suffix.astype(np.uint32)

    def passages(self, first: np.ndarray, last: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Start and hash of every passage in the given runs."""
        sizes = last - first + 1
        starts = np.repeat(first - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())
        hashes = np.zeros(len(starts), np.uint64)
        for start, part in self.slices():
            a, b = np.searchsorted(starts, [start, start + self.size - self.length])
            hashes[a:b] = part.hashes(starts[a:b] - start, starts[a:b] - start + self.length)
        return starts, hashes


def _distinct(keys: np.ndarray, *values: np.ndarray) -> tuple[np.ndarray, ...]:
    """Sorted distinct keys, each with its smallest document or other value."""
    order = np.argsort(keys, kind="stable")
    keys = keys[order]
    starts = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]])[: len(keys)])
    return (keys[starts], *(np.minimum.reduceat(v[order], starts) for v in values)) if len(keys) else (keys, *values)


def _packed(values: np.ndarray) -> bytes:
    """First all lowest bytes, then all second ones and so on: those that hardly vary compress well."""
    return values.view(np.uint8).reshape(-1, values.itemsize).T.tobytes()


def _unpacked(packed: bytes, kind: type) -> np.ndarray:
    return np.frombuffer(packed, np.uint8).reshape(np.dtype(kind).itemsize, -1).T.copy().view(kind).ravel()


class SuffixLevels:
    """Sorted arrays of keys with the smallest document that holds each.

    A new array is merged with the last level as long as that is no larger, so there are
    as many levels as the logarithm of the number of suffixes.
    """

    def __init__(self):
        self.levels: list[tuple[np.ndarray, np.ndarray]] = []

    def add(self, keys: np.ndarray, docs: np.ndarray) -> None:
        level = (keys, docs)
        while self.levels and len(self.levels[-1][0]) <= len(level[0]):
            level = self._merged(self.levels.pop(), level)
        self.levels.append(level)

    @staticmethod
    def _merged(one, other):
        return _distinct(np.concatenate([one[0], other[0]]), np.concatenate([one[1], other[1]]))

    def compact(self) -> tuple[np.ndarray, np.ndarray]:
        """Merge all levels into one."""
        while len(self.levels) > 1:
            self.levels.append(self._merged(self.levels.pop(), self.levels.pop()))
        return self.levels[0]

    def scan(self, keys: np.ndarray) -> np.ndarray:
        """The smallest document for each key, over all levels."""
        found = np.full(len(keys), _LAST)
        for level, docs in self.levels:
            at = np.minimum(np.searchsorted(level, keys), len(level) - 1)
            found = np.where(level[at] == keys, np.minimum(found, docs[at]), found)
        return found


def _packed_keys(keys: np.ndarray) -> bytes:
    """Sorted keys as the steps between them, whose upper bits are mostly zero."""
    return _packed(np.diff(keys, prepend=np.uint64(0)))


def _unpacked_keys(packed: bytes) -> np.ndarray:
    return np.cumsum(_unpacked(packed, np.uint64), dtype=np.uint64)


def _blocks(chunk: int, bucket: np.ndarray, keys: np.ndarray, docs: np.ndarray, suffixes: np.ndarray) -> pa.Table:
    """One row per bucket with its sorted distinct keys."""
    order = np.argsort(bucket, kind="stable")
    bucket, keys, docs, suffixes = bucket[order], keys[order], docs[order], suffixes[order]
    cuts = np.flatnonzero(np.concatenate([[True], bucket[1:] != bucket[:-1], [True]])) if len(bucket) else np.zeros(1, int)
    rows = [(int(bucket[a]), *_distinct(keys[a:b], docs[a:b], suffixes[a:b])) for a, b in zip(cuts[:-1], cuts[1:], strict=True)]
    return pa.table(
        {
            "chunk": pa.array([chunk] * len(rows), pa.int64()),
            "bucket": pa.array([r[0] for r in rows], pa.int64()),
            "keys": pa.array([_packed_keys(r[1]) for r in rows], pa.binary()),
            "docs": pa.array([_packed(r[2]) for r in rows], pa.binary()),
            "suffixes": pa.array([_packed(r[3]) for r in rows], pa.binary()),
        }
    )


def _answer(part: pd.DataFrame, find_mixed: bool) -> pd.DataFrame:
    """What each chunk must know of a bucket: keys held by an earlier document elsewhere.

    With ``find_mixed``, also keys whose suffix occurs in other documents in runs of
    other extent; those are marked.
    """
    arrays = [(_unpacked_keys(k), _unpacked(d, np.int64)) for k, d in zip(part["keys"], part["docs"], strict=True)]
    family = SuffixLevels()
    for keys, docs in arrays:
        family.add(keys, docs)
    keys, docs = family.compact()
    mixed = np.zeros(len(keys), bool)
    if find_mixed:
        suffixes = np.zeros(len(keys), np.uint32)
        for (own, _), packed in zip(arrays, part["suffixes"], strict=True):
            suffixes[np.searchsorted(keys, own)] = _unpacked(packed, np.uint32)
        order = np.argsort(suffixes, kind="stable")
        starts = np.flatnonzero(np.concatenate([[True], np.diff(suffixes[order]) != 0]))
        spread = np.minimum.reduceat(docs[order], starts) != np.maximum.reduceat(docs[order], starts)
        mixed[order] = np.repeat(spread, np.diff(np.append(starts, len(keys))))
    rows = []
    for chunk, bucket, (own, held) in zip(part["chunk"], part["bucket"], arrays, strict=True):
        earliest, marked = family.scan(own), mixed[np.searchsorted(keys, own)]
        tell = (earliest < held) | marked
        if tell.any():
            rows.append((chunk, bucket, _packed_keys(own[tell]), _packed(earliest[tell]), marked[tell].tobytes()))
    return pd.DataFrame(rows, columns=["chunk", "bucket", "keys", "docs", "mixed"])


def _earliest(bucket: np.ndarray, keys: np.ndarray, docs: np.ndarray, answers: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """For each key of a chunk, the earliest document anywhere, and whether it is mixed."""
    order = np.lexsort((keys, bucket))
    b, k, d = bucket[order], keys[order], docs[order]
    starts = np.flatnonzero(np.concatenate([[True], (b[1:] != b[:-1]) | (k[1:] != k[:-1])])[: len(b)])
    if not len(starts):
        return docs, np.zeros(0, bool)
    best = np.repeat(np.minimum.reduceat(d, starts), np.diff(np.append(starts, len(b))))
    mixed = np.zeros(len(b), bool)
    for row in answers.to_pylist():
        lo, hi = np.searchsorted(b, [row["bucket"], row["bucket"] + 1])
        told = _unpacked_keys(row["keys"])
        at = np.minimum(np.searchsorted(told, k[lo:hi]), len(told) - 1)
        hit = told[at] == k[lo:hi]
        best[lo:hi] = np.where(hit, np.minimum(best[lo:hi], _unpacked(row["docs"], np.int64)[at]), best[lo:hi])
        mixed[lo:hi] = hit & np.frombuffer(row["mixed"], bool)[at]
    out, out_mixed = np.empty_like(best), np.empty_like(mixed)
    out[order], out_mixed[order] = best, mixed
    return out, out_mixed


def _unsettled(chunk: _Chunk, runs: _Runs, earliest: np.ndarray, mixed: np.ndarray, buckets: int):
    """Passages of runs that no earlier document holds whole, but perhaps in part."""
    pick = mixed & (earliest == chunk.ids[runs.doc])
    starts, hashes = chunk.passages(runs.first[pick], runs.last[pick])
    docs = np.repeat(chunk.ids[runs.doc[pick]], runs.last[pick] - runs.first[pick] + 1)
    return starts, hashes, docs, ((hashes >> np.uint64(32)) * np.uint64(buckets) >> np.uint64(32)).astype(np.int64)


def find_repeats(docs: DataFrame, id_col: str = "doc_id", text: str = "text", length: int = LENGTH) -> DataFrame:
    """One row per document: ``doc_id``, ``n_bytes``, removed ``spans`` and the bytes ``kept``.

    Spans are maximal runs of removed bytes, as (start, stop).  Other columns of ``docs`` are
    passed on, unless they have one of these names or ``chunk``.
    """
    if length <= _SAMPLED:
        raise ValueError(f"passages must be longer than {_SAMPLED} bytes")
    made = {id_col, text, "doc_id", "text", "chunk", "n_bytes", "spans", "kept"}
    others = [c for c in docs.columns if c not in made]
    schema = T.StructType(
        [T.StructField("doc_id", T.LongType()), *(docs.schema[c] for c in others)]
        + [T.StructField("n_bytes", T.LongType()), T.StructField("spans", _SPANS), T.StructField("kept", T.BinaryType())]
    )
    docs = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text).alias("text"), *others)
    total = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    chunks, buckets = total // _CHUNK_BYTES + 1, total // _BUCKET_BYTES + 1
    # The same exchange feeds all three passes over the texts.
    dealt = docs.withColumn("chunk", F.pmod(F.xxhash64("doc_id"), F.lit(chunks))).repartition("chunk")

    def index_runs(key: tuple[pa.Scalar, ...], table: pa.Table) -> pa.Table:
        chunk = _Chunk(table, length)
        runs = chunk.runs(buckets)
        return _blocks(key[0].as_py(), runs.bucket, runs.key, chunk.ids[runs.doc], runs.suffix)

    def index_passages(key: tuple[pa.Scalar, ...], table: pa.Table, answers: pa.Table) -> pa.Table:
        chunk = _Chunk(table, length)
        runs = chunk.runs(buckets)
        found = _earliest(runs.bucket, runs.key, chunk.ids[runs.doc], answers)
        _, hashes, ids, bucket = _unsettled(chunk, runs, *found, buckets)
        return _blocks(key[0].as_py(), bucket, hashes, ids, np.zeros(len(ids), np.uint32))

    def remove(key: tuple[pa.Scalar, ...], table: pa.Table, answers: pa.Table) -> pa.Table:
        chunk = _Chunk(table, length)
        runs = chunk.runs(buckets)
        second = np.array(answers["second"].to_pylist(), bool)
        earliest, mixed = _earliest(runs.bucket, runs.key, chunk.ids[runs.doc], answers.filter(pa.array(~second)))
        gone = np.zeros(len(chunk.data) + 1, np.int32)
        whole = earliest < chunk.ids[runs.doc]
        np.add.at(gone, runs.first[whole], 1)
        np.add.at(gone, runs.last[whole] + length, -1)
        starts, hashes, ids, bucket = _unsettled(chunk, runs, earliest, mixed, buckets)
        earliest, _ = _earliest(bucket, hashes, ids, answers.filter(pa.array(second)))
        starts = starts[earliest < ids]
        np.add.at(gone, starts, 1)
        np.add.at(gone, starts + length, -1)
        return _without(chunk, np.cumsum(gone[:-1]) > 0, table.select(["doc_id", *others]))

    first = dealt.groupBy("chunk").applyInArrow(lambda key, table: tidied(index_runs(key, table)), _BLOCKS)
    # Both later passes need these answers; dealing them out here lets the passes share them.
    first = first.groupBy("bucket").applyInPandas(lambda part: tidied(_answer(part, True)), _ANSWERS).repartition("chunk")
    second = (
        dealt.groupBy("chunk")
        .cogroup(first.groupBy("chunk"))
        .applyInArrow(lambda key, table, answers: tidied(index_passages(key, table, answers)), _BLOCKS)
    )
    second = second.groupBy("bucket").applyInPandas(lambda part: tidied(_answer(part, False)), _ANSWERS)
    answers = first.withColumn("second", F.lit(False)).union(second.withColumn("second", F.lit(True)))
    return (
        dealt.groupBy("chunk")
        .cogroup(answers.groupBy("chunk"))
        .applyInArrow(lambda key, table, answers: tidied(remove(key, table, answers)), schema)
    )


def _without(chunk: _Chunk, gone: np.ndarray, rest: pa.Table) -> pa.Table:
    spans, kept = [], []
    for i, text in enumerate(chunk.texts):
        mask = gone[chunk.limits[i] : chunk.limits[i + 1]]
        edges = np.flatnonzero(np.diff(np.concatenate([[0], mask, [0]]).astype(np.int8)))
        spans.append([{"start": int(a), "stop": int(b)} for a, b in edges.reshape(-1, 2)])
        kept.append(np.frombuffer(text, np.uint8)[~mask].tobytes() if len(edges) else text)
    span = pa.struct([("start", pa.int64()), ("stop", pa.int64())])
    return (
        rest.append_column("n_bytes", pa.array([len(t) for t in chunk.texts], pa.int64()))
        .append_column("spans", pa.array(spans, pa.list_(span)))
        .append_column("kept", pa.array(kept, pa.binary()))
    )
