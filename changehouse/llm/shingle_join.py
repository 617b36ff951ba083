"""Near-duplicate documents: an exact join on the Jaccard likeness of word shingles.

Two sets with a likeness of at least the threshold differ in at most H shingles, where H
follows from their sizes.  The universe of shingles is partitioned by hash into more than
H / 2 blocks, so some block holds one difference at most.  Two ways index a block so that
this difference does not matter:

* Segment subsets: the block is split into a few segments, and each signature leaves one
  segment out.
* One-deletion neighbourhood: each signature leaves one shingle out, for small sets.

Sizes fall into bands whose neighbours can match, and each band has a few blocks more than
it needs.  Signatures of few shingles match by chance, so each set leaves out those with
fewer shingles than the blocks it needs have.  Sets that share a signature are candidates.
A parity bitmap rules out pairs that certainly differ too much, and the others are verified
exactly.

Documents with equal sets count as one from the start.  Each set is first verified
against the smallest one of each group that its bitmap allows, in a few of the groups and
then, between sets that are still apart, in all of them.  Where that left pairs out, whole
sets are compared where a group lies together, and only links that join components leave it.
So a family of copies costs a few rows a member, and no link between components is missed.

Defined results: A-Z are lower-cased and words are runs of bytes other than blanks, tabs
and line ends.  A text with fewer words than a shingle has its whole word sequence as the
one shingle; a null or empty text has none and is linked with nothing.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from changehouse.llm.memory import give_back, tidied
from changehouse.operators.identity import components
from changehouse.session import stored

WORDS = 5
_SMALL = 30
_FIRST_CELLS = 8
_CELL_BYTES = 1_000_000
_SET_CELL_BYTES = 4_000_000
LIKENESS = (80, 100)
_SPACE = np.zeros(256, bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True
_BYTE_HASH = np.random.default_rng(5).integers(1, 2**64, 256, np.uint64)
_BYTE_HASH[ord("A") : ord("Z") + 1] = _BYTE_HASH[ord("a") : ord("z") + 1]
_BASE = 0x9E3779B97F4A7C15
_ODD = np.random.default_rng(6).integers(1, 2**63, 64, np.uint64) * np.uint64(2) + np.uint64(1)


def _mix(h: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit hashes over all bits."""
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return h ^ (h >> np.uint64(32))


class _Powers:
    """Powers of the base and of its inverse modulo 2**64, as many as were ever needed."""

    def __init__(self):
        self.up = self.down = np.ones(1, np.uint64)

    def get(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(self.up) < n:
            self.up, self.down = (np.full(n, base, np.uint64) for base in (_BASE, pow(_BASE, -1, 2**64)))
            for powers in (self.up, self.down):
                powers[0] = 1
                np.cumprod(powers, out=powers)
        return self.up, self.down


_powers = _Powers()


def shingle_sets(texts: list[str | None], words: int = WORDS) -> list[np.ndarray]:
    """Sorted distinct 64-bit hashes of the shingles of each text."""
    sets: list[np.ndarray] = []
    start = 0
    while start < len(texts):  # about a megabyte at a time
        end, size = start, 0
        while end < len(texts) and (end == start or size < 1_000_000):
            size += len(texts[end] or "")
            end += 1
        sets += _shingle_sets(texts[start:end], words)
        start = end
    return sets


def _shingle_sets(texts: list[str | None], words: int) -> list[np.ndarray]:
    raw = [(t or "").encode("utf-8", "surrogatepass") for t in texts]
    data = np.frombuffer(b" ".join([b"", *raw, b""]), np.uint8)
    up, down = _powers.get(len(data) + 1)
    space = _SPACE[data]
    begins = np.flatnonzero(space[:-1] & ~space[1:]) + 1
    ends = np.flatnonzero(~space[:-1] & space[1:]) + 1
    # A word's hash is a polynomial in its bytes, read off two prefix sums.
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_BYTE_HASH[data] * up[: len(data)], out=sums[1:])
    word = _mix((sums[ends] - sums[begins]) * down[begins])
    limits = np.cumsum([len(r) + 1 for r in raw])
    first = np.concatenate([[0], np.searchsorted(begins, limits, side="right")])
    n = len(word) - words + 1
    rolled = np.zeros(max(n, 0), np.uint64)
    for k in range(words if n > 0 else 0):
        rolled += word[k : k + n] * _ODD[k]
    rolled = _mix(rolled)
    sets = []
    for a, b in zip(first[:-1], first[1:], strict=True):
        if b - a >= words:
            sets.append(np.unique(rolled[a : b - words + 1]))
        elif b > a:
            short = (word[a:b] * _ODD[: b - a]).sum(dtype=np.uint64, keepdims=True)
            sets.append(_mix(short + _ODD[-int(b - a)]))
        else:
            sets.append(np.zeros(0, np.uint64))
    return sets


def set_ids(sets: list[np.ndarray]) -> np.ndarray:
    """One 64-bit number per set, the same for equal sets."""
    sums = np.array([_mix(s).sum(dtype=np.uint64) for s in sets], np.uint64)
    return _mix(sums + np.array([len(s) for s in sets], np.uint64) * _ODD[7]).view(np.int64)


class Allocation:
    """Size bands, and for each the number of blocks and the segments they are split into.

    One segment means that single shingles are left out instead.
    """

    def __init__(self, largest: int, likeness: tuple[int, int] = LIKENESS):
        share, whole = likeness
        edges = [1]
        while edges[-1] <= largest or len(edges) < 3:
            edges.append(edges[-1] * whole // share + 1)
        edges.append(edges[-1] * whole // share + 1)
        self.edges = np.array(edges)
        # Blocks with two differences or more, and one block beyond them.
        self.needed = (self.edges[1:] - 1) * (whole - share) // (whole + share) + 1
        # The blocks beyond these let a set do without its thinnest ones.
        self.blocks = self.needed + self.needed // 10 + 1
        self.segments = np.where(self.edges[:-1] < _SMALL, 1, 3)

    def signatures(self, sets: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
        """Signatures of non-empty sets, and for each the position of its set."""
        sizes = np.array([len(s) for s in sets])
        band = np.searchsorted(self.edges, sizes, side="right") - 1
        found = []
        for scheme in (band, band + 1):
            for split in np.unique(self.segments[scheme]):
                who = np.flatnonzero(self.segments[scheme] == split)
                found.append(self._signatures([sets[i] for i in who], who, scheme[who], int(split)))
        return np.concatenate([f[0] for f in found]), np.concatenate([f[1] for f in found])

    def _signatures(self, sets: list[np.ndarray], who: np.ndarray, scheme: np.ndarray, split: int) -> tuple[np.ndarray, np.ndarray]:
        data = np.concatenate(sets)
        spread = _mix(data + _ODD[8])
        own = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
        blocks = self.blocks[scheme]
        parts = blocks * split
        offset = np.concatenate([[0], np.cumsum(parts)])
        # Sets are sorted and segments are ranges of the upper bits, so each is a run.
        at = offset[own] + (((data >> np.uint64(32)) * parts[own].astype(np.uint64)) >> np.uint64(32)).astype(np.int64)
        count = np.bincount(at, minlength=offset[-1])
        starts = np.flatnonzero(np.concatenate([[True], at[1:] != at[:-1]]))
        total = np.zeros(offset[-1], np.uint64)
        total[at[starts]] = np.add.reduceat(spread, starts)
        owner = np.repeat(np.arange(len(sets)), parts)
        name = (np.arange(offset[-1]) - offset[owner]).astype(np.uint64) * _ODD[9] + scheme[owner].astype(np.uint64) * _ODD[10]
        if split > 1:
            left = np.repeat(count.reshape(-1, split).sum(axis=1), split) - count
            signature = np.repeat(total.reshape(-1, split).sum(axis=1, dtype=np.uint64), split) - total + name
            least = left.reshape(-1, split).min(axis=1)
        else:
            left = np.concatenate([count, count[at] - 1])
            signature = np.concatenate([total + name, total[at] - spread + name[at]])
            least = count - 1
            owner = np.concatenate([owner, own])
        # Of two sets that are alike, the one that asks for more shingles has a block with one
        # difference at most among those it needs, and the other one keeps that signature too.
        order = np.lexsort((least, np.repeat(np.arange(len(sets)), blocks)))
        enough = least[order][np.cumsum(blocks) - self.needed[scheme]]
        use = left >= enough[owner]
        return _mix(signature[use]), who[owner[use]]


def _signature_blocks(docs: DataFrame, buckets: int, words: int, likeness: tuple[int, int]) -> DataFrame:
    """Signatures of all sets, dealt to buckets and packed: ids, signatures per id, signatures.

    A set so small that one more shingle makes it unlike itself has no partners but equal
    sets, which count as one already, so it gets no signatures.
    """
    share, whole = likeness

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        allocation = Allocation(1000, likeness)
        for batch in batches:
            sets = [s for s in shingle_sets(batch["text"].tolist(), words) if len(s) and len(s) * whole >= (len(s) + 1) * share]
            if not sets:
                continue
            ids, first = np.unique(set_ids(sets), return_index=True)
            sets = [sets[i] for i in first]
            if (largest := max(map(len, sets))) > allocation.edges[-3]:
                allocation = Allocation(largest, likeness)
            signature, owner = allocation.signatures(sets)
            bucket = (signature >> np.uint64(32)) * np.uint64(buckets) >> np.uint64(32)
            order = np.lexsort((owner, bucket))
            signature, owner, bucket = signature[order].astype(np.uint32), owner[order], bucket[order]
            cuts = np.flatnonzero(np.concatenate([[True], bucket[1:] != bucket[:-1], [True]]))
            rows = []
            for a, b in zip(cuts[:-1], cuts[1:], strict=True):
                who, count = np.unique(owner[a:b], return_counts=True)
                rows.append((int(bucket[a]), ids[who].tobytes(), count.astype(np.uint32).tobytes(), signature[a:b].tobytes()))
            yield pd.DataFrame(rows, columns=["bucket", "ids", "counts", "signatures"])
        give_back()

    return docs.select("text").mapInPandas(run, "bucket long, ids binary, counts binary, signatures binary")


def _sharing(blocks: DataFrame) -> DataFrame:
    """Groups of sets that share a signature: one row per group and member.

    A group is named by a hash of its members, so groups that repeat are kept once.
    """

    def run(part: pd.DataFrame) -> pd.DataFrame:
        ids = np.concatenate([np.repeat(np.frombuffer(i, np.int64), np.frombuffer(c, np.uint32)) for i, c in zip(part["ids"], part["counts"], strict=True)])
        signature = np.concatenate([np.frombuffer(s, np.uint32) for s in part["signatures"]])
        order = np.argsort(signature, kind="stable")
        signature, ids = signature[order], ids[order]
        alike = signature[1:] == signature[:-1]
        shared = np.concatenate([alike, [False]]) | np.concatenate([[False], alike])
        signature, ids = signature[shared], ids[shared]
        order = np.lexsort((ids, signature))
        signature, ids = signature[order], ids[order]
        new = np.concatenate([[True], (signature[1:] != signature[:-1]) | (ids[1:] != ids[:-1])])[: len(ids)]
        signature, ids = signature[new], ids[new]
        if not len(ids):
            return pd.DataFrame({"grp": [], "node": []}, dtype="int64")
        starts = np.flatnonzero(np.concatenate([[True], signature[1:] != signature[:-1]]))
        sizes = np.diff(np.append(starts, len(ids)))
        name = np.add.reduceat(_mix(ids.view(np.uint64)), starts).view(np.int64)
        _, first = np.unique(name, return_index=True)
        keep = np.zeros(len(starts), bool)
        keep[first] = True
        keep &= sizes > 1
        rows = np.repeat(keep, sizes)
        return pd.DataFrame({"grp": np.repeat(name, sizes)[rows], "node": ids[rows]})

    return blocks.groupBy("bucket").applyInPandas(lambda part: tidied(run(part)), "grp long, node long").distinct()


def _parity(shingles: np.ndarray) -> bytes:
    """A bitmap of about one bit a shingle; a bit is set if an odd number of shingles fall on it."""
    bits = 1 << max(6, (3 * len(shingles) // 4).bit_length())
    return np.packbits(np.bincount((shingles & np.uint64(bits - 1)).astype(np.int64), minlength=bits) & 1, bitorder="little").tobytes()


def _pairs_apart(part: pd.DataFrame, likeness: tuple[int, int]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Positions (i, j) of rows with one cell and different labels that may be alike."""
    share, whole = likeness
    cell, label, size = (part[c].to_numpy(np.int64) for c in ("cell", "label", "n_shingles"))
    words = np.frombuffer(b"".join(part["parity"]), np.uint64)
    width = np.array([len(p) // 8 for p in part["parity"]])
    start = np.cumsum(width) - width
    live = np.arange(len(part))
    for shift in range(1, len(part)):
        # Rows are sorted by cell, so a row that has run out of partners stays so.
        live = live[live + shift < len(part)]
        live = live[cell[live] == cell[live + shift]]
        if not len(live):
            return
        i, j = live, live + shift
        near = np.minimum(size[i], size[j]) * whole >= np.maximum(size[i], size[j]) * share
        i, j = (side[near & (label[i] != label[j])] for side in (i, j))
        i, j = np.where(width[i] <= width[j], i, j), np.where(width[i] <= width[j], j, i)
        shape = width[i] * 64 + np.log2(width[j] / width[i]).astype(np.int64)
        for kind in np.unique(shape):
            narrow, folds = int(kind) // 64, 1 << int(kind) % 64
            which = np.flatnonzero(shape == kind)
            step = max(1, 1_000_000 // (narrow * folds))
            for k in range(0, len(which), step):
                x, y = i[which[k : k + step]], j[which[k : k + step]]
                other = words[start[y][:, None] + np.arange(narrow * folds)].reshape(-1, folds, narrow)
                bits = words[start[x][:, None] + np.arange(narrow)] ^ np.bitwise_xor.reduce(other, axis=1)
                few = np.bitwise_count(bits).sum(axis=1, dtype=np.int64) * (whole + share) <= (size[x] + size[y]) * (whole - share)
                yield x[few], y[few]


def _cells(groups: DataFrame, named: DataFrame, weight: Column, limit: int) -> tuple[DataFrame, float]:
    """Sets to be compared with each other (``cell``, ``node``), and the bytes of all cells.

    A set weighs ``weight`` bytes.  A group is one cell.  One of more than ``limit`` bytes is
    dealt to parts, and every two parts share a cell.
    """
    weighed = groups.join(named.select("node", "n_shingles").distinct(), "node").groupBy("grp").agg(F.sum(weight).alias("bytes"))
    weighed = weighed.withColumn("parts", F.ceil(F.col("bytes") / limit))
    # All groups of one part are added up under null, so that only large ones have rows.
    large = weighed.groupBy(F.when(F.col("parts") > 1, F.col("grp")).alias("grp")).agg(F.max("parts").alias("parts"), F.sum(F.col("bytes") * F.col("parts")).alias("bytes"))
    large = stored(large)
    dealt = groups.join(large.where("grp is not null").select("grp", "parts"), "grp", "left").withColumn("parts", F.coalesce("parts", F.lit(1)))
    own = F.pmod(F.xxhash64("node"), F.col("parts"))
    cells = dealt.select("node", "grp", "parts", own.alias("own"), F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)).alias("other"))
    cells = cells.where("parts = 1 or own != other").select(F.xxhash64("grp", F.least("own", "other"), F.greatest("own", "other")).alias("cell"), "node")
    return cells, large.agg(F.sum("bytes")).first()[0] or 0


def _labelled(sets: DataFrame, labels: DataFrame) -> DataFrame:
    """Add each set's ``label``; sets without one are labelled with themselves."""
    return sets.join(labels, "node", "left").withColumn("label", F.coalesce("label", "node"))


def _possible(cells: DataFrame, size: float, labels: DataFrame | None, named: DataFrame, likeness: tuple[int, int]) -> tuple[DataFrame, DataFrame]:
    """Pairs (a, b) of a cell but of different labels that sizes and bitmaps do not rule out.

    The bitmaps of a cell are compared where they lie together, and each set is paired with
    the smallest one only.  The second result has the cells in which that left pairs out,
    without the sets that have no partner there.
    """

    def run(part: pd.DataFrame) -> pd.DataFrame:
        part = part.sort_values(["cell", "node"], ignore_index=True)
        node = part["node"].to_numpy(np.int64)
        first, partners, paired = np.arange(len(part)), np.zeros(len(part), np.int64), np.zeros(len(part), bool)
        for i, j in _pairs_apart(part, likeness):
            low, high = np.minimum(i, j), np.maximum(i, j)
            first[high] = np.minimum(first[high], low)
            partners[high] += 1
            paired[low] = paired[high] = True
        later = np.flatnonzero(partners)
        pairs = np.unique(np.stack([node[first[later]], node[later]]), axis=1)
        # Cells in which some set has more partners than its first one, named by what is left.
        _, cell = np.unique(part["cell"].to_numpy(np.int64), return_inverse=True)
        left = paired & (np.bincount(cell, partners > 1) > 0)[cell]
        name = np.zeros(len(part), np.uint64)
        np.add.at(name, cell[left], _mix(node[left].view(np.uint64)))
        rest = np.unique(np.stack([name[cell[left]].view(np.int64), node[left]]), axis=1)
        return pd.DataFrame({"cell": np.concatenate([np.zeros(pairs.shape[1], np.int64), rest[0]]), "a": np.concatenate([pairs[0], rest[1]]), "b": np.concatenate([pairs[1], rest[1]])})

    sets = named.groupBy("node", "n_shingles").agg(F.min("parity").alias("parity"))
    sets = sets.withColumn("label", F.col("node")) if labels is None else _labelled(sets, labels)
    bucket = F.pmod("cell", F.lit(int(size // (4 * _CELL_BYTES)) + 1))
    found = stored(cells.join(sets, "node").groupBy(bucket.alias("bucket")).applyInPandas(lambda part: tidied(run(part)), "cell long, a long, b long").distinct())
    return found.where("a != b").select("a", "b"), found.where("a = b").select("cell", F.col("a").alias("node"))


def _packed(shingles: np.ndarray) -> bytes:
    """The upper six bytes of each hash: enough that two texts' shingles do not collide."""
    return shingles.astype("<u8").view(np.uint8).reshape(-1, 8)[:, 2:].tobytes()


def _unpacked(packed: bytes) -> np.ndarray:
    whole = np.zeros((len(packed) // 6, 8), np.uint8)
    whole[:, 2:] = np.frombuffer(packed, np.uint8).reshape(-1, 6)
    return whole.view("<u8").ravel()


def _row() -> Column:
    """What a row is found again by: its text as well as its id, which may be null or repeated."""
    return F.xxhash64("doc_id", "text")


def _sets(docs: DataFrame, named: DataFrame, nodes: DataFrame, words: int) -> DataFrame:
    """The shingles of every set in ``nodes``, from one document that has it."""

    @F.pandas_udf("binary")
    def shingles(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series([_packed(s) for s in shingle_sets(texts.tolist(), words)], dtype=object)

    chosen = stored(named.join(nodes, "node").groupBy("node").agg(F.min("row").alias("row")))
    texts = docs.select("text", _row().alias("row")).join(chosen, "row")
    return texts.select("node", shingles("text").alias("shingles")).dropDuplicates(["node"])


def _alike(pairs: DataFrame, sets: DataFrame, likeness: tuple[int, int]) -> DataFrame:
    """The pairs (a, b) whose whole sets reach the likeness."""

    @F.pandas_udf("long")
    def common(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.Series]:
        for xs, ys in batches:
            yield pd.Series(
                [len(np.intersect1d(_unpacked(x), _unpacked(y), assume_unique=True)) for x, y in zip(xs, ys, strict=True)], dtype="int64"
            )

    one = sets.select(F.col("node").alias("a"), F.col("shingles").alias("x"))
    other = sets.select(F.col("node").alias("b"), F.col("shingles").alias("y"))
    both = pairs.join(one, "a").join(other, "b")
    counted = both.select("a", "b", common("x", "y").alias("common"), ((F.octet_length("x") + F.octet_length("y")) / 6).alias("sizes"))
    return counted.where(F.col("common") * likeness[1] >= (F.col("sizes") - F.col("common")) * likeness[0]).select("a", "b")


def _verified(docs: DataFrame, named: DataFrame, possible: DataFrame, words: int, likeness: tuple[int, int]) -> DataFrame:
    """The pairs that really are alike."""
    if possible.isEmpty():
        return possible
    nodes = possible.select(F.explode(F.array("a", "b")).alias("node")).distinct()
    return stored(_alike(possible, _sets(docs, named, nodes, words), likeness))


def _joining(part: pd.DataFrame, likeness: tuple[int, int]) -> list[tuple[int, int]]:
    """Links between sets of a cell, as many as it takes to join the labels that they connect."""
    share, whole = likeness
    _, label = np.unique(part["label"], return_inverse=True)
    node, links = part["node"].tolist(), []
    for rows in part.groupby("cell").indices.values():
        sets = [_unpacked(part["shingles"].iat[row]) for row in rows]
        size = np.array([len(s) for s in sets])
        start = np.cumsum(size) - size
        known, shingle = np.unique(np.concatenate(sets), return_inverse=True)
        mine = np.zeros(len(known), bool)
        for k in range(len(rows) - 1):
            own = shingle[start[k] : start[k + 1]]
            if (label[rows[k + 1 :]] == label[rows[k]]).all():
                continue
            mine[own] = True
            common = np.add.reduceat(mine[shingle[start[k + 1] :]], start[k + 1 :] - start[k + 1], dtype=np.int64)
            mine[own] = False
            for other in rows[k + 1 :][common * whole >= (size[k] + size[k + 1 :] - common) * share]:
                if label[other] != label[rows[k]]:
                    label[label == label[other]] = label[rows[k]]
                    links.append((node[rows[k]], node[other]))
    return links


def _links_left(groups: DataFrame, labels: DataFrame, docs: DataFrame, named: DataFrame, words: int, likeness: tuple[int, int]) -> DataFrame:
    """Links (a, b) that join the sets of a group which still have different labels.

    Whole sets are compared where they lie together, so a group gives fewer links than it
    has members, however many of its pairs are alike or nearly so.
    """

    def run(part: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame(_joining(part, likeness), columns=["a", "b"], dtype="int64")

    cells, size = _cells(groups, named, F.col("n_shingles") * 6 + 50, _SET_CELL_BYTES)
    sets = _labelled(_sets(docs, named, groups.select("node").distinct(), words), labels)
    bucket = F.pmod("cell", F.lit(int(size // _SET_CELL_BYTES) + 1))
    return stored(cells.join(sets, "node").groupBy(bucket.alias("bucket")).applyInPandas(lambda part: tidied(run(part)), "a long, b long"))


def _labels(links: DataFrame) -> DataFrame:
    """The smallest set that links lead to, for every linked set."""
    edges = links.select(F.explode(F.array("a", "b")).alias("node"), F.col("a").alias("value")).distinct()
    return components(edges.select("node"), edges)


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text: str = "text", words: int = WORDS, likeness: tuple[int, int] = LIKENESS) -> DataFrame:
    """One row per document: its id, ``n_shingles`` and ``component_id``.

    ``component_id`` is the smallest id that links lead to, the document's own included.
    """
    docs = docs.select(F.col(id_col).alias("doc_id"), F.col(text).alias("text"))

    @F.pandas_udf("node long, n_shingles long, parity binary")
    def describe(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            sets = shingle_sets(texts.tolist(), words)
            yield pd.DataFrame({"node": set_ids(sets), "n_shingles": [len(s) for s in sets], "parity": [_parity(s) for s in sets]})

    named = stored(docs.withColumn("_d", describe("text")).select("doc_id", _row().alias("row"), "_d.*"))
    # A bucket gets the signatures of some thousand documents' worth.
    buckets = named.count() // 4000 + 1
    groups = stored(_sharing(_signature_blocks(docs, buckets, words, likeness)))

    cells, size = _cells(groups, named, F.col("n_shingles") / 7 + 50, _CELL_BYTES)
    cells = stored(cells)

    # A few of the cells link most copies, so that the others compare only what is still apart.
    few = cells.where(F.pmod("cell", F.lit(_FIRST_CELLS)) == 0)
    pairs, _ = _possible(few, size / _FIRST_CELLS, None, named, likeness)
    links = _verified(docs, named, pairs, words, likeness)
    pairs, rest = _possible(cells, size, _labels(links), named, likeness)
    links = links.union(_verified(docs, named, pairs, words, likeness))
    labels = _labels(links)

    # Cells in which a set has several partners: compare all sets that are still apart.
    if not rest.isEmpty():
        more = _links_left(rest.withColumnRenamed("cell", "grp"), labels, docs, named, words, likeness)
        if not more.isEmpty():
            labels = _labels(links.union(more))

    linked = named.join(labels, "node", "left").withColumn("label", F.coalesce("label", "node"))
    smallest = linked.where("n_shingles > 0").groupBy("label").agg(F.min("doc_id").alias("component_id"))
    return linked.join(smallest, "label", "left").select(
        "doc_id",
        "n_shingles",
        F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.col("doc_id")).alias("component_id"),
    )
