"""Near copies by SimHash: documents whose 64-bit fingerprints differ in two bits at most.

Each bit of a fingerprint is the majority vote of that bit over the hashes of all word
shingles, so texts that share most shingles differ in few bits.

Pairs are found by a ring of eight segments of eight bits.  If two fingerprints differ in
at most two bits, then from some segment on, the differences added up along the ring stay
within a proportional budget all the way round: none in three segments, one in seven, two
in eight.  So each fingerprint is indexed by every chain of three segments, and only
fingerprints that agree on a whole chain are compared.  Where very many do, as in a large
family of near copies, the chain is followed further: its next four segments may hold one
difference, so each fingerprint is indexed once for each of their bits, with that bit left
out.  What shares such an index differs in one known bit and the last segment alone, and
that is 512 fingerprints at most, however many documents there are.

Equal fingerprints count as one from the start.  A group that is compared returns one link
for each member at most, to the first member that its links lead to, which joins the same
documents as all pairs would.

Defined results: A-Z are lower-cased and words are runs of bytes other than blanks, tabs
and line ends.  A text with fewer words than a shingle has its whole word sequence as the
one shingle.  A null text, or one without words, has fingerprint zero and is linked like
any other.  Rows without an id get the component of their text.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import islice

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from changehouse.operators.identity import components
from changehouse.session import stored

WORDS = 3
SEED = 42
DIFFERENCES = 2
SEGMENTS, WIDTH = 8, 8
# Fingerprints on one chain beyond which the chain is followed further.
CROWD = 512
_AT_ONCE = 100_000


def fingerprint(text: str | None, words: int = WORDS) -> int:
    """The fingerprint of one text as an unsigned 64-bit number."""
    found = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not found:
        return 0
    # Texts shorter than a shingle are one shingle.
    shingles = zip(*[found[k:] for k in range(words)], strict=False) if len(found) >= words else iter([found])
    votes, total = np.zeros(64, np.int64), 0
    while chunk := [xxhash.xxh64_intdigest(b" ".join(s), SEED) for s in islice(shingles, _AT_ONCE)]:
        bits = np.unpackbits(np.array(chunk, "<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        votes += bits.sum(axis=0, dtype=np.int64)
        total += len(chunk)
    return int(np.packbits(votes * 2 > total, bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, id_col: str = "doc_id", text: str = "text", words: int = WORDS) -> DataFrame:
    """``doc_id`` and ``fingerprint`` (the 64 bits as a long) of every document."""

    @F.pandas_udf("long")
    def printed(texts: pd.Series) -> pd.Series:
        return pd.Series(np.array([fingerprint(t, words) for t in texts], np.uint64).view(np.int64))

    return docs.select(F.col(id_col).alias("doc_id"), printed(F.col(text)).alias("fingerprint"))


def _turned(bits: Column, start: int) -> Column:
    """The ring read from segment ``start`` on."""
    if not start:
        return bits
    return F.shiftleft(bits, start * WIDTH).bitwiseOR(F.shiftrightunsigned(bits, 64 - start * WIDTH))


def _shared_chains(prints: DataFrame) -> DataFrame:
    """Groups of fingerprints that agree as far as their budget asks: ``start`` and ``ring``.

    ``ring`` holds the fingerprints of the group, all read from segment ``start`` on.
    """
    rings = F.array(*[_turned(F.col("fingerprint"), k) for k in range(SEGMENTS)])
    read = prints.select(F.posexplode(rings).alias("start", "bits"))
    read = read.withColumn("chain", F.shiftrightunsigned("bits", 5 * WIDTH))
    key = ["start", "chain"]
    busy = read.groupBy(*key).agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    met = read.join(busy, key)
    few = met.where(F.col("n") <= CROWD).groupBy(*key).agg(F.collect_list("bits").alias("ring")).select("start", "ring")
    # The next four segments, less one bit: 55 bits that must agree.
    free = F.array(*[F.lit(~((1 << WIDTH) - 1) & ~(1 << bit)) for bit in range(WIDTH, 5 * WIDTH)])
    spread = met.where(F.col("n") > CROWD).select("start", "bits", F.posexplode(free).alias("bit", "mask"))
    spread = spread.groupBy("start", "bit", F.col("bits").bitwiseAND(F.col("mask")).alias("chain"))
    many = spread.agg(F.collect_list("bits").alias("ring")).where(F.size("ring") > 1).select("start", "ring")
    return few.union(many)


def _families(ring: np.ndarray) -> np.ndarray:
    """For each member of a group the position of the first one that links lead to."""
    apart = ring[:, None] ^ ring[None, :]
    within = np.bitwise_count(apart >> np.uint64(WIDTH)) < DIFFERENCES  # seven segments
    linked = within & (np.bitwise_count(apart) <= DIFFERENCES)
    family = linked.argmax(axis=1)
    while True:
        nearer = np.where(linked, family, len(ring)).min(axis=1)
        nearer = nearer[nearer]
        if (nearer == family).all():
            return family
        family = nearer


def links(prints: DataFrame) -> DataFrame:
    """Pairs (a, b) that connect the same fingerprints as links of ``DIFFERENCES`` bits would."""

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [np.zeros((2, 0), np.uint64)]
            for start, ring in zip(batch["start"], batch["ring"], strict=True):
                ring = np.sort(np.asarray(ring, np.int64).view(np.uint64))
                family = _families(ring)
                later = np.flatnonzero(family < np.arange(len(ring)))
                if start:
                    back = np.uint64(start * WIDTH)
                    ring = ring >> back | ring << (np.uint64(64) - back)
                found.append(np.stack([ring[family[later]], ring[later]]))
            pairs = np.concatenate(found, axis=1).view(np.int64)
            yield pd.DataFrame({"a": pairs[0], "b": pairs[1]})

    return _shared_chains(prints).mapInPandas(compare, "a long, b long").distinct()


def near_copies(docs: DataFrame, id_col: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document: ``doc_id``, ``fingerprint`` as 16 hex digits and ``component_id``.

    ``component_id`` is the smallest id that links lead to, the document's own included.
    """
    named = stored(fingerprints(docs, id_col, text))
    distinct = named.groupBy("fingerprint").agg(F.min("doc_id").alias("doc_id"))
    pairs = links(distinct.select("fingerprint"))
    edges = stored(pairs.select(F.explode(F.array("a", "b")).alias("node"), F.col("a").alias("value")))
    labels = components(edges.select("node").distinct(), edges)
    first = distinct.join(labels.withColumnRenamed("node", "fingerprint"), "fingerprint", "left")
    first = first.withColumn("label", F.coalesce("label", "fingerprint"))
    smallest = first.groupBy("label").agg(F.min("doc_id").alias("component_id"))
    found = first.select("fingerprint", "label").join(smallest, "label").select("fingerprint", "component_id")
    return named.join(found, "fingerprint").select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")
