"""Document fingerprints: a Merkle tree over paragraphs and sections, in Spark expressions.

A text is cut into paragraphs at line ends, and long paragraphs further at blanks after
words that a hash of the word picks.  Cuts depend only on nearby words, so an edit changes
the leaves around it and no others.  A leaf whose hash ends in 0 closes a section.

The fingerprint is text: the root hash, then the leaf hashes, with ``/`` between sections.
The root covers the section hashes, and those the leaves, so equal texts have equal roots
and a difference is found by following the branches that differ.

Defined results: a null text counts as empty; an empty text has one leaf.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_CUT = "\u0001"
_LEAF = 8


def _leaves(text: Column, words_per_leaf: int) -> Column:
    """64-bit hashes of the paragraphs of a text, line ends and blanks included.

    The cut mark is doubled where the text itself holds it, so that marked texts differ
    whenever the texts do.
    """
    own = F.replace(F.coalesce(text, F.lit("")), F.lit(_CUT), F.lit(_CUT + _CUT))
    words = F.transform(
        F.split(F.replace(own, F.lit("\n"), F.lit(f"\n{_CUT}")), " ", -1),
        lambda w: F.when(F.pmod(F.xxhash64(w), F.lit(words_per_leaf)) == 0, F.concat(w, F.lit(_CUT))).otherwise(w),
    )
    return F.transform(F.split(F.array_join(words, " "), _CUT, -1), lambda p: F.lower(F.lpad(F.hex(F.xxhash64(p)), 16, "0")))


def fingerprint(text: Column, words_per_leaf: int = 8) -> Column:
    """The fingerprint of a text: ``<root>:<leaf><leaf>.../<leaf>...``."""
    return F.transform(F.array(F.array_join(_leaves(text, words_per_leaf), "")), _tree)[0]


def _tree(leaves: Column) -> Column:
    """Root and shortened leaves from the joined 16-digit leaf hashes."""
    # A section: leaves that end in another digit, then one that ends in 0 or is the last.
    sections = F.regexp_extract_all(leaves, F.lit("(?:[0-9a-f]{15}[1-9a-f])*+(?:[0-9a-f]{15}0)?+"), F.lit(0))
    sections = F.filter(sections, lambda s: s != "")
    root = F.substring(F.sha2(F.array_join(F.transform(sections, lambda s: F.sha2(s, 256)), ""), 256), 1, 32)
    short = F.transform(sections, lambda s: F.regexp_replace(s, "[0-9a-f]{8}([0-9a-f]{8})", "$1"))
    return F.concat(root, F.lit(":"), F.array_join(short, "/"))


def _leaf_set(mark: Column) -> Column:
    flat = F.replace(F.substring_index(mark, ":", -1), F.lit("/"), F.lit(""))
    return F.array_distinct(F.regexp_extract_all(flat, F.lit(f".{{{_LEAF}}}"), F.lit(0)))


def likeness(one: Column, other: Column) -> Column:
    """Share of common leaves of two fingerprints, 0 to 1: twice the common ones over all.

    Equal roots give 1 without looking at the leaves; a null fingerprint gives null.
    """
    same = F.substring_index(one, ":", 1) == F.substring_index(other, ":", 1)
    a, b = _leaf_set(one), _leaf_set(other)
    return F.when(same, F.lit(1.0)).when(
        one.isNotNull() & other.isNotNull(), 2.0 * F.size(F.array_intersect(a, b)) / (F.size(a) + F.size(b))
    )


def differing_sections(one: Column, other: Column) -> Column:
    """Positions (from 0) of the sections of ``one`` that ``other`` lacks: where an edit lies."""
    mine = F.split(F.substring_index(one, ":", -1), "/")
    theirs = F.split(F.substring_index(other, ":", -1), "/")
    return F.filter(F.transform(mine, lambda s, i: F.when(~F.array_contains(theirs, s), i)), lambda i: i.isNotNull())


def compare_versions(pairs: DataFrame, text: str = "text", edited: str = "edited", following: str = "following") -> DataFrame:
    """Fingerprints of a text and its edited version, and their likeness.

    ``following`` is another text to compare with.  Adds ``fingerprint``,
    ``edited_fingerprint``, ``near_edited`` and ``near_next``.
    """
    marked = pairs.withColumns(
        {
            "fingerprint": fingerprint(F.col(text)),
            "edited_fingerprint": fingerprint(F.col(edited)),
            "_following": fingerprint(F.col(following)),
        }
    )
    return marked.withColumns(
        {
            "near_edited": likeness(F.col("fingerprint"), F.col("edited_fingerprint")),
            "near_next": likeness(F.col("fingerprint"), F.col("_following")),
        }
    ).drop("_following")
