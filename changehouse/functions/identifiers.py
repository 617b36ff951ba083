"""Identifier strings in the 8-4-4-4-12 hexadecimal form."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def md5_uuid(value: Column) -> Column:
    """Lower-case md5 of the UTF-8 text, laid out as 8-4-4-4-12; stable across runs."""
    h = F.md5(value.cast("string"))
    return F.concat_ws(
        "-",
        F.substring(h, 1, 8),
        F.substring(h, 9, 4),
        F.substring(h, 13, 4),
        F.substring(h, 17, 4),
        F.substring(h, 21, 12),
    )


def random_uuid() -> Column:
    """A random identifier per row, distinct even for repeated rows."""
    return F.expr("uuid()")
