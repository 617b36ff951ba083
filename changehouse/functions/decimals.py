"""Exact decimals carried as base64 big-endian two's-complement unscaled integers.

The capture connector sends DECIMAL columns as the bytes of the unscaled integer
(Java ``BigInteger.toByteArray``), base64 encoded, with the scale known from the
table definition.  Decoding stays exact and signed; values wider than 8 bytes or
text that is not base64 decode to null instead of being truncated.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F


def decode_decimal(text: Column, scale: int = 2, precision: int = 18) -> Column:
    """Decode base64 two's-complement bytes to ``decimal(precision, scale)``."""
    raw = F.try_to_binary(text, F.lit("base64"))
    digits = F.hex(raw)
    width = F.length(raw)
    sign_fill = F.when(F.substring(digits, 1, 1).isin("8", "9", "A", "B", "C", "D", "E", "F"), "F").otherwise("0")
    padded = F.lpad(digits, 16, sign_fill)
    unscaled = F.conv(padded, 16, -10).try_cast("decimal(20,0)")
    value = (unscaled * F.lit(Decimal(1).scaleb(-scale))).try_cast(f"decimal({precision},{scale})")
    return F.when((width >= 1) & (width <= 8), value)


def encode_decimal(value: Column, scale: int = 2) -> Column:
    """Encode a decimal as base64 of its minimal big-endian two's-complement bytes."""
    unscaled = (value * F.lit(10**scale)).cast("bigint")
    digits = F.hex(unscaled)
    positive = F.when(F.length(digits) % 2 == 1, F.concat(F.lit("0"), digits)).otherwise(digits)
    positive = F.when(
        F.substring(positive, 1, 1).isin("8", "9", "A", "B", "C", "D", "E", "F"),
        F.concat(F.lit("00"), positive),
    ).otherwise(positive)
    negative = F.regexp_replace(digits, "^(FF)+(?=[89A-F])", "")
    minimal = F.when(unscaled < 0, negative).otherwise(positive)
    return F.when(value.isNotNull(), F.base64(F.unhex(minimal)))
