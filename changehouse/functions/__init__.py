"""Column-level conversions built only from Spark's built-in expressions."""
from changehouse.functions.decimals import decode_decimal, encode_decimal
from changehouse.functions.identifiers import md5_uuid
from changehouse.functions.text import normalize_email, phone_digits
from changehouse.functions.times import (
    epoch_days_to_date,
    epoch_millis_to_timestamp,
    load_date,
    local_millis_to_ntz,
    wall_time_to_utc,
)

__all__ = [
    "decode_decimal",
    "encode_decimal",
    "epoch_days_to_date",
    "epoch_millis_to_timestamp",
    "load_date",
    "local_millis_to_ntz",
    "md5_uuid",
    "normalize_email",
    "phone_digits",
    "wall_time_to_utc",
]
