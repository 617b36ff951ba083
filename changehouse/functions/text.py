"""Normalisation of contact fields used for matching."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def normalize_email(email: Column) -> Column:
    """Trim outer white space and lower-case; null stays null, empty stays empty."""
    return F.lower(F.btrim(email, F.lit(" \t\n\r\f\v")))


def phone_digits(phone: Column, country_code: str = "84") -> Column:
    """Only the digits of a phone number, with a leading country code replaced by 0."""
    digits = F.regexp_replace(phone, "[^0-9]", "")
    return F.regexp_replace(digits, f"^{country_code}", "0")
