"""Whole-column helpers for hex words, addresses, hashes and times.

All are built-in expressions. Hex text is ``0x`` followed by hex digits;
letters may arrive in either case and are lower-cased on output.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# One 32-byte topic: 0x and exactly 64 hex digits. \z, not $, so a trailing
# newline does not pass.
TOPIC_PATTERN = r"^0x[0-9a-fA-F]{64}\z"
# Log data: 0x followed only by hex digits (possibly none).
DATA_PATTERN = r"^0x[0-9a-fA-F]*\z"
WORD_HEX_DIGITS = 64


def data_word(data: Column, i: int) -> Column:
    """The i-th 32-byte word of log data (64 hex digits, no 0x)."""
    return F.substring(data, 3 + WORD_HEX_DIGITS * i, WORD_HEX_DIGITS)


def topic_word(topics: Column, i: int) -> Column:
    """The 64 hex digits of topic i (0 is the event topic)."""
    return F.substring(F.get(topics, i), 3, WORD_HEX_DIGITS)


def word_to_address(word: Column) -> Column:
    """Last 20 bytes of a 32-byte word as a lower-case address."""
    return F.concat(F.lit("0x"), F.lower(F.substring(word, 25, 40)))


def word_to_bytes32(word: Column) -> Column:
    return F.concat(F.lit("0x"), F.lower(word))


def word_to_bool(word: Column) -> Column:
    return F.when(F.regexp_like(word, F.lit("^0+$")), F.lit("false")).otherwise(F.lit("true"))


def block_timestamp(epoch_seconds: Column) -> Column:
    """Epoch seconds to a timestamp (session time zone should be UTC)."""
    return F.timestamp_seconds(epoch_seconds)


def to_unix_time(ts: Column) -> Column:
    """Timestamp to whole epoch seconds, floored (also before 1970)."""
    return F.unix_seconds(ts)


def month_key(ts: Column) -> Column:
    """YYYYMM integer of a timestamp."""
    return (F.year(ts) * 100 + F.month(ts)).cast("int")


def parse_timestamp(text: Column) -> Column:
    """ISO-8601 text to a timestamp truncated to whole seconds; null when unparseable."""
    return F.date_trunc("second", F.try_to_timestamp(text))


def utc_day(ts: Column) -> Column:
    return F.to_date(ts)


def hex_is_valid_data(data: Column) -> Column:
    return F.coalesce(F.regexp_like(data, F.lit(DATA_PATTERN)), F.lit(False))


def hex_is_valid_topic(topic: Column) -> Column:
    return F.coalesce(F.regexp_like(topic, F.lit(TOPIC_PATTERN)), F.lit(False))
