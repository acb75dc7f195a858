"""Spec-driven decoding of event logs into typed rows.

A log routes to the first spec whose topic0 equals its first topic. A routed
log is valid when its topic count is 1 + the spec's indexed parameters, every
topic is 0x + 64 hex digits, and its data is 0x + hex digits holding at least
one 32-byte word per non-indexed parameter (extra words are ignored). Reasons
for a reject, first match wins: ``topic_count``, ``bad_hex``, ``short_data``.

Indexed parameters come from topics 1.. in order; the others from data words
in order. address -> 0x + last 40 hex digits, lower-case; uintN -> exact
base-10 text; bytes32 -> 0x + the word, lower-case; bool -> 'true'/'false'.

Every step is a column expression over a flat log DataFrame with at least
``topic0, topics, data`` (plus whatever metadata the caller keeps), so the same
code decodes a batch table, a micro-batch of a stream, or exploded blocks.
There is no shuffle and no Python UDF.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tokenlake.functions import columns as C
from tokenlake.functions import wide as W
from tokenlake.sources.config import EventSpec, Param

REASONS = ("topic_count", "bad_hex", "short_data")


def _lookup(specs: Sequence[EventSpec], value: Callable[[EventSpec], object], key: Column) -> Column:
    pairs = []
    for s in specs:
        pairs += [F.lit(s.name), F.lit(value(s))]
    return F.element_at(F.create_map(*pairs), key) if pairs else F.lit(None)


def route(topic0: Column, specs: Sequence[EventSpec]) -> Column:
    """Name of the first spec whose topic0 equals ``topic0`` exactly; null when none."""
    expr = F.lit(None).cast("string")
    for s in reversed(specs):
        expr = F.when(topic0 == F.lit(s.topic0), F.lit(s.name)).otherwise(expr)
    return expr


def topic_filter(topic0: Column, specs: Sequence[EventSpec]) -> Column:
    """Predicate pushed to the scan: first topic is a registered event."""
    return topic0.isin([s.topic0 for s in specs])


def reject_reason(event_name: Column, topics: Column, data: Column, specs: Sequence[EventSpec]) -> Column:
    """Why a routed log cannot be decoded, or null when it can."""
    want_topics = _lookup(specs, lambda s: s.topic_count, event_name)
    want_hex = _lookup(specs, lambda s: 2 + C.WORD_HEX_DIGITS * len(s.data_params), event_name)
    max_topics = max((s.topic_count for s in specs), default=1)
    n = F.size(topics)
    topics_hex = reduce(
        lambda acc, i: acc & ((F.lit(i) >= n) | C.hex_is_valid_topic(F.get(topics, i))),
        range(max_topics),
        F.lit(True),
    )
    return (
        F.when(n != want_topics, F.lit("topic_count"))
        .when(~topics_hex | ~C.hex_is_valid_data(data), F.lit("bad_hex"))
        .when(F.length(data) < want_hex, F.lit("short_data"))
    )


def _slot_word(kind: str, pos: int, topics: Column, data: Column) -> Column:
    return C.topic_word(topics, pos) if kind == "topic" else C.data_word(data, pos)


def _uint_slots(specs: Sequence[EventSpec]) -> list[tuple[str, int]]:
    slots = []
    for s in specs:
        for p, kind, pos in s.slots():
            if p.type.startswith("uint") and (kind, pos) not in slots:
                slots.append((kind, pos))
    return slots


def _slot_col(kind: str, pos: int) -> str:
    return f"__uint_{kind}{pos}"


def with_uint_slots(specs: Sequence[EventSpec], topics: str = "topics", data: str = "data"):
    """Add exact decimal text for every (topic|data, position) some spec reads as uintN."""

    def run(df: DataFrame) -> DataFrame:
        for kind, pos in _uint_slots(specs):
            df = df.transform(W.with_hex_decimal(_slot_col(kind, pos), _slot_word(kind, pos, F.col(topics), F.col(data))))
        return df

    return run


def drop_uint_slots(df: DataFrame) -> DataFrame:
    return df.drop(*[c for c in df.columns if c.startswith("__uint_")])


def param_value(p: Param, kind: str, pos: int, topics: Column, data: Column) -> Column:
    """Decoded text of one parameter; uint slots must have been added first."""
    if p.type.startswith("uint"):
        return F.col(_slot_col(kind, pos))
    word = _slot_word(kind, pos, topics, data)
    if p.type == "address":
        return C.word_to_address(word)
    if p.type == "bytes32":
        return C.word_to_bytes32(word)
    if p.type == "bool":
        return C.word_to_bool(word)
    raise ValueError(f"unsupported type {p.type}")


def args_map(spec: EventSpec, topics: Column, data: Column) -> Column:
    """map<string,string> from snake_case parameter name to decoded value."""
    pairs = []
    for p, kind, pos in spec.slots():
        pairs += [F.lit(p.snake), param_value(p, kind, pos, topics, data)]
    if not pairs:
        return F.create_map().cast("map<string,string>")
    return F.create_map(*pairs)


def with_args(specs: Sequence[EventSpec], out: str = "args", event_col: str = "event_name"):
    """Add ``out``: the args map of each valid routed log, by its event."""

    def run(df: DataFrame) -> DataFrame:
        df = df.transform(with_uint_slots(specs))
        topics, data, ev = F.col("topics"), F.col("data"), F.col(event_col)
        expr = F.lit(None).cast("map<string,string>")
        for s in reversed(specs):
            expr = F.when(ev == F.lit(s.name), args_map(s, topics, data)).otherwise(expr)
        return drop_uint_slots(df.withColumn(out, expr))

    return run


def with_params(spec: EventSpec):
    """Add one text column per parameter, named as in the spec's event table."""

    def run(df: DataFrame) -> DataFrame:
        df = df.transform(with_uint_slots([spec]))
        topics, data = F.col("topics"), F.col("data")
        cols = {
            name: param_value(p, kind, pos, topics, data)
            for name, (p, kind, pos) in zip(spec.column_names(), spec.slots())
        }
        return drop_uint_slots(df.withColumns(cols))

    return run


def with_routing(specs: Sequence[EventSpec], topic0: str = "topic0"):
    """Add ``event_name`` and ``reason`` (null for valid logs, also null for unknown topics)."""

    def run(df: DataFrame) -> DataFrame:
        df = df.withColumn("event_name", route(F.col(topic0), specs))
        return df.withColumn(
            "reason",
            F.when(
                F.col("event_name").isNotNull(),
                reject_reason(F.col("event_name"), F.col("topics"), F.col("data"), specs),
            ),
        )

    return run
