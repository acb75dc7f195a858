"""Rollback rules: which landed rows a fork signal retracts.

A signal announced at ``signaled_at`` with cut ``rollback_timestamp`` (epoch
seconds of the last safe block) retracts every row that arrived before the
signal and whose block time is strictly after the cut. A null or 0 cut means
the saved position had no timestamp and nothing is retracted.

For a row that arrived at time L, the signals that can retract it are those
announced after L, and the strictest of them has the smallest cut. So the
rule reduces to a step function of L: ``block_time > min(cut of signals
announced after L)``. It is searched by halves in nested CASE expressions, so
checking rows needs no join, and a row meets few comparisons however many
signals there are.
"""

from __future__ import annotations

import json
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tokenlake.sources.config import Signal


def cut_steps(signals: Sequence[Signal]) -> list[tuple[int, int]]:
    """[(announced_us, smallest cut among signals announced at or after it)], ascending."""
    eff = sorted((s for s in signals if s.effective), key=lambda s: s.signaled_at_us)
    steps: list[tuple[int, int]] = []
    running = None
    for s in reversed(eff):
        running = s.rollback_timestamp if running is None else min(running, s.rollback_timestamp)
        steps.append((s.signaled_at_us, running))
    steps.reverse()
    return steps


def smallest_cut_after(arrival_us: Column, signals: Sequence[Signal]) -> Column:
    """Smallest effective cut among signals announced strictly after the arrival; null if none."""
    steps = cut_steps(signals)

    def search(low: int, high: int) -> Column:
        if low == high:
            return F.lit(steps[low][1] if low < len(steps) else None).cast("long")
        middle = (low + high) // 2
        return F.when(arrival_us < F.lit(steps[middle][0]), search(low, middle)).otherwise(search(middle + 1, high))

    return search(0, len(steps))


def is_retracted(arrival: Column, block_time: Column, signals: Sequence[Signal]) -> Column:
    """True for rows some signal retracts; ``arrival`` is a timestamp, ``block_time`` epoch seconds."""
    return F.coalesce(block_time > smallest_cut_after(F.unix_micros(arrival), signals), F.lit(False))


def _listed(signals: Sequence[Signal]) -> Column:
    """The signals that retract anything, in announcement order, as an array of structs id, at, cut."""
    ordered = sorted((s for s in signals if s.effective), key=lambda s: (s.signaled_at_us, s.signal_id))
    rows = json.dumps([{"id": s.signal_id, "at": s.signaled_at_us, "cut": s.rollback_timestamp} for s in ordered])
    return F.from_json(F.lit(rows), "array<struct<id: bigint, at: bigint, cut: bigint>>")


def was_retracted_by(known_us: Column, arrival: Column, block_time: Column, signals: Sequence[Signal]) -> Column:
    """True for rows that a signal announced before ``known_us`` retracts.

    Only rows that some signal retracts at all look through the list.
    """
    arrival_us = F.unix_micros(arrival)
    hit = F.exists(_listed(signals), lambda s: (arrival_us < s["at"]) & (s["at"] < known_us) & (block_time > s["cut"]))
    return F.when(is_retracted(arrival, block_time, signals), hit).otherwise(F.lit(False))


def drop_retracted(df: DataFrame, signals: Sequence[Signal], arrival: str, block_time: str) -> DataFrame:
    """Rows of ``df`` that no signal retracts."""
    return df.where(~is_retracted(F.col(arrival), F.col(block_time), signals))


def first_retracting_signal(arrival_us: Column, block_time: Column, signals: Sequence[Signal]) -> Column:
    """signal_id of the earliest-announced signal that retracts the row, or null.

    Signals are applied in announcement order, so a row retracted by several
    belongs to the first of them. Only retracted rows look through the list.
    """
    hits = F.filter(_listed(signals), lambda s: (arrival_us < s["at"]) & (block_time > s["cut"]))
    return F.when(block_time > smallest_cut_after(arrival_us, signals), F.get(hits, F.lit(0))["id"])
