"""Indexer configuration read from small control tables.

Event specs, function specs, watched streams and fork signals are control
data: a handful of rows that parameterise the jobs, like an ABI or a config
file. They are collected to the driver once, behind a row-count check, and
turned into column expressions. Nothing that grows with the chain data is
ever collected.
"""

from __future__ import annotations

import os
import re
from dataclasses import dataclass, field

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from tokenlake.sources.tables import read_table, table_path

# Control tables larger than this are not configuration; refuse to collect them.
MAX_CONTROL_ROWS = 100_000

# Event-table columns every event carries, in table order; parameters that
# clash with them (or with sign and the storage partition columns) get "arg_".
METADATA_COLUMNS = ("block_number", "transaction_hash", "contract", "log_index", "timestamp")
RESERVED_COLUMNS = METADATA_COLUMNS + ("sign", "yyyymm", "batch_id")

SUPPORTED_EVENT_TYPES = ("address", "bool", "bytes32") + tuple(f"uint{8 * i}" for i in range(1, 33))
SUPPORTED_CALL_TYPES = SUPPORTED_EVENT_TYPES + ("bytes32[]",)

ZERO_ADDRESS = "0x" + "0" * 40


def snake_case(name: str) -> str:
    """'_' before every capital A-Z, lower-case, then one leading '_' removed.

    'fromDelegate' -> 'from_delegate', '_merkleRoot' -> 'merkle_root',
    'tokenID' -> 'token_i_d', 'ERC20' -> 'e_r_c20'.
    """
    out = re.sub(r"([A-Z])", r"_\1", name).lower()
    return out[1:] if out.startswith("_") else out


def snake_case_col(col):
    """Column version of :func:`snake_case`."""
    return F.regexp_replace(F.lower(F.regexp_replace(col, "([A-Z])", "_$1")), "^_", "")


@dataclass(frozen=True)
class Param:
    name: str
    type: str
    indexed: bool = False

    @property
    def snake(self) -> str:
        return snake_case(self.name)


@dataclass(frozen=True)
class EventSpec:
    name: str
    topic0: str
    signature: str
    params: tuple[Param, ...] = field(default_factory=tuple)

    def __post_init__(self):
        for p in self.params:
            if p.type not in SUPPORTED_EVENT_TYPES:
                raise ValueError(f"event {self.name}: unsupported parameter type {p.type!r}")

    @property
    def snake(self) -> str:
        return snake_case(self.name)

    @property
    def indexed(self) -> list[Param]:
        return [p for p in self.params if p.indexed]

    @property
    def data_params(self) -> list[Param]:
        return [p for p in self.params if not p.indexed]

    @property
    def topic_count(self) -> int:
        return 1 + len(self.indexed)

    def column_names(self) -> list[str]:
        """Event-table column name of each parameter, in declaration order."""
        return [("arg_" + p.snake) if p.snake in RESERVED_COLUMNS else p.snake for p in self.params]

    def slots(self) -> list[tuple[Param, str, int]]:
        """(param, 'topic' or 'data', position) in declaration order; topics count from 1."""
        out, ti, di = [], 1, 0
        for p in self.params:
            if p.indexed:
                out.append((p, "topic", ti))
                ti += 1
            else:
                out.append((p, "data", di))
                di += 1
        return out


@dataclass(frozen=True)
class FunctionSpec:
    selector: str
    name: str
    signature: str
    args: tuple[Param, ...] = field(default_factory=tuple)

    def __post_init__(self):
        for a in self.args:
            if a.type not in SUPPORTED_CALL_TYPES:
                raise ValueError(f"function {self.name}: unsupported argument type {a.type!r}")


@dataclass(frozen=True)
class Stream:
    stream_id: str
    network: str
    contract: str
    from_block: int
    table_prefix: str


@dataclass(frozen=True)
class Signal:
    signal_id: int
    network: str
    signaled_at_us: int
    rollback_timestamp: int | None
    rollback_block: int | None

    @property
    def effective(self) -> bool:
        """A signal with no saved timestamp (null or 0) retracts nothing."""
        return self.rollback_timestamp not in (None, 0)


def _collect_small(df, what: str):
    rows = df.limit(MAX_CONTROL_ROWS + 1).collect()
    if len(rows) > MAX_CONTROL_ROWS:
        raise ValueError(f"{what} has more than {MAX_CONTROL_ROWS} rows; it is not a control table")
    return rows


# Control tables read in this process, keyed by session, path and file state, so
# jobs that run one after another read each control table once.
_control_cache: dict = {}


def _file_state(path: str):
    try:
        st = os.stat(path)
        return (st.st_size, st.st_mtime_ns)
    except OSError:
        return None


def _control_rows(spark: SparkSession, root: str, name: str, shape):
    path = table_path(root, name)
    state = _file_state(path)
    key = (spark.sparkContext.applicationId, path, name, shape.__name__)
    if state is not None and key in _control_cache and _control_cache[key][0] == state:
        return _control_cache[key][1]
    rows = _collect_small(shape(read_table(spark, root, name)), name)
    if state is not None:
        _control_cache[key] = (state, rows)
    return rows


def event_specs_from_rows(rows) -> list[EventSpec]:
    """Specs in table order; the first spec of a topic wins routing."""
    specs, seen = [], set()
    for r in rows:
        topic = r["topic0"]
        if topic in seen:
            continue
        seen.add(topic)
        params = tuple(Param(p["name"], p["type"], bool(p["indexed"])) for p in (r["params"] or []))
        specs.append(EventSpec(r["event_name"], topic, r["signature"], params))
    return specs


def _by_event_name(df):
    return df.orderBy("event_name")


def _by_selector(df):
    return df.orderBy("selector")


def _as_is(df):
    return df


def load_event_specs(spark: SparkSession, root: str, names: list[str] | None = None) -> list[EventSpec]:
    specs = event_specs_from_rows(_control_rows(spark, root, "event_specs", _by_event_name))
    if names is not None:
        specs = [s for s in specs if s.name in names]
    return specs


def load_function_specs(spark: SparkSession, root: str) -> list[FunctionSpec]:
    out = []
    for r in _control_rows(spark, root, "function_specs", _by_selector):
        args = tuple(Param(a["name"], a["type"]) for a in (r["args"] or []))
        out.append(FunctionSpec(r["selector"].lower(), r["function_name"], r["signature"], args))
    return out


def load_streams(spark: SparkSession, root: str) -> dict[str, Stream]:
    out = {}
    for r in _control_rows(spark, root, "watched_contracts", _as_is):
        out[r["stream_id"]] = Stream(
            r["stream_id"], r["network"], r["contract"].lower(), int(r["from_block"]), r["table_prefix"]
        )
    return out


def load_stream(spark: SparkSession, root: str, stream_id: str) -> Stream:
    streams = load_streams(spark, root)
    if stream_id not in streams:
        raise KeyError(f"no watched stream {stream_id!r}")
    return streams[stream_id]


def _signal_rows(df):
    return df.select(
        "signal_id", "network", F.unix_micros("signaled_at").alias("us"), "rollback_timestamp", "rollback_block"
    ).orderBy("us", "signal_id")


def load_signals(spark: SparkSession, root: str, network: str | None = None) -> list[Signal]:
    """Fork signals of one network (all when None), in announcement order."""
    return [
        Signal(int(r["signal_id"]), r["network"], int(r["us"]), r["rollback_timestamp"], r["rollback_block"])
        for r in _control_rows(spark, root, "fork_signals", _signal_rows)
        if network is None or r["network"] == network
    ]
