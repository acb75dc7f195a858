"""Loading events that arrive as JSON lines into the event tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tokenlake.functions import columns as C
from tokenlake.sources.config import METADATA_COLUMNS, EventSpec
from tokenlake.sources.sinks import event_table_name, read_event_table, write_monthly
from tokenlake.sources.workspace import ensure_checkpoint_dir

# Key of each metadata column in a line.
KEYS = {"block_number": "blockNumber", "transaction_hash": "transactionHash", "contract": "contract", "log_index": "logIndex", "timestamp": "timestamp"}


def _moment(text: Column) -> Column:
    """A time written as ISO-8601 text, in any zone, or as epoch seconds."""
    seconds = F.when(text.rlike(r"^\d+\z"), text).cast("long")
    return F.coalesce(C.block_timestamp(seconds), C.parse_timestamp(text))


def load_json_events(lines: DataFrame, specs: Sequence[EventSpec], prefix: str, out: str) -> DataFrame:
    """Append readable ``lines`` to the event tables under ``out`` and return what these tables hold.

    ``lines`` has event_name and line: a JSON object with the event's parameters under their
    declared names and the metadata under ``KEYS``. Lines that cannot be read are appended
    unchanged to ``<prefix>_quarantine`` with a reason: ``unknown_event``, ``not_json``, or
    ``missing_field`` when a key is absent or holds no usable value.
    """
    ensure_checkpoint_dir(lines.sparkSession)
    found = F.col("found")
    metadata = {
        "block_number": found[KEYS["block_number"]].try_cast("long"),
        "transaction_hash": found[KEYS["transaction_hash"]],
        "contract": F.lower(found[KEYS["contract"]]),
        "log_index": found[KEYS["log_index"]].try_cast("int"),
        "timestamp": _moment(found[KEYS["timestamp"]]),
    }
    wanted = F.create_map(*[x for s in specs for x in (F.lit(s.name), F.array(*[F.lit(p.name) for p in s.params]).cast("array<string>"))])
    rows = lines.select("event_name", "line", F.from_json("line", "map<string,string>").alias("found")).withColumns(metadata)
    complete = F.forall(wanted[F.col("event_name")], lambda name: found[name].isNotNull())
    for name in metadata:
        complete = complete & F.col(name).isNotNull()
    reason = (
        F.when(~F.coalesce(F.col("event_name").isin([s.name for s in specs]), F.lit(False)), "unknown_event")
        .when(found.isNull(), "not_json")
        .when(~complete, "missing_field")
    )
    rows = rows.withColumn("reason", reason).checkpoint()
    rows.where("reason is not null").select("event_name", "line", "reason").write.mode("append").parquet(f"{out}/{prefix}_quarantine")
    tables = None
    for spec in specs:
        path = f"{out}/{event_table_name(prefix, spec.name)}"
        values = [found[p.name].alias(n) for p, n in zip(spec.params, spec.column_names())]
        good = rows.where(F.col("reason").isNull() & (F.col("event_name") == spec.name))
        write_monthly(good.select(*METADATA_COLUMNS, *values, F.lit(1).cast("tinyint").alias("sign")), path, ["block_number", "log_index"])
        args = [x for p, n in zip(spec.params, spec.column_names()) for x in (F.lit(p.snake), F.col(n))]
        table = read_event_table(lines.sparkSession, path, spec).select(
            F.lit(spec.name).alias("event_name"), "block_number", "log_index", "transaction_hash", "contract", "timestamp",
            (F.create_map(*args) if args else F.create_map()).cast("map<string,string>").alias("args"),
        )
        tables = table if tables is None else tables.unionByName(table)
    return tables
