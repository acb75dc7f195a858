"""Writing event tables: month partitions sorted by block, JSON lines, empty tables from specs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tokenlake.functions import columns as C
from tokenlake.sources.config import METADATA_COLUMNS, EventSpec, snake_case

META_TYPES = {
    "block_number": T.LongType(),
    "transaction_hash": T.StringType(),
    "contract": T.StringType(),
    "log_index": T.IntegerType(),
    "timestamp": T.TimestampType(),
}


def event_table_name(prefix: str, event_name: str) -> str:
    return f"{prefix}_{snake_case(event_name)}"


def event_table_schema(spec: EventSpec) -> T.StructType:
    """Metadata columns, then one text column per parameter, then ``sign``."""
    fields = [T.StructField(c, META_TYPES[c]) for c in METADATA_COLUMNS]
    fields += [T.StructField(name, T.StringType()) for name in spec.column_names()]
    fields.append(T.StructField("sign", T.ByteType()))
    return T.StructType(fields)


def with_month(df: DataFrame, ts: str = "timestamp") -> DataFrame:
    return df.withColumn("yyyymm", C.month_key(F.col(ts)))


def write_monthly(df: DataFrame, path: str, sort: list[str], mode: str = "append", tables: str | None = None) -> None:
    """Write partitioned by ``yyyymm``, rows sorted by ``sort`` within each month, zstd parquet.

    Rows are range-partitioned on (month, sort keys) first, so each task
    writes one contiguous block range of a month and files carry tight
    min/max statistics for block predicates. With ``tables``, every value of
    that column gets a table of its own, ``<path>/<column>=<value>``, in the same pass.
    """
    out = with_month(df) if "yyyymm" not in df.columns else df
    folders = [tables, "yyyymm"] if tables else ["yyyymm"]
    out = out.repartitionByRange(*folders, *sort).sortWithinPartitions(*folders, *sort)
    out.write.mode(mode).option("compression", "zstd").partitionBy(*folders).parquet(path)


def create_empty_table(spark: SparkSession, path: str, schema: T.StructType) -> None:
    """Create a month-partitioned parquet table at ``path`` if it does not exist yet.

    One file without rows, in the partition for rows without a month, carries
    the schema, so the table can be read before anything is added to it.
    """
    first = spark.createDataFrame([], schema).coalesce(1)
    first.write.mode("ignore").parquet(f"{path}/yyyymm=__HIVE_DEFAULT_PARTITION__")


def read_event_table(spark: SparkSession, path: str, spec: EventSpec) -> DataFrame:
    full = T.StructType(list(event_table_schema(spec).fields) + [T.StructField("yyyymm", T.IntegerType())])
    return spark.read.schema(full).parquet(path)


def to_json_lines(df: DataFrame, columns: list[str]) -> DataFrame:
    """One JSON object per row, keys in ``columns`` order, no white space."""
    return df.withColumn("json", F.to_json(F.struct(*[F.col(c) for c in columns])))
