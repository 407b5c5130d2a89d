"""Physical layouts: range-partitioned tables, clustered copies and compaction.

Range partitions are folders named by range (``partition_name=orders_2018``). A
time-window query adds the names of the overlapping ranges as a partition filter,
because Spark cannot derive a folder filter from a timestamp predicate by itself.
"""

from __future__ import annotations

import datetime as dt
import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

UTC = dt.timezone.utc


@dataclass(frozen=True)
class TimeRange:
    """A named half-open range [start, end) of UTC instants."""

    name: str
    start: dt.datetime
    end: dt.datetime


# The order table's ranges; anything outside them goes to the default partition.
ORDER_RANGES = [
    TimeRange("orders_2016_2017", dt.datetime(2016, 1, 1, tzinfo=UTC), dt.datetime(2018, 1, 1, tzinfo=UTC)),
    TimeRange("orders_2018", dt.datetime(2018, 1, 1, tzinfo=UTC), dt.datetime(2019, 1, 1, tzinfo=UTC)),
    TimeRange("orders_2026", dt.datetime(2026, 1, 1, tzinfo=UTC), dt.datetime(2027, 1, 1, tzinfo=UTC)),
]
DEFAULT_PARTITION = "orders_default"


def range_name(col: str, ranges: list[TimeRange], default: str) -> F.Column:
    """The name of the first range holding the value, else the default name."""
    expr = None
    c = F.col(col)
    for r in ranges:
        cond = (c >= F.lit(r.start)) & (c < F.lit(r.end))
        expr = F.when(cond, F.lit(r.name)) if expr is None else expr.when(cond, F.lit(r.name))
    return expr.otherwise(F.lit(default)) if expr is not None else F.lit(default)


def lookup_options(columns: list[str]) -> dict[str, str]:
    """Write options that add a Bloom filter of these columns to every Parquet row group.

    Ids that are spread over all files defeat minimum and maximum statistics; with the filters, a
    lookup of one id reads the row groups that hold it and very few others.
    """
    return {f"parquet.bloom.filter.enabled#{c}": "true" for c in columns}


def range_partition_write(df: DataFrame, col: str, path: str, ranges=ORDER_RANGES, default=DEFAULT_PARTITION,
                          column: str = "partition_name", lookup: list[str] | None = None) -> DataFrame:
    """Write ``df`` into one folder per range; return the table as written (partition readable).

    The columns in ``lookup`` get Bloom filters.
    """
    routed = df.withColumn(column, range_name(col, ranges, default))
    # No shuffle: each task writes one file per range it holds, so a range holding most
    # rows is still written by every task in parallel.
    routed.write.options(**lookup_options(lookup or [])).partitionBy(column).parquet(path)
    return df.sparkSession.read.parquet(path)


def partition_counts(spark: SparkSession, written: DataFrame, ranges=ORDER_RANGES, default=DEFAULT_PARTITION,
                     column: str = "partition_name") -> DataFrame:
    """Rows per partition, listing every range and the default even when empty."""
    names = spark.createDataFrame([(r.name,) for r in ranges] + [(default,)], f"{column} string")
    counts = written.groupBy(column).agg(F.count(F.lit(1)).alias("rows"))
    return F.broadcast(names).join(counts, column, "left").select(
        column, F.coalesce("rows", F.lit(0)).cast("long").alias("rows")
    )


def overlapping_partitions(lo: dt.datetime, hi: dt.datetime, ranges=ORDER_RANGES,
                           default=DEFAULT_PARTITION) -> list[str]:
    """Ranges overlapping [lo, hi), plus the default when the ranges do not cover it all."""
    names = [r.name for r in ranges if r.start < hi and lo < r.end]
    covered = sorted((max(r.start, lo), min(r.end, hi)) for r in ranges if r.start < hi and lo < r.end)
    cursor, gap = lo, False
    for start, end in covered:
        if start > cursor:
            gap = True
        cursor = max(cursor, end)
    if cursor < hi or not covered:
        gap = True
    return names + ([default] if gap else [])


def window_filter(col: str, lo: dt.datetime, hi: dt.datetime, ranges=ORDER_RANGES, default=DEFAULT_PARTITION,
                  column: str = "partition_name") -> F.Column:
    """Timestamp window plus the partition names that can hold it, so the scan prunes folders."""
    c = F.col(col)
    parts = overlapping_partitions(lo, hi, ranges, default)
    return (c >= F.lit(lo)) & (c < F.lit(hi)) & F.col(column).isin(parts)


def clustered_write(df: DataFrame, path: str, group: str, sort: list[str], partitions: int | None = None,
                    lookup: list[str] | None = None) -> None:
    """Write a copy grouped into one folder per ``group`` value and sorted by ``sort`` inside it.

    Range partitioning on (group, *sort) splits a large group over many tasks, and each
    written file covers a narrow sorted range, so min/max statistics skip files for
    equality-then-range filters. The columns in ``lookup`` get Bloom filters, for equality. The group value is kept as a data column as well, so
    NULL and empty values survive the round trip.
    """
    key = f"{group}_dir"
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    (
        df.withColumn(key, F.col(group))
        .repartitionByRange(n, F.col(key).asc_nulls_first(), *[F.col(s).asc_nulls_first() for s in sort])
        # The writer wants rows ordered by the folder column; any other leading column makes it sort anew.
        .sortWithinPartitions(key, *sort)
        .write.options(**lookup_options(lookup or [])).partitionBy(key)
        .parquet(path)
    )


def file_count(spark: SparkSession, path: str) -> int:
    """Number of data files under a table folder."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    it = fs.listFiles(p, True)
    n = 0
    while it.hasNext():
        name = it.next().getPath().getName()
        if not name.startswith(("_", ".")):
            n += 1
    return n


def compact_and_analyze(spark: SparkSession, source: str, target: str, target_file_bytes: int = 128 << 20,
                        table_name: str | None = None) -> DataFrame:
    """Rewrite a table into files of about ``target_file_bytes`` and record planner statistics.

    The rows are carried over unchanged. Statistics (row count, per-column min/max,
    distinct and null counts) are stored in the catalog by ``ANALYZE TABLE``, where the
    cost-based optimiser finds them. A ``table_name`` that exists is pointed to the new files.
    """
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(source)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    size = fs.getContentSummary(p).getLength()
    files = max(1, -(-size // target_file_bytes))
    spark.read.parquet(source).coalesce(int(files)).write.parquet(target)
    name = table_name or f"compacted_{uuid.uuid4().hex[:12]}"
    if spark.catalog.tableExists(name):
        spark.sql(f"ALTER TABLE {name} SET LOCATION '{target}'")
        spark.catalog.refreshTable(name)
    else:
        spark.sql(f"CREATE TABLE {name} USING parquet LOCATION '{target}'")
    spark.sql(f"ANALYZE TABLE {name} COMPUTE STATISTICS FOR ALL COLUMNS")
    return spark.table(name)
