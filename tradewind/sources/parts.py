"""Tables in parts, such as months or hash buckets, of which a change rewrites only those it touches.

A version holds the rows of changed parts only, in one folder per part. Its marker lists, for
every part, the folder with its latest rows; so readers see a change at once and whole, and the
files of all other parts stay where they are.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tradewind.sources import snapshots

PART = "_part"
BUCKETS = 16


def part_folders(spark: SparkSession, path: str) -> dict[str, str]:
    """The folder of each part's latest rows, below ``path``; empty before anything is published."""
    version = snapshots.published_version(spark, path)
    if version is None:
        return {}
    fs, marker = snapshots._fs(spark, f"{path}/_published/{version}")
    stream = fs.open(marker)
    try:
        lines = spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8").splitlines()
    finally:
        stream.close()
    return {folder.split(f"{PART}=", 1)[1]: folder for folder in lines if folder}


def write_parts(df: DataFrame, path: str, part: Column) -> tuple[int, str]:
    """Write the rows of some parts as a new, unpublished version; returns it and its marker's content.

    ``part`` gives each row's part, a number or a short text. The rows must be all that these
    parts hold from now on. Large parts are written by several tasks, small ones by one.
    """
    spark = df.sparkSession
    current = part_folders(spark, path)
    version = snapshots.next_version(spark, path)
    df.withColumn(PART, part.cast("string")).hint("rebalance", PART).write.partitionBy(PART).parquet(f"{path}/v={version}")
    fs, written = snapshots._fs(spark, f"{path}/v={version}")
    for status in fs.listStatus(written):
        name = status.getPath().getName()
        if status.isDirectory() and name.startswith(f"{PART}="):
            current[name.split("=", 1)[1]] = f"v={version}/{name}"
    return version, "\n".join(current[p] for p in sorted(current))


def publish_parts(df: DataFrame, path: str, part: Column) -> None:
    """Replace the parts that ``df`` has rows of; all others stay as they are."""
    version, content = write_parts(df, path, part)
    snapshots.publish(df.sparkSession, path, version, content)


def read_parts(spark: SparkSession, path: str, schema: T.StructType | str, only: Iterable[str] | None = None) -> DataFrame:
    """The table's rows; with ``only``, those of these parts, whose files alone are read."""
    folders = part_folders(spark, path)
    chosen = [folders[p] for p in (folders if only is None else sorted(set(only) & set(folders)))]
    if not chosen:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(*(f"{path}/{folder}" for folder in chosen))


def bucket(key: str, buckets: int = BUCKETS) -> Column:
    """The hash bucket of a key, as the name of a part."""
    return F.pmod(F.xxhash64(key), F.lit(buckets)).cast("string")


def touched(changes: DataFrame, part: Column) -> list[str]:
    """The parts that some rows belong to; no more than the table has."""
    return [r[0] for r in changes.select(part.alias("part")).distinct().collect()]
