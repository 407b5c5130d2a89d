"""Versioned tables published atomically: readers see a whole version or none of it.

A table lives at ``<path>/v=<n>/`` (one folder per version, several tables when a
version is a group). A version becomes visible only when an empty marker file
``<path>/_published/<n>`` appears; creating that one small file is the atomic switch.
Readers take the highest published version, so an unpublished or failed write is never
read and the previous version stays readable throughout.

File system calls go through Hadoop's FileSystem API, so the same code works on local
disks, HDFS and object stores.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


class KeyNotUniqueError(RuntimeError):
    """A refreshed table breaks its declared key; the previous version stays published."""


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def _versions(spark: SparkSession, path: str, sub: str) -> list[int]:
    fs, p = _fs(spark, f"{path}/{sub}")
    if not fs.exists(p):
        return []
    out = []
    for status in fs.listStatus(p):
        name = status.getPath().getName()
        name = name[2:] if name.startswith("v=") else name
        if name.isdigit():
            out.append(int(name))
    return sorted(out)


def published_version(spark: SparkSession, path: str) -> int | None:
    """The version readers see, or None when nothing was published."""
    versions = _versions(spark, path, "_published")
    return versions[-1] if versions else None


def next_version(spark: SparkSession, path: str) -> int:
    """A version number above every written (published or not) version."""
    written = _versions(spark, path, "")
    published = _versions(spark, path, "_published")
    return max(written + published + [0]) + 1


def version_path(path: str, version: int, table: str | None = None) -> str:
    """Folder of one version (and one table of it)."""
    base = f"{path}/v={version}"
    return f"{base}/{table}" if table else base


def publish(spark: SparkSession, path: str, version: int, content: str = "") -> None:
    """Make ``version`` the one readers see by creating its marker, which appears with all its ``content``."""
    fs, p = _fs(spark, f"{path}/_published/{version}")
    fs.mkdirs(p.getParent())
    if not content:
        fs.create(p, False).close()
        return
    written = _fs(spark, f"{path}/_published/_{version}-{uuid.uuid4().hex[:12]}")[1]
    out = fs.create(written, False)
    out.write(bytearray(content.encode()))
    out.close()
    if fs.exists(p) or not fs.rename(written, p):
        raise FileExistsError(f"version {version} of {path} was published by another run")


def read_published(spark: SparkSession, path: str, table: str | None = None) -> DataFrame:
    """The version readers see, as a DataFrame."""
    version = published_version(spark, path)
    if version is None:
        raise FileNotFoundError(f"no published version under {path}")
    return spark.read.parquet(version_path(path, version, table))


def assert_unique(df: DataFrame, key: list[str]) -> None:
    """Raise when any key value occurs twice; one aggregate, combined map-side."""
    dup = df.groupBy(*key).agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > 1)
    if not dup.isEmpty():
        raise KeyNotUniqueError(f"key {key} is not unique")


def assert_unique_all(tables: dict[str, DataFrame], keys: dict[str, list[list[str]]]) -> None:
    """Check several keys of several tables in one job; raise naming the first broken one."""
    checks = []
    for name, key_list in keys.items():
        for key in key_list:
            dup = (
                tables[name].groupBy(*key).agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > 1)
                .agg(F.count(F.lit(1)).alias("broken"))
                .select(F.lit(f"{name}({', '.join(key)})").alias("key"), "broken")
            )
            checks.append(dup)
    if not checks:
        return
    union = checks[0]
    for c in checks[1:]:
        union = union.unionByName(c)
    broken = union.where(F.col("broken") > 0).collect()
    if broken:
        raise KeyNotUniqueError(f"key {broken[0]['key']} is not unique")


def write_version(df: DataFrame, path: str, version: int, table: str | None = None, partition_by=None) -> str:
    """Write ``df`` into an unpublished version folder (which must not exist yet)."""
    out = version_path(path, version, table)
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(out)
    return out


def publish_table(spark: SparkSession, df: DataFrame, path: str, key: list[str] | None = None) -> DataFrame:
    """Write ``df`` as a new version, check its key on the written files, then publish it.

    On a key violation the new version stays unpublished and the error is raised.
    """
    version = next_version(spark, path)
    out = write_version(df, path, version)
    written = spark.read.parquet(out)
    if key:
        assert_unique(written, key)
    publish(spark, path, version)
    return written


def publish_tables(spark: SparkSession, tables: dict[str, DataFrame], path: str,
                   keys: dict[str, list[list[str]]] | None = None, base_version: int | None = None) -> dict[str, DataFrame]:
    """Write several tables into one new version and publish them together (all or nothing).

    ``keys`` lists the keys of each table, which are checked on the written rows. Tables missing
    from ``tables`` are carried over from ``base_version`` unchanged.
    """
    version = next_version(spark, path)
    written = {}
    for name, df in tables.items():
        written[name] = spark.read.parquet(write_version(df, path, version, name))
    assert_unique_all(written, keys or {})
    if base_version is not None:
        fs, base = _fs(spark, version_path(path, base_version))
        for status in fs.listStatus(base):
            name = status.getPath().getName()
            if name not in written and status.isDirectory():
                written[name] = spark.read.parquet(status.getPath().toString())
                written[name].write.parquet(version_path(path, version, name))
                written[name] = spark.read.parquet(version_path(path, version, name))
    publish(spark, path, version)
    return written
