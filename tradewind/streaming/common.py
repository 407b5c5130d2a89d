"""Shared pieces of the streaming jobs: sources and table merges keyed by micro-batch."""

from __future__ import annotations

import json
import os

from pyspark.sql import Column, DataFrame, SparkSession

from tradewind.sources import snapshots
from tradewind.sources.parts import write_parts
from tradewind.sources.raw import RAW_SCHEMAS


def read_export_stream(spark: SparkSession, path: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the Parquet files of one export with its declared schema.

    ``path`` is a folder of Parquet files (new files are picked up as they land) or a
    single file.
    """
    reader = spark.readStream.schema(RAW_SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if path.endswith(".parquet") and not _is_dir(spark, path):
        folder, file = os.path.split(path)
        return reader.option("pathGlobFilter", file).parquet(folder)
    return reader.parquet(path)


def _is_dir(spark: SparkSession, path: str) -> bool:
    fs, p = snapshots._fs(spark, path)
    return fs.exists(p) and fs.getFileStatus(p).isDirectory()


def current_or_empty(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """The published version of a streamed table, or an empty one before the first batch."""
    version = snapshots.published_version(spark, path)
    if version is None:
        return spark.createDataFrame([], schema)
    return spark.read.parquet(snapshots.version_path(path, version))


def stream_id(spark: SparkSession, checkpoint: str) -> str:
    """The id that Spark gave the stream when it began its checkpoint."""
    return json.loads(spark.read.text(f"{checkpoint}/metadata").first()[0])["id"]


def _batches(spark: SparkSession, path: str, stream: str) -> list[tuple[int, int]]:
    """(batch, table version) of every micro-batch of a stream that was written, published or not."""
    fs, p = snapshots._fs(spark, f"{path}/_batches/{stream}")
    names = [s.getPath().getName() for s in fs.listStatus(p)] if fs.exists(p) else []
    return [tuple(map(int, n.split("-"))) for n in names]


def require_own_table(spark: SparkSession, path: str, checkpoint: str) -> None:
    """Refuse to add a new stream's results to a table that another stream filled.

    For aggregates kept in stream state: a new checkpoint starts without the rows that the
    stored results stand for.
    """
    if snapshots.published_version(spark, path) is not None and not _batches(spark, path, stream_id(spark, checkpoint)):
        raise ValueError(f"{path} holds the results of another stream; resume with its checkpoint or use a new table")


def publish_batch(spark: SparkSession, df: DataFrame, path: str, checkpoint: str, batch_id: int, part: Column | None = None) -> bool:
    """Write and publish the table version of one micro-batch, once; with ``part``, only the parts in ``df`` change.

    A batch is known by its stream and number, so a replay is skipped (returns False) while
    another stream's batch of the same number is not. The note of the batch is written before
    the version is published: after a stop in between, the replay finds it unpublished and
    writes the batch again.
    """
    stream, published = stream_id(spark, checkpoint), snapshots._versions(spark, path, "_published")
    if any(batch == batch_id and version in published for batch, version in _batches(spark, path, stream)):
        return False
    if part is None:
        version, content = snapshots.next_version(spark, path), ""
        df.write.parquet(snapshots.version_path(path, version))
    else:
        version, content = write_parts(df, path, part)
    fs, note = snapshots._fs(spark, f"{path}/_batches/{stream}/{batch_id}-{version}")
    fs.create(note, True).close()
    snapshots.publish(spark, path, version, content)
    return True
