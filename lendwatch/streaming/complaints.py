"""The complaint feed as a stream.

Two continuous jobs keep the processed table and the monthly counts up to
date as new feed files land in the source folder. Each keeps its progress in
a checkpoint folder, so a stopped query restarts where it left off without
loss or duplicates:

* ingest appends processed rows through the file sink, whose commit log
  makes each micro-batch visible exactly once. The table thus holds every
  version of a complaint, and its readers reduce it to the newest ones;
* monthly counts keep one state row per month with no watermark -- state
  is bounded by the calendar, and complaints arriving years late still
  update their month -- and each micro-batch replaces the small result
  table whole.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from lendwatch.operators.upsert import latest_versions
from lendwatch.plans import etl
from lendwatch.sources.sinks import file_system, replace_table


def _as_stream_path(spark: SparkSession, source: str) -> str:
    """The file source watches folders or globs; a single file becomes a
    one-name glob so it can be watched too."""
    fs, p, _ = file_system(spark, source)
    if fs.exists(p) and fs.getFileStatus(p).isFile():
        parent, _, name = source.rstrip("/").rpartition("/")
        return f"{parent}/{{{name}}}"
    return source


def complaint_stream(spark: SparkSession, source: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The raw feed files under ``source`` (a folder, a glob or a file) as a
    stream; files are taken in arrival order."""
    schema = spark.read.parquet(source).schema
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(_as_stream_path(spark, source))


def _trigger(writer, available_now: bool):
    return writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")


def start_ingest(spark: SparkSession, source: str, table: str, checkpoint: str, available_now: bool = True,
                 max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Append the processed form of every new feed row to ``table``."""
    processed = etl.complaints_processed(complaint_stream(spark, source, max_files_per_trigger))
    writer = processed.writeStream.format("parquet").outputMode("append").option(
        "checkpointLocation", checkpoint).option("path", table)
    return _trigger(writer, available_now).start()


def start_monthly_counts(spark: SparkSession, source: str, table: str, checkpoint: str, available_now: bool = True,
                         max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Keep ``table`` equal to the monthly complaint counts of all rows so far."""
    processed = etl.complaints_processed(complaint_stream(spark, source, max_files_per_trigger))
    counts = etl.fact_complaints_monthly(processed)

    def publish(batch: DataFrame, _batch_id: int) -> None:
        replace_table(batch, table)

    writer = counts.writeStream.outputMode("complete").foreachBatch(publish).option("checkpointLocation", checkpoint)
    return _trigger(writer, available_now).start()


def read_current(spark: SparkSession, table: str) -> DataFrame:
    """The newest version of every complaint that :func:`start_ingest` has
    appended to ``table`` so far, whatever order the versions came in."""
    return latest_versions(spark.read.parquet(table))


def run_to_end(query: StreamingQuery) -> None:
    """Wait for an available-now query to finish; re-raise its error."""
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(str(query.exception()))
