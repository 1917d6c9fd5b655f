"""Streaming versions of ingest, category counts, hourly windows, copy
removal and the current-report upsert.

Each ``start_*`` function takes a streaming DataFrame (or a source
folder), an output folder and a checkpoint folder, starts the query and
returns the ``StreamingQuery``; a matching ``read_*`` function returns the
current result from the output folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from blotter.functions.text import normalize
from blotter.sources.drops import DROP_SCHEMA, classify_lines
from blotter.sources.tables import INCIDENT_COLUMNS
from blotter.streaming.changelog import batch_writer, latest_by_key, read_changelog

LINE_SCHEMA = T.StructType([
    T.StructField("file_name", T.StringType(), False),
    T.StructField("line_no", T.LongType(), False),
    T.StructField("line", T.StringType(), False),
])


def _start(stream: DataFrame, writer, checkpoint: str, available_now: bool,
           update: bool = False) -> StreamingQuery:
    w = stream.writeStream.foreachBatch(writer).option("checkpointLocation", checkpoint)
    if update:
        w = w.outputMode("update")
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime="10 seconds")
    return w.start()


def line_stream(spark: SparkSession, source_dir: str, files_per_batch: int = 1) -> DataFrame:
    """Drop lines arriving as Parquet files (file_name, line_no, line), one
    or more whole files per micro-batch."""
    return (spark.readStream.schema(LINE_SCHEMA).option("maxFilesPerTrigger", files_per_batch)
            .parquet(source_dir))


def start_drop_ingest(spark: SparkSession, source_dir: str, output_dir: str, checkpoint: str,
                      available_now: bool = True, files_per_batch: int = 8) -> StreamingQuery:
    """Parse arriving drop lines; append good rows to ``records`` and bad
    lines to ``quarantine`` below ``output_dir``."""
    fields = DROP_SCHEMA.fieldNames()

    def write(batch: DataFrame, batch_id: int) -> None:
        classified = classify_lines(batch).persist()
        try:
            classified.filter(F.col("status") == "good").select(*fields) \
                .write.mode("overwrite").parquet(f"{output_dir}/records/batch={batch_id}")
            classified.filter(F.col("status") == "bad").select("file_name", "line_no", "line", "reason") \
                .write.mode("overwrite").parquet(f"{output_dir}/quarantine/batch={batch_id}")
        finally:
            classified.unpersist()

    return _start(line_stream(spark, source_dir, files_per_batch), write, checkpoint, available_now)


def read_drop_ingest(spark: SparkSession, output_dir: str) -> tuple[DataFrame, DataFrame]:
    """(good records, quarantined lines) written so far."""
    good = read_changelog(spark, f"{output_dir}/records").drop("batch")
    bad = read_changelog(spark, f"{output_dir}/quarantine").drop("batch")
    return good, bad


def report_stream(spark: SparkSession, source_dir: str, schema: T.StructType,
                  files_per_batch: int | None = 1, bytes_per_batch: int | None = None) -> DataFrame:
    """Incident rows arriving as Parquet files in arrival order.

    A micro-batch takes ``files_per_batch`` files or, without that, as many as
    ``bytes_per_batch`` allows.  With neither it takes all files there are."""
    reader = spark.readStream.schema(schema)
    if files_per_batch is None and bytes_per_batch is not None:
        reader = reader.option("maxBytesPerTrigger", bytes_per_batch)
    if files_per_batch is not None:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(source_dir)


def start_category_counts(stream: DataFrame, output_dir: str, checkpoint: str,
                          available_now: bool = True) -> StreamingQuery:
    """Running rows per normalised category; each batch writes the groups it changed."""
    counts = stream.groupBy(normalize("category").alias("category")).agg(F.count(F.lit(1)).alias("n"))
    return _start(counts, batch_writer(output_dir), checkpoint, available_now, update=True)


def read_category_counts(spark: SparkSession, output_dir: str) -> DataFrame:
    return latest_by_key(read_changelog(spark, output_dir), ["category"])


# An occurrence time after all others, which closes every window before it.
END_OF_STREAM = "9999-01-01"


def write_end_marks(spark: SparkSession, folder: str, marks: int) -> None:
    """Add ``marks`` end marks to a folder that ``start_hourly_windows`` watches.

    The folder needs a file before the stream starts; no marks at all will do."""
    (spark.range(marks).select(F.lit(END_OF_STREAM).cast("timestamp_ntz").alias("occurred_at"))
     .write.mode("append").parquet(folder))


def start_hourly_windows(stream: DataFrame, output_dir: str, checkpoint: str, ends_dir: str,
                         lateness: str = "24 hours", available_now: bool = True) -> StreamingQuery:
    """Rows per (one-hour window of occurrence, normalised district).

    The watermark trails the largest occurrence time seen by ``lateness``.  A
    window is written once, when the watermark passes its end; rows arriving
    later than that are not counted.  The last windows of a stream that has
    ended stay open until an end mark arrives in ``ends_dir``.

    A watermark needs an instant, so the clock times are read as UTC.  The
    session's time zone, where an hour can be missing or repeated, plays no part.
    """
    ends = (stream.sparkSession.readStream.schema("occurred_at timestamp_ntz").parquet(ends_dir)
            .select("occurred_at", F.lit(None).cast("string").alias("district")))
    events = (stream.select("occurred_at", "district").unionByName(ends).filter(F.col("occurred_at").isNotNull())
              .withColumn("event_time", F.concat(F.col("occurred_at").cast("string"), F.lit("Z")).cast("timestamp"))
              .withWatermark("event_time", lateness))
    counts = (events.groupBy(F.window("event_time", "1 hour").alias("w"),
                             normalize("district").alias("district"))
              .agg(F.count(F.lit(1)).alias("n"))
              .select(F.expr("timestamp_ntz'1970-01-01' + make_dt_interval(0, 0, 0, unix_seconds(w.start))")
                      .alias("window_start"), "district", "n"))
    return _start(counts, batch_writer(output_dir), checkpoint, available_now)


def read_hourly_windows(spark: SparkSession, output_dir: str) -> DataFrame:
    return read_changelog(spark, output_dir).drop("batch")


def start_dedup(stream: DataFrame, output_dir: str, checkpoint: str,
                available_now: bool = True) -> StreamingQuery:
    """Pass each distinct row on once; the state remembers rows already seen."""
    first = stream.dropDuplicates(INCIDENT_COLUMNS)
    return _start(first, batch_writer(output_dir), checkpoint, available_now)


def read_dedup(spark: SparkSession, output_dir: str) -> DataFrame:
    return read_changelog(spark, output_dir).drop("batch")


def start_current_reports(stream: DataFrame, output_dir: str, checkpoint: str,
                          available_now: bool = True) -> StreamingQuery:
    """Upsert each report's latest receipt: the state keeps the current
    version per report_id and each batch writes the reports it changed."""
    others = [c for c in INCIDENT_COLUMNS if c not in ("report_id", "reported_at")]
    latest = stream.groupBy("report_id").agg(
        F.max(F.struct("reported_at", *others)).alias("v"))
    rows = latest.select("report_id", *[F.col(f"v.{c}").alias(c) for c in others],
                         F.col("v.reported_at").alias("reported_at"))
    return _start(rows, batch_writer(output_dir), checkpoint, available_now, update=True)


def read_current_reports(spark: SparkSession, output_dir: str) -> DataFrame:
    current = latest_by_key(read_changelog(spark, output_dir), ["report_id"])
    return current.select(*INCIDENT_COLUMNS)
