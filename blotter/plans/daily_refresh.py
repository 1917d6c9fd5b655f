"""Counts of current reports by day, district and category, kept up to date.

The counts are a table that each run changes only where new drop files say so.
Three folders lie below the output folder:

* ``versions``: the report versions that won in each run, with their cell;
* ``counts``: the cells of every day that a run changed;
* ``runs``: the finished runs and the drop files that they applied.

A run adds to all three and writes to ``runs`` last.  What an unfinished run left
behind is never read, so a stopped run is simply started again."""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.functions.text import normalize
from blotter.session import scratch_path
from blotter.sources.drops import parse_drop_lines
from blotter.sources.tables import read_incidents, read_report_lines

CELL = ["day", "district", "category"]
ORDER = "struct<drop:boolean,at:timestamp_ntz,date:string,file_name:string,line_no:bigint>"
VERSIONS = f"report_id bigint, place {ORDER}, day date, district string, category string"
COUNTS = "day date, district string, category string, n bigint"
RUNS = "run string, file_name string"


def _latest(rows: DataFrame, *place) -> DataFrame:
    """The last version of each report and its cell.  Drops follow the history."""
    names = "drop", "at", "date", "file_name", "line_no"
    order = F.struct(*[c.alias(name) for c, name in zip(place, names)]).cast(ORDER)
    cell = F.struct(F.to_date("occurred_at").alias("day"), normalize("district").alias("district"),
                    normalize("category").alias("category"))
    return (rows.select("report_id", F.struct(order.alias("place"), cell.alias("cell")).alias("version"))
            .groupBy("report_id").agg(F.max("version").alias("v")).select("report_id", "v.place", "v.cell.*"))


def _history_versions(history: DataFrame) -> DataFrame:
    none = F.lit(None)
    return _latest(history, F.lit(False), F.col("reported_at").cast("timestamp_ntz"), none, none, none)


def _drop_versions(good: DataFrame) -> DataFrame:
    date = F.regexp_extract("file_name", r"drop_(\d{8})", 1)
    return _latest(good, F.lit(True), F.lit(None), date, F.col("file_name"), F.col("line_no"))


class DailyCounts:
    """The stored counts below ``folder``."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark, self.folder = spark, folder

    def _stored(self, name: str, schema: str) -> DataFrame:
        """All rows of finished runs, with their ``run``."""
        runs = [r.run for r in self._runs().select("run").distinct().collect()]  # one row for each run
        if not runs:
            return self.spark.createDataFrame([], f"{schema}, run string")
        rows = self.spark.read.schema(f"{schema}, run string").parquet(f"{self.folder}/{name}")
        return rows.where(F.col("run").isin(runs))

    def _runs(self) -> DataFrame:
        try:
            return self.spark.read.schema(RUNS).parquet(f"{self.folder}/runs")
        except AnalysisException as missing:
            if missing.getCondition() != "PATH_NOT_FOUND":
                raise
            return self.spark.createDataFrame([], RUNS)

    def _write(self, rows: DataFrame, name: str) -> None:
        rows.write.mode("append").parquet(f"{self.folder}/{name}")

    def _latest_cells(self) -> DataFrame:
        """The cells of each day as the last run that changed the day left them."""
        cells = self._stored("counts", COUNTS)
        days = cells.groupBy("day").agg(F.max("run").alias("last")).withColumnRenamed("day", "_day")
        return cells.join(days, F.col("day").eqNullSafe(F.col("_day")) & (F.col("run") == F.col("last"))).select(*CELL, "n")

    def table(self) -> DataFrame:
        """The current counts.  Cells without a report are absent."""
        return self._latest_cells().where("n > 0")

    def _apply(self, new: DataFrame, files: DataFrame) -> None:
        """Let new versions replace older ones and record ``files`` as applied."""
        run = f"{self._runs().select('run').distinct().count():08d}-{uuid.uuid4().hex}"
        new = new.checkpoint(eager=True)
        low, high = new.agg(F.min("report_id"), F.max("report_id")).first()
        stored = self._stored("versions", VERSIONS).where(F.col("report_id").between(low, high))
        before = (stored.join(new.select("report_id"), "report_id", "left_semi").groupBy("report_id")
                  .agg(F.max(F.struct("place", F.struct(*CELL).alias("cell"))).alias("old")))
        won = new.join(before, "report_id", "left").where("old is null or place > old.place").checkpoint(eager=True)
        # Sorted by report, so that a later run reads only what its reports can be in.
        self._write(won.drop("old").repartitionByRange("report_id").sortWithinPartitions("report_id"), f"versions/run={run}")
        changes = won.select(*CELL, F.lit(1).alias("n")).union(
            won.where("old is not null").select("old.cell.*", F.lit(-1))).groupBy(*CELL).agg(F.sum("n").alias("n")).where("n != 0")
        days = changes.select(F.col("day").alias("_day")).distinct()
        kept = self._latest_cells().join(days, F.col("day").eqNullSafe(F.col("_day")), "left_semi")
        self._write(kept.union(changes).groupBy(*CELL).agg(F.sum("n").alias("n")), f"counts/run={run}")
        self._write(files.select(F.lit(run).alias("run"), "file_name").coalesce(1), "runs")

    def refresh(self, history: DataFrame, lines: DataFrame) -> DataFrame:
        """Apply the drop files that no finished run has applied.

        The first run also counts the history, which is not read again later.  A
        file is known by its name."""
        if self._runs().isEmpty():
            self._apply(_history_versions(history), self.spark.createDataFrame([(None,)], "file_name string"))
        new = lines.join(self._runs().where("file_name is not null").select("file_name").distinct(), "file_name", "left_anti")
        files = new.select("file_name").distinct()
        if not files.isEmpty():
            good, _ = parse_drop_lines(new)
            self._apply(_drop_versions(good), files)
        return self.table()


def run_daily_counts(spark: SparkSession, input_dir: str, output_dir: str) -> DataFrame:
    """Bring the counts in ``output_dir`` up to date with the drops of ``input_dir``."""
    return DailyCounts(spark, output_dir).refresh(read_incidents(spark, input_dir), read_report_lines(spark, input_dir))


def daily_counts_refresh_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The counts after the history and all drop files, from an empty folder."""
    return run_daily_counts(spark, data_dir, scratch_path(spark, "daily-counts"))
