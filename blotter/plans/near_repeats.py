"""Whether incidents close in place also come close in time (near repeats)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.functions.text import normalize
from blotter.operators.nearness import close_pairs
from blotter.plans.places import known_place
from blotter.session import shared_dir
from blotter.sinks.tables import write_table
from blotter.sources.tables import read_incidents

NEAR_M = 200
SOON_US = 14 * 24 * 3600 * 1_000_000


def near_repeats(reports: DataFrame) -> DataFrame:
    """Per category, the pairs of incidents that are near, soon, and both.

    ``expected`` is the number of pairs that would be both if place and time had
    nothing to do with each other, and ``ratio`` how many times as many there
    are.  Rows that repeat a report's category, time and place count once, and
    two incidents of one report are no pair."""
    shared_dir(reports.sparkSession)
    micros = F.expr("timestampdiff(MICROSECOND, timestamp_ntz'1970-01-01 00:00:00', cast(occurred_at as timestamp_ntz))")
    incidents = (reports.where(F.col("occurred_at").isNotNull() & known_place(F.col("x"), F.col("y")))
                 .select("report_id", normalize("category").alias("category"), micros.alias("t"),
                         # -0.0 and 0.0 are one place.
                         (F.col("x") + F.lit(0.0)).alias("x"), (F.col("y") + F.lit(0.0)).alias("y"))
                 .distinct().checkpoint(eager=True))
    several = incidents.groupBy("category", "report_id").count().where("count > 1").select(
        F.col("category").alias("_category"), F.col("report_id").alias("report"))
    own = incidents.join(several, F.col("category").eqNullSafe(F.col("_category")) & (F.col("report_id") == F.col("report")))
    rows = incidents.select("category", F.lit(None).cast("long").alias("report"), "x", "y", "t").union(
        own.select("category", "report", "x", "y", "t"))
    # A measure that ignores place or time has all its points in one.
    zero, now = F.lit(0.0), F.lit(0).cast("long")
    measures = F.inline(F.array(*[F.struct(F.lit(name).alias("measure"), x.alias("x"), y.alias("y"), t.alias("t")) for
                                  name, x, y, t in (("pairs", zero, zero, now), ("near", F.col("x"), F.col("y"), now),
                                                    ("soon", zero, zero, F.col("t")), ("both", F.col("x"), F.col("y"), F.col("t")))]))
    points = rows.select("category", "report", measures).withColumn("n", F.lit(1).cast("long"))
    pairs = close_pairs(points, ["measure", "category", "report"], NEAR_M, SOON_US)
    # What the incidents of single reports make up is no pair.
    signed = F.when(F.col("report").isNull(), F.col("pairs")).otherwise(-F.col("pairs"))
    counts = pairs.groupBy("category").agg(*[
        F.coalesce(F.sum(F.when(F.col("measure") == m, signed)), F.lit(0)).alias(c) for m, c in (
            ("pairs", "pairs"), ("near", "near_pairs"), ("soon", "soon_pairs"), ("both", "both_pairs"))])
    sizes = incidents.groupBy(F.col("category").alias("_category")).agg(F.count("*").alias("incidents"))
    expected = F.try_divide(F.col("near_pairs").cast("double") * F.col("soon_pairs"), F.col("pairs").cast("double"))
    return (counts.join(sizes, F.col("category").eqNullSafe(F.col("_category")))
            .select("category", "incidents", "pairs", "near_pairs", "soon_pairs", "both_pairs", expected.alias("expected"))
            .withColumn("ratio", F.try_divide(F.col("both_pairs").cast("double"), F.col("expected"))))


def near_repeat_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The near repeats of the incident history."""
    return near_repeats(read_incidents(spark, data_dir))


def run_near_repeats(spark: SparkSession, input_dir: str, output_dir: str) -> DataFrame:
    """Write the near repeats of ``input_dir`` to ``output_dir/near_repeats``."""
    write_table(near_repeat_job(spark, input_dir), f"{output_dir}/near_repeats")
    return spark.read.parquet(f"{output_dir}/near_repeats")
