"""Districts and places of reports, filled in from others at the same address."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.functions.text import normalize
from blotter.operators.lookup import bounded_broadcast
from blotter.plans.places import known_place
from blotter.plans.sql import norm
from blotter.sinks.tables import write_table
from blotter.sources.tables import read_districts, read_incidents

REPORT_REPAIR_SQL = f"""
WITH r AS (SELECT report_id, reported_at, {norm('district')} AS d, nullif({norm('address')}, '') AS a, x, y,
                  coalesce({norm('district')} IN (SELECT {norm('district')} FROM districts), false) AS good_d,
                  coalesce(x BETWEEN -180 AND 180 AND y BETWEEN -90 AND 90 AND NOT (x = 0 AND y = 0), false) AS good_p
           FROM incident_reports),
bd AS (SELECT a, d AS new_d FROM r WHERE good_d AND a IS NOT NULL GROUP BY a, d
       QUALIFY row_number() OVER (PARTITION BY a ORDER BY count(*) DESC, d) = 1),
bp AS (SELECT a, x AS new_x, y AS new_y FROM r WHERE good_p AND a IS NOT NULL GROUP BY a, x, y
       QUALIFY row_number() OVER (PARTITION BY a ORDER BY count(*) DESC, x, y) = 1),
f AS (SELECT *, NOT good_d AND new_d IS NOT NULL AS fd, NOT good_p AND new_x IS NOT NULL AS fp
      FROM r LEFT JOIN bd USING (a) LEFT JOIN bp USING (a))
SELECT report_id, reported_at, CASE WHEN fd THEN new_d ELSE d END AS district,
       CASE WHEN fp THEN new_x ELSE x END AS x, CASE WHEN fp THEN new_y ELSE y END AS y,
       list_filter([CASE WHEN fd THEN 'district' END, CASE WHEN fp THEN 'place' END], lambda v: v IS NOT NULL) AS filled,
       (good_d OR fd) AND (good_p OR fp) AS complete
FROM f
"""


def repair_reports(reports: DataFrame, districts: DataFrame) -> DataFrame:
    """``reports`` with their districts normalised and, where the district isn't
    listed or the place isn't known, replaced by what most rows with the same
    normalised address have.  Ties go to the lowest value.

    Added are ``filled``, a sorted list of what was replaced (``district``,
    ``place``), and ``complete``, whether both are good now.  Rows without an
    address, or whose address has no good value, keep theirs."""
    listed = districts.select(normalize("district").alias("district"), F.lit(True).alias("_listed")).where(
        "district is not null").distinct()
    rows = (reports.withColumns({"district": normalize("district"), "_address": normalize("address")})
            .join(bounded_broadcast(listed), "district", "left").select(
                *reports.columns, "_address", F.col("_listed").isNotNull().alias("_district"), known_place(F.col("x"), F.col("y")).alias("_place")))
    # Values are counted before an address's counts meet, so a busy address is a few rows.
    counts = rows.where("_address != '' and (_district or _place)").groupBy(
        "_address", F.when(F.col("_district"), F.col("district")).alias("d"),
        F.when(F.col("_place"), F.struct("x", "y")).alias("p")).agg(F.count("*").alias("n"))
    each = counts.select("_address", "n", F.inline(F.array(
        F.struct("d", F.lit(None).cast("struct<x:double,y:double>").alias("p")), F.struct(F.lit(None).cast("string").alias("d"), "p"))))
    totals = each.where("d is not null or p is not null").groupBy("_address", "d", "p").agg(F.sum("n").alias("n"))
    usual = totals.groupBy("_address").agg(
        F.min(F.when(F.col("d").isNotNull(), F.struct(-F.col("n"), "d")))["d"].alias("_d"),
        F.min(F.when(F.col("p").isNotNull(), F.struct(-F.col("n"), "p")))["p"].alias("_p"))
    # Only rows that lack something are looked up; the others, and those without an address, don't move.
    lacking = (F.coalesce(F.col("_address"), F.lit("")) != "") & ~(F.col("_district") & F.col("_place"))
    looked_up = rows.where(lacking).join(usual, "_address", "left").select(*rows.columns, "_d", "_p")
    other = rows.where(~lacking).select("*", F.lit(None).cast("string").alias("_d"), F.lit(None).cast("struct<x:double,y:double>").alias("_p"))
    new_district, new_place = ~F.col("_district") & F.col("_d").isNotNull(), ~F.col("_place") & F.col("_p").isNotNull()
    return looked_up.union(other).withColumns({
        "district": F.when(new_district, F.col("_d")).otherwise(F.col("district")),
        "x": F.when(new_place, F.col("_p.x")).otherwise(F.col("x")), "y": F.when(new_place, F.col("_p.y")).otherwise(F.col("y")),
        "filled": F.array_compact(F.array(F.when(new_district, "district"), F.when(new_place, "place"))),
        "complete": (F.col("_district") | new_district) & (F.col("_place") | new_place),
    }).select(*reports.columns, "filled", "complete")


def report_repair_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every row of the incident history with its repaired district and place."""
    return repair_reports(read_incidents(spark, data_dir), read_districts(spark, data_dir)).select(
        "report_id", "reported_at", "district", "x", "y", "filled", "complete")


def run_report_repair(spark: SparkSession, input_dir: str, output_dir: str) -> DataFrame:
    """Write the repaired reports, with all their columns, to ``output_dir/repaired``."""
    write_table(repair_reports(read_incidents(spark, input_dir), read_districts(spark, input_dir)), f"{output_dir}/repaired")
    return spark.read.parquet(f"{output_dir}/repaired")
