"""How the backlog of unresolved reports develops from month to month."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from blotter.functions.calendar import epoch_micros
from blotter.functions.text import normalize
from blotter.plans.sql import norm
from blotter.sinks.tables import write_table
from blotter.sources.tables import read_incidents

DAY_US = 86_400_000_000.0

CASE_BACKLOG_SQL = f"""
WITH v AS (SELECT DISTINCT report_id, reported_at, {norm('resolution')} AS r, {norm('category')} AS c FROM incident_reports),
m AS (SELECT unnest(generate_series((SELECT date_trunc('month', min(reported_at)) FROM v),
                                    (SELECT max(reported_at) FROM v), INTERVAL 1 MONTH)) AS month),
s AS (SELECT month, report_id, c, r, min(reported_at) OVER (PARTITION BY month, report_id) AS first_at
      FROM m JOIN v ON reported_at < month + INTERVAL 1 MONTH
      QUALIFY row_number() OVER (PARTITION BY month, report_id
                                 ORDER BY reported_at DESC, r DESC NULLS LAST, c DESC NULLS LAST) = 1),
o AS (SELECT *, coalesce(r, 'None') = 'None' AS open,
             epoch_us(month + INTERVAL 1 MONTH) - epoch_us(first_at) AS age FROM s)
SELECT CAST(month AS DATE) AS month, c AS category, count(*) AS reports, count(*) FILTER (open) AS unresolved,
       CAST(sum(age) FILTER (open) AS DOUBLE) / nullif(count(*) FILTER (open), 0) / 86400000000.0 AS mean_age
FROM o GROUP BY month, c
"""


def case_backlog(reports: DataFrame) -> DataFrame:
    """``(month, category, reports, unresolved, mean_age)`` at each month's end.

    A report counts in the category of the latest version received by then, and is
    unresolved if that has no resolution or ``None``.  ``mean_age`` is in days from a
    report's first receipt.  Of versions received at once, the greatest resolution and
    then category counts, null being the lowest.

    A report only adds a row for each month in which its state changed.  What it adds
    to one category it takes from the one before, and running totals of these changes
    give every month, so reports aren't repeated for the months they stay open."""
    version = F.struct("reported_at", normalize("resolution").alias("resolution"), normalize("category").alias("category"))
    month = F.make_date(F.year("reported_at"), F.month("reported_at"), F.lit(1))
    states = reports.groupBy("report_id", month.alias("month")).agg(
        F.max(version).alias("state"), F.min(epoch_micros("reported_at")).alias("first"))
    # A report has at most one row a month.
    of_report = Window.partitionBy("report_id").orderBy("month")
    is_open = F.coalesce(F.col("state.resolution"), F.lit("None")) == "None"
    held = states.select("month", F.lead("month").over(of_report).alias("until"), F.col("state.category").alias("category"),
                         is_open.cast("long").alias("open"), F.first("first").over(of_report).cast("decimal(20,0)").alias("first"))
    changes = held.select("category", "open", "first", F.inline(F.array(
        F.struct("month", F.lit(1).cast("long").alias("sign")), F.struct(F.col("until").alias("month"), F.lit(-1).cast("long").alias("sign")))))
    monthly = changes.where("month is not null").groupBy("category", "month").agg(
        F.sum("sign").alias("reports"), F.sum(F.col("sign") * F.col("open")).alias("unresolved"),
        F.sum(F.when(F.col("open") == 1, F.col("first") * F.col("sign")).otherwise(0)).alias("firsts"))
    # From here on there is at most one row for each category and month.
    of_category = Window.partitionBy("category").orderBy("month")
    totals = monthly.select("category", "month", *[F.sum(c).over(of_category).alias(c) for c in ("reports", "unresolved", "firsts")],
                            F.lead("month").over(of_category).alias("next"))
    last = monthly.groupBy().agg(F.max("month").alias("last"))
    until = F.coalesce(F.add_months("next", -1), "last")
    every = totals.where("reports > 0").join(F.broadcast(last)).select(  # one row
        F.explode(F.sequence("month", until, F.expr("interval 1 month"))).alias("month"), "category", "reports", "unresolved", "firsts")
    age = F.col("unresolved") * epoch_micros(F.add_months("month", 1)).cast("decimal(20,0)") - F.col("firsts")
    return every.select("month", "category", "reports", "unresolved",
                        F.try_divide(age.cast("double"), F.col("unresolved").cast("double")).alias("age")).select(
        "month", "category", "reports", "unresolved", (F.col("age") / DAY_US).alias("mean_age"))


def case_backlog_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The monthly backlog of the incident history."""
    return case_backlog(read_incidents(spark, data_dir))


def run_case_backlog(spark: SparkSession, input_dir: str, output_dir: str) -> DataFrame:
    """Write the backlog of ``input_dir`` to ``output_dir/case_backlog``."""
    write_table(case_backlog_job(spark, input_dir), f"{output_dir}/case_backlog")
    return spark.read.parquet(f"{output_dir}/case_backlog")
