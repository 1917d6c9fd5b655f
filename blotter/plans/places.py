"""Where incidents happen: distance from the police station and hot spots."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.functions.text import normalize
from blotter.operators import profile
from blotter.operators.lookup import bounded_broadcast
from blotter.plans.sql import norm
from blotter.session import shared_dir
from blotter.sources.tables import read_districts, read_incidents

EARTH_RADIUS_M = 6_371_000
BAND_M = 500
# Cells of a map grid per degree.
CELLS_PER_DEGREE = 500


def known_place(x: Column, y: Column) -> Column:
    """Whether longitude and latitude name a place; 0, 0 stands for unknown."""
    return F.coalesce(x.between(-180, 180) & y.between(-90, 90) & ~((x == 0) & (y == 0)), F.lit(False))


def distance_m(x1: Column, y1: Column, x2: Column, y2: Column) -> Column:
    """Great-circle distance in metres; null if either place is unknown."""
    across = F.pow(F.sin(F.radians(x2 - x1) / 2), 2) * F.cos(F.radians(y1)) * F.cos(F.radians(y2))
    half_chord = F.sqrt(F.pow(F.sin(F.radians(y2 - y1) / 2), 2) + across)
    return F.when(known_place(x1, y1) & known_place(x2, y2),
                  2 * EARTH_RADIUS_M * F.asin(F.least(F.lit(1.0), half_chord)))


def category_by_station_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per category and 500 m band of distance from the district's station.

    A district with several stations counts the nearest.  The band is null
    where no station matches or a place is unknown."""
    stations = (read_districts(spark, data_dir).groupBy(normalize("district").alias("_district"))
                .agg(F.collect_list(F.struct("x", "y")).alias("stations")))
    rows = read_incidents(spark, data_dir).select(
        normalize("category").alias("category"), normalize("district").alias("district"), "x", "y")
    nearest = F.array_min(F.transform("stations", lambda s: distance_m(F.col("x"), F.col("y"), s["x"], s["y"])))
    banded = (rows.join(bounded_broadcast(stations), F.col("district") == F.col("_district"), "left")
              .select("category", F.floor(nearest / BAND_M).cast("int").alias("band")))
    return profile.crosstab_share(banded, "band", "category").select("category", "band", "n", "share")


def _known_sql(t: str) -> str:
    return f"{t}.x BETWEEN -180 AND 180 AND {t}.y BETWEEN -90 AND 90 AND NOT ({t}.x = 0 AND {t}.y = 0)"


CATEGORY_BY_STATION_DISTANCE_SQL = f"""
WITH r AS (SELECT row_number() OVER () AS id, {norm('category')} AS category, {norm('district')} AS district, x, y
           FROM incident_reports),
s AS (SELECT {norm('district')} AS district, x, y FROM districts),
d AS (SELECT r.id, min(2 * {EARTH_RADIUS_M} * asin(sqrt(pow(sin(radians(s.y - r.y) / 2), 2)
        + cos(radians(r.y)) * cos(radians(s.y)) * pow(sin(radians(s.x - r.x) / 2), 2)))) AS distance
      FROM r JOIN s USING (district) WHERE {_known_sql('r')} AND {_known_sql('s')} GROUP BY r.id),
t AS (SELECT category, CAST(floor(distance / {BAND_M}) AS INTEGER) AS band, count(*) AS n
      FROM r LEFT JOIN d USING (id) GROUP BY ALL)
SELECT category, band, n, n / sum(n) OVER (PARTITION BY category) AS share FROM t
"""


def incident_hot_spots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map cells with the Getis-Ord Gi* score of their 3 x 3 neighbourhood.

    Each cell sends its count to its nine neighbours, so the work grows with
    the cells.  Only their number, mean and deviation reach the driver."""
    def cell(c: str) -> Column:
        return F.floor(F.round(c, 6).cast("decimal(9,6)") * CELLS_PER_DEGREE).cast("int")

    shared_dir(spark)
    cells = (read_incidents(spark, data_dir).where(known_place(F.col("x"), F.col("y")))
             .groupBy(cell("x").alias("cell_x"), cell("y").alias("cell_y")).agg(F.count(F.lit(1)).alias("n"))
             .checkpoint(eager=True))
    total, mean, deviation = cells.agg(F.count("n"), F.avg("n"), F.stddev_pop("n")).first()
    steps = F.array(*[F.struct(F.lit(i).alias("dx"), F.lit(j).alias("dy")) for i in (-1, 0, 1) for j in (-1, 0, 1)])
    own = (F.col("dx") == 0) & (F.col("dy") == 0)
    blocks = (cells.select("*", F.inline(steps))
              .groupBy((F.col("cell_x") + F.col("dx")).alias("cell_x"), (F.col("cell_y") + F.col("dy")).alias("cell_y"))
              .agg(F.sum(F.when(own, F.col("n"))).alias("n"), F.sum("n").alias("block_n"), F.count("n").alias("w"))
              .where("n is not null"))
    spread = F.lit(deviation) * F.sqrt((total * F.col("w") - F.col("w") * F.col("w")) / F.lit(max(total - 1, 1)))
    return blocks.select("cell_x", "cell_y", "n", "block_n",
                         F.try_divide(F.col("block_n") - F.lit(mean) * F.col("w"), spread).alias("z"))


def _cell_sql(c: str) -> str:
    return f"CAST(floor(CAST(round({c}, 6) AS DECIMAL(9, 6)) * {CELLS_PER_DEGREE}) AS INTEGER)"


INCIDENT_HOT_SPOTS_SQL = f"""
WITH c AS (SELECT {_cell_sql('x')} AS cell_x, {_cell_sql('y')} AS cell_y, count(*) AS n
           FROM incident_reports r WHERE {_known_sql('r')} GROUP BY ALL),
a AS (SELECT count(*) AS total, avg(n) AS m, stddev_pop(n) AS s FROM c),
b AS (SELECT c.cell_x, c.cell_y, c.n, sum(o.n) AS block_n, count(*) AS w FROM c JOIN c o
      ON abs(o.cell_x - c.cell_x) <= 1 AND abs(o.cell_y - c.cell_y) <= 1 GROUP BY ALL)
SELECT cell_x, cell_y, n, CAST(block_n AS BIGINT) AS block_n,
       CASE WHEN total > w AND s > 0 THEN (block_n - m * w) / (s * sqrt((total * w - w * w) / (total - 1))) END AS z
FROM b, a
"""
