"""The saved text reports and the end-to-end jobs that write them.

Each ``run_*`` function is one entry point: it takes the folder holding
the input tables and an output folder, computes the result with Spark and
writes every report below the output folder.  The matching query function
returns the result rows without writing.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from blotter.functions.calendar import WEEKDAYS, bucket_label, hour_bucket
from blotter.functions.formatting import plain_decimal
from blotter.functions.text import normalize
from blotter.plans import bayes as nb
from blotter.plans import features as feats
from blotter.plans import mining
from blotter.plans import models as M
from blotter.plans.sql import norm
from blotter.session import shared_dir
from blotter.sinks.tables import write_table
from blotter.sinks.text import write_lines
from blotter.sources.tables import read_incidents

PROFILE_REPORTS = ["categories", "days", "districts", "resolutions", "addresses",
                   "hours_1", "hours_2", "hours_3"]
TOP_ADDRESSES = 25


def _profile_counts(df: DataFrame) -> DataFrame:
    """All profile counts from one scan: each row fans out into one key per
    report dimension and a single aggregation counts them."""
    none_s, none_d, none_i = (F.lit(None).cast("string"), F.lit(None).cast("double"),
                              F.lit(None).cast("int"))

    def key(dim, label=none_s, x=none_d, y=none_d, hour=none_i):
        return F.struct(F.lit(dim).alias("dim"), label.alias("label"), x.alias("x"), y.alias("y"),
                        hour.alias("hour"))

    keys = F.array(
        key("categories", normalize("category")), key("districts", normalize("district")),
        key("resolutions", normalize("resolution")), key("days", normalize("day_of_week")),
        key("addresses", normalize("address"), F.col("x"), F.col("y")),
        key("hours", hour=F.hour("occurred_at")))
    return df.select(F.inline(keys)).groupBy("dim", "label", "x", "y", "hour").agg(
        F.count(F.lit(1)).alias("n"))


def incident_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """The eight frequency reports as (report, line, label, n) rows."""
    shared_dir(spark)
    # The reports all read these counts, so the table is scanned and cleaned once.
    counts = _profile_counts(read_incidents(spark, data_dir)).checkpoint(eager=True)
    by_n = Window.partitionBy("dim").orderBy(F.desc("n"), F.asc_nulls_first("label"))
    simple = (counts.filter(F.col("dim").isin("categories", "districts", "resolutions"))
              .select(F.col("dim").alias("report"), F.row_number().over(by_n).alias("line"),
                      "label", "n"))
    days = spark.createDataFrame([(i + 1, d) for i, d in enumerate(WEEKDAYS)], "line int, label string")
    day_counts = counts.filter(F.col("dim") == "days").select("label", "n")
    days = (F.broadcast(days).join(day_counts, "label", "left")
            .select(F.lit("days").alias("report"), "line", "label",
                    F.coalesce("n", F.lit(0)).cast("long").alias("n")))
    order = [F.desc("n"), F.asc_nulls_first("label"), F.asc_nulls_first("x"), F.asc_nulls_first("y")]
    addresses = (counts.filter(F.col("dim") == "addresses").orderBy(*order).limit(TOP_ADDRESSES)
                 .select(F.lit("addresses").alias("report"),
                         F.row_number().over(Window.orderBy(*order)).alias("line"), "label", "n"))
    hours = (counts.filter((F.col("dim") == "hours") & F.col("hour").isNotNull())
             .select("hour", "n", F.explode(F.array(F.lit(1), F.lit(2), F.lit(3))).alias("w"))
             .groupBy("w", hour_bucket("hour", F.col("w")).alias("k")).agg(F.sum("n").alias("n"))
             .select(F.concat(F.lit("hours_"), F.col("w").cast("string")).alias("report"),
                     "k", "w", "n"))
    hours = hours.select("report", F.row_number().over(Window.partitionBy("report").orderBy("k"))
                         .alias("line"), bucket_label("k", F.col("w")).alias("label"),
                         F.col("n").cast("long").alias("n"))
    out = simple.unionByName(days).unionByName(addresses).unionByName(hours)
    return out.select("report", F.col("line").cast("int").alias("line"), "label", "n")


def incident_profile_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows of the eight frequency reports."""
    return incident_profile(spark, data_dir)


def _ranked_sql(report: str, column: str) -> str:
    return f"""SELECT '{report}' AS report, row_number() OVER (ORDER BY count(*) DESC, {norm(column)} NULLS FIRST) AS line,
       {norm(column)} AS label, count(*) AS n FROM incident_reports GROUP BY {norm(column)}"""


def _hours_sql(width: int) -> str:
    return f"""SELECT 'hours_{width}', row_number() OVER (ORDER BY k), (k * {width}) || '~' || ((k + 1) * {width}), count(*)
FROM (SELECT hour(occurred_at) // {width} AS k FROM incident_reports WHERE occurred_at IS NOT NULL) GROUP BY k"""


INCIDENT_PROFILE_SQL = f"""
{_ranked_sql("categories", "category")}
UNION ALL {_ranked_sql("districts", "district")}
UNION ALL {_ranked_sql("resolutions", "resolution")}
UNION ALL SELECT 'days', w.line, w.label, count(r.day) FROM (SELECT unnest({WEEKDAYS}) AS label, unnest(range(1, 8)) AS line) w
  LEFT JOIN (SELECT {norm("day_of_week")} AS day FROM incident_reports) r ON r.day = w.label GROUP BY ALL
UNION ALL SELECT * FROM (SELECT 'addresses', row_number() OVER (ORDER BY n DESC, a NULLS FIRST, x NULLS FIRST, y NULLS FIRST) AS line,
  a, n FROM (SELECT {norm("address")} AS a, x, y, count(*) AS n FROM incident_reports GROUP BY ALL)) WHERE line <= {TOP_ADDRESSES}
UNION ALL {_hours_sql(1)}
UNION ALL {_hours_sql(2)}
UNION ALL {_hours_sql(3)}
"""


def frequency_report_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """The frequency reports as 'label: n' lines."""
    rows = incident_profile(spark, data_dir)
    text = F.concat(F.coalesce("label", F.lit("")), F.lit(": "), F.col("n").cast("string"))
    return rows.select("report", "line", text.alias("text"))


def run_incident_profile(spark: SparkSession, input_dir: str, output_dir: str) -> DataFrame:
    """Write each frequency report as text lines in report order, one folder per report."""
    rows = frequency_report_text(spark, input_dir).persist()
    try:
        for report in PROFILE_REPORTS:
            write_lines(rows.filter(F.col("report") == report), f"{output_dir}/{report}",
                        order_by=["line"])
    finally:
        rows.unpersist()
    return rows


def itemset_lines(large: DataFrame) -> DataFrame:
    """'{a, b, c}: freq' per itemset, items sorted."""
    return large.select(F.concat(F.lit("{"), F.array_join(F.array_sort("items"), ", "), F.lit("}: "),
                                 F.col("freq").cast("string")).alias("text"))


def rule_lines(rules: DataFrame) -> DataFrame:
    """Two lines per rule: 'conf({A}=>{j})=v' and 'interest({A}=>{j})=v'."""
    body = F.concat(F.lit("({"), F.array_join("antecedent", ", "), F.lit("}=>{"), F.col("consequent"),
                    F.lit("})="))
    conf = rules.select(F.lit("conf").alias("kind"),
                        F.concat(F.lit("conf"), body, plain_decimal(F.col("confidence"))).alias("text"))
    intr = rules.select(F.lit("interest").alias("kind"),
                        F.concat(F.lit("interest"), body, plain_decimal(F.col("interest"))).alias("text"))
    return conf.unionByName(intr)


def itemset_report_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Large itemsets as '{a, b, c}: freq' lines."""
    return itemset_lines(mining.large_itemsets(spark, data_dir))


def rule_report_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every rule as a confidence line and an interest line, four decimals."""
    return rule_lines(mining.itemset_rules(spark, data_dir))


def itemset_rules_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-consequent rules from large itemsets: freq, confidence, interest."""
    return mining.itemset_rules(spark, data_dir)


def run_itemset_rules(spark: SparkSession, input_dir: str, output_dir: str) -> DataFrame:
    """Mine the baskets of ``input_dir`` and write ``itemsets``, ``confidence``
    and ``interest`` text outputs below ``output_dir``."""
    sets, n = mining._mined(spark, input_dir)
    sets = sets.persist()
    try:
        large = sets.filter(F.col("size") >= mining.MIN_RULE_SIZE).select("items", "freq")
        rules = mining.patterns.association_rules(sets, n, mining.MIN_RULE_SIZE,
                                                   max_itemsets=mining.ITEMSET_BOUND).persist()
        write_lines(itemset_lines(large), f"{output_dir}/itemsets")
        lines = rule_lines(rules)
        write_lines(lines.filter(F.col("kind") == "conf"), f"{output_dir}/confidence")
        write_lines(lines.filter(F.col("kind") == "interest"), f"{output_dir}/interest")
        write_table(rules, f"{output_dir}/rules")
        rules.unpersist()
    finally:
        sets.unpersist()
    return spark.read.parquet(f"{output_dir}/rules")


def encode_export_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """report_id and the five integer codes of every labelled row."""
    return feats.encode_export(spark, data_dir)


def run_encode_export(spark: SparkSession, input_dir: str, output_dir: str) -> DataFrame:
    """Write the vocabularies, the coded table and both text layouts."""
    coded, vocab = feats.coded_rows(spark, input_dir)
    write_table(vocab, f"{output_dir}/vocabulary")
    codes = coded.select("report_id", *feats.CODE_COLUMNS, "label_code")
    write_table(codes, f"{output_dir}/coded")
    stored = spark.read.parquet(f"{output_dir}/coded")
    csv = stored.select(F.concat_ws(", ", *[F.col(c).cast("string") for c in
                                            feats.CODE_COLUMNS + ["label_code"]]).alias("text"))
    first = stored.select(F.concat(F.col("label_code").cast("string"), F.lit(": "),
                                   F.concat_ws(" ", *[F.col(c).cast("string") for c in feats.CODE_COLUMNS]))
                          .alias("text"))
    write_lines(csv, f"{output_dir}/encoded_csv")
    write_lines(first, f"{output_dir}/encoded_label_first")
    return stored


def prediction_lines(scored: DataFrame, model: str, tree_style: bool) -> DataFrame:
    """Test predictions as text: 'True: actual, predicted' or 'actual: predicted'."""
    test = scored.filter(F.col("split") == "test")
    if tree_style:
        ok = F.when(F.col("label") == F.col("prediction"), F.lit("True")).otherwise(F.lit("False"))
        text = F.concat(ok, F.lit(": "), F.col("label"), F.lit(", "), F.col("prediction"))
    else:
        text = F.concat(F.col("label"), F.lit(": "), F.col("prediction"))
    return test.select(F.lit(model).alias("model"), text.alias("text"))


def prediction_report_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test predictions of the regression, the tree and the forest as text."""
    return (prediction_lines(M.logistic_train_score_job(spark, data_dir), "logistic", False)
            .unionByName(prediction_lines(M.decision_tree_job(spark, data_dir), "tree", True))
            .unionByName(prediction_lines(M.random_forest_job(spark, data_dir), "forest", True)))


def plain_number(x: float) -> str:
    """A float in plain decimal notation without exponent or trailing zeros."""
    return np.format_float_positional(float(x), trim="-")


def _test_error(scored: DataFrame) -> float:
    r = scored.filter(F.col("split") == "test").agg(
        F.avg((~F.col("correct")).cast("double")).alias("e")).first()
    return float(r["e"]) if r["e"] is not None else float("nan")


def metrics_lines(spark: SparkSession, trials: DataFrame, tree_error: float,
                  forest_error: float) -> DataFrame:
    best = trials.filter("best").first()
    rows = [("tuning", 1, f"Best Error Rate = {plain_number(best['error'])}"),
            ("tuning", 2, f"Best RegParam = {plain_number(best['reg_param'])}"),
            ("tuning", 3, f"Best Intercept = {'True' if best['intercept'] else 'False'}"),
            ("tree", 1, f"Test Rate = {plain_number(tree_error)}"),
            ("forest", 1, f"Test Rate = {plain_number(forest_error)}")]
    return spark.createDataFrame(rows, "report string, line int, text string")


def metrics_report_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """The tuning summary and the tree models' test error as text lines."""
    return metrics_lines(spark, M.grid_search(spark, data_dir),
                         _test_error(M.decision_tree_job(spark, data_dir)),
                         _test_error(M.random_forest_job(spark, data_dir)))


def _run_classifier(spark, scored: DataFrame, output_dir: str, model: str, tree_style: bool) -> DataFrame:
    scored = scored.persist()
    try:
        write_table(scored, f"{output_dir}/scored")
        stored = spark.read.parquet(f"{output_dir}/scored")
        write_lines(prediction_lines(stored, model, tree_style), f"{output_dir}/predictions")
        err = _test_error(stored)
        label = "Test Rate" if tree_style else "Test Error Rate"
        spark.createDataFrame([(f"{label} = {plain_number(err)}",)], "text string") \
            .write.mode("overwrite").text(f"{output_dir}/metrics")
        return stored
    finally:
        scored.unpersist()


def run_logistic_train_score(spark: SparkSession, input_dir: str, output_dir: str) -> DataFrame:
    """Train, score and write per-row predictions 'actual: predicted' and the test error."""
    return _run_classifier(spark, M.logistic_train_score_job(spark, input_dir), output_dir,
                           "logistic", False)


def run_decision_tree(spark: SparkSession, input_dir: str, output_dir: str,
                      calendar: bool = True) -> DataFrame:
    """Train the tree, write 'Test Rate = v' and 'True: actual, predicted' lines."""
    scored = (M.decision_tree_job if calendar else M.decision_tree_address_job)(spark, input_dir)
    return _run_classifier(spark, scored, output_dir, "tree", True)


def run_random_forest(spark: SparkSession, input_dir: str, output_dir: str) -> DataFrame:
    """Train the forest, write 'Test Rate = v' and per-row prediction lines."""
    return _run_classifier(spark, M.random_forest_job(spark, input_dir), output_dir, "forest", True)


def run_logistic_grid_search(spark: SparkSession, input_dir: str, output_dir: str) -> DataFrame:
    """Run the grid and write the trials table and the three-line summary."""
    trials = M.grid_search(spark, input_dir)
    write_table(trials, f"{output_dir}/trials")
    best = trials.filter("best").first()
    lines = [f"Best Error Rate = {plain_number(best['error'])}",
             f"Best RegParam = {plain_number(best['reg_param'])}",
             f"Best Intercept = {'True' if best['intercept'] else 'False'}"]
    spark.createDataFrame([(t, i) for i, t in enumerate(lines)], "text string, line int") \
        .coalesce(1).orderBy("line").select("text").write.mode("overwrite").text(f"{output_dir}/summary")
    return trials


def run_naive_bayes(spark: SparkSession, input_dir: str, output_dir: str) -> DataFrame:
    """Fit and score naive Bayes; write per-row results, accuracy and log loss."""
    rows = nb.naive_bayes_job(spark, input_dir)
    write_table(rows, f"{output_dir}/scored")
    stored = spark.read.parquet(f"{output_dir}/scored")
    m = stored.filter(F.col("split") == "test").agg(
        F.count(F.lit(1)).alias("rows"),
        F.avg((F.col("prediction") == F.col("label_code")).cast("double")).alias("accuracy"),
        (-F.sum(F.log("p_true"))).alias("total"), (-F.avg(F.log("p_true"))).alias("mean")).first()
    lines = [f"Accuracy = {plain_number(m['accuracy'])}",
             f"Total Log Loss = {plain_number(m['total'])}",
             f"Mean Log Loss = {plain_number(m['mean'])}"]
    spark.createDataFrame([(t,) for t in lines], "text string").coalesce(1) \
        .write.mode("overwrite").text(f"{output_dir}/metrics")
    return stored
