"""Parse raw daily CSV drop lines into typed incident records.

A drop file holds a header and ten comma-separated fields per record.
Fields that hold a comma or a quote are enclosed in double quotes with
inner quotes doubled.  Lines arrive as a table (file_name, line_no, line),
so parsing is a per-row projection built from Spark string functions: it
runs inside whole-stage code generation, keeps file and line numbers, and
splits the good lines from the quarantined ones in the same pass.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Header line of every drop file, and the order of its ten fields.
DROP_HEADER = "occurred_at,category,descript,day_of_week,district,resolution,address,x,y,report_id"
DROP_FIELDS = DROP_HEADER.split(",")

DROP_SCHEMA = T.StructType([
    T.StructField("file_name", T.StringType(), False),
    T.StructField("line_no", T.LongType(), False),
    T.StructField("occurred_at", T.TimestampNTZType(), True),
    T.StructField("category", T.StringType(), True),
    T.StructField("descript", T.StringType(), True),
    T.StructField("day_of_week", T.StringType(), True),
    T.StructField("district", T.StringType(), True),
    T.StructField("resolution", T.StringType(), True),
    T.StructField("address", T.StringType(), True),
    T.StructField("x", T.DoubleType(), True),
    T.StructField("y", T.DoubleType(), True),
    T.StructField("report_id", T.LongType(), True),
])

# A comma and the field behind it, in which quoted parts may hold commas.  The
# quantifiers never backtrack, so a line takes time in proportion to its length.
_COMMA_AND_FIELD = r',((?:[^",]++|"[^"]*+")*+)'
_TIMESTAMP = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}$"
_DECIMAL = r"^[+-]?(?:\d+(?:\.\d*)?|\.\d+)$"
_INTEGER = r"^[+-]?\d+$"


def _unquote(field: Column) -> Column:
    quoted = field.startswith('"') & field.endswith('"') & (F.length(field) >= 2)
    inner = F.replace(F.substring(field, 2, F.length(field) - 2), F.lit('""'), F.lit('"'))
    return F.when(quoted, inner).otherwise(field)


def _empty_to_null(field: Column) -> Column:
    return F.when(field == "", F.lit(None).cast("string")).otherwise(field)


def classify_lines(lines: DataFrame) -> DataFrame:
    """Add parse columns to drop lines.

    Returns the input columns plus ``status`` (``'skip'``, ``'good'`` or
    ``'bad'``), ``reason`` for bad lines (``'fields'``, ``'timestamp'`` or
    ``'number'``) and the ten typed fields (null unless good).

    The work is staged so each expensive step runs once per line: strip
    the byte-order mark and carriage return, split once, unquote all
    fields with one ``transform``, then type and check the fields.
    """
    text = F.regexp_replace(F.regexp_replace(F.col("line"), "^\ufeff", ""), "\r$", "")
    stage1 = lines.withColumn("_text", text)
    quotes = F.length("_text") - F.length(F.replace(F.col("_text"), F.lit('"'), F.lit("")))
    parts = F.when(quotes % 2 == 0, F.regexp_extract_all(
        F.concat(F.lit(","), "_text"), F.lit(_COMMA_AND_FIELD), F.lit(1)))
    stage2 = stage1.withColumn("_parts", parts)
    fields = F.transform("_parts", lambda p: _empty_to_null(_unquote(p)))
    stage3 = stage2.withColumn("_fields", fields)

    def field(name: str) -> Column:
        return F.try_element_at(F.col("_fields"), F.lit(DROP_FIELDS.index(name) + 1))

    skip = (F.trim(F.col("_text")) == "") | (F.col("_text") == DROP_HEADER)
    n_fields_ok = F.coalesce(F.size(F.col("_parts")) == len(DROP_FIELDS), F.lit(False))
    ts_raw = field("occurred_at")
    ts = F.when(ts_raw.rlike(_TIMESTAMP), ts_raw.try_cast("timestamp_ntz"))
    x, y, rid = (field("x").try_cast("double"), field("y").try_cast("double"),
                 field("report_id").try_cast("bigint"))
    stage4 = stage3.withColumns({"_skip": skip, "_n_ok": n_fields_ok, "_ts": ts, "_x": x,
                                 "_y": y, "_rid": rid})

    def number_ok(name: str, typed: str, pattern: str) -> Column:
        raw = field(name)
        return raw.isNull() | (raw.rlike(pattern) & F.col(typed).isNotNull())

    ts_ok = ts_raw.isNull() | F.col("_ts").isNotNull()
    nums_ok = (number_ok("x", "_x", _DECIMAL) & number_ok("y", "_y", _DECIMAL)
               & F.col("_rid").isNotNull() & field("report_id").rlike(_INTEGER))
    reason = (F.when(F.col("_skip"), F.lit(None))
              .when(~F.col("_n_ok"), F.lit("fields"))
              .when(~ts_ok, F.lit("timestamp"))
              .when(~nums_ok, F.lit("number")))
    stage5 = stage4.withColumn("reason", reason)
    status = (F.when(F.col("_skip"), F.lit("skip"))
              .when(F.col("reason").isNull(), F.lit("good")).otherwise(F.lit("bad")))
    stage6 = stage5.withColumn("status", status)
    good = F.col("status") == "good"
    typed = {"occurred_at": F.col("_ts"), **{c: field(c) for c in DROP_FIELDS[1:7]},
             "x": F.col("_x"), "y": F.col("_y"), "report_id": F.col("_rid")}
    out = stage6.withColumns({k: F.when(good, v) for k, v in typed.items()})
    out = out.drop("_text", "_parts", "_fields", "_skip", "_n_ok", "_ts", "_x", "_y", "_rid")
    # Emit each parsed line through a one-element inline.  A filter on
    # status is then applied to the parsed row; without this the optimizer
    # pushes it below the projections and substitutes the parse into the
    # condition, repeating the quote-aware split once per field reference.
    return out.select(F.inline(F.array(F.struct(*out.columns))))


def parse_drop_lines(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split drop lines into (good typed records, quarantined lines).

    Blank lines and header lines, wherever they stand, are skipped.  A good
    line splits into exactly ten fields, has an empty or valid
    ``YYYY-MM-DD HH:MM:SS`` time, empty or decimal coordinates and a 64-bit
    integer report number.  Empty fields become null; text is kept exactly
    as written.  Everything else is quarantined with its reason.
    """
    classified = classify_lines(lines)
    good = classified.filter(F.col("status") == "good").select(*DROP_SCHEMA.fieldNames())
    bad = classified.filter(F.col("status") == "bad").select("file_name", "line_no", "line", "reason")
    return good, bad
