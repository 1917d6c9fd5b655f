"""A bounded, reproducible sample of labelled documents for fitting."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Labelled documents that a classifier is fitted on at most.
SAMPLE = 20_000


def labelled_sample(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    sample: int = SAMPLE) -> DataFrame:
    """``(id, text, <label columns>)`` of at most ``sample`` labelled documents.

    The hash of the id decides which, so the choice does not depend on how the
    tables are laid out.  Rows with a null id or a null label are not used."""
    columns = [c for c in labels.columns if c != id_col]
    chosen = (labels.dropna().orderBy(F.xxhash64(id_col), *labels.columns).limit(sample)
              .select(F.col(id_col).alias("id"), *columns))
    texts = docs.select(F.col(id_col).alias("id"), F.coalesce(text_col, F.lit("")).alias("text"))
    return texts.join(F.broadcast(chosen), "id")  # at most ``sample`` narrow rows
