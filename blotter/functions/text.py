"""Text cleaning used before any counting or encoding."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def normalize(c: Column | str) -> Column:
    """Clean one text value the way every report is cleaned.

    Remove every double quote, collapse each run of white space to one
    space, trim, upper-case the first character of every space-separated
    word and lower-case the rest, then turn every ``'Of '`` into ``'of '``
    (a final ``Of`` stays).  Null stays null and empty stays empty, so the
    function is idempotent and ignores stored case and spacing.
    """
    col = F.col(c) if isinstance(c, str) else c
    no_quotes = F.replace(col, F.lit('"'), F.lit(""))
    spaced = F.trim(F.regexp_replace(no_quotes, r"(?U)\s+", " "))
    return F.replace(F.initcap(spaced), F.lit("Of "), F.lit("of "))


def streets(address: Column | str) -> Column:
    """The streets an address credits.

    An intersection (``A St / B Av``) credits its first two parts, trimmed;
    any further part is ignored.  An address without ``/`` credits itself.
    """
    col = F.col(address) if isinstance(address, str) else address
    parts = F.slice(F.split(col, "/"), 1, 2)
    return F.when(col.contains("/"), F.transform(parts, lambda s: F.trim(s))).otherwise(
        F.array(col))


def itemset_label(items: Column | str) -> Column:
    """Canonical text of an itemset: items sorted and joined by ``', '``."""
    col = F.col(items) if isinstance(items, str) else items
    return F.array_join(F.array_sort(col), ", ")
