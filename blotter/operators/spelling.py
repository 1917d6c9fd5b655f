"""Pairs of words that are one typing slip apart.

A slip inserts, deletes or replaces one character, or swaps two neighbours.
Two words that are one slip apart become equal when at most one character is
taken out of each, so every word is indexed under itself and all its forms with
one character less.  Which characters were taken out then tells a slip from two
changes, and no word is ever compared with all others."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def digits(word: Column | str) -> Column:
    """The digits 0-9 of a text, in order."""
    return F.regexp_replace(word, "[^0-9]", "")


def _without(word: str, at: str) -> Column:
    """The word without its ``at``-th character; all of it at 0."""
    c, i = F.col(word), F.col(at)
    return F.when(i == 0, c).otherwise(F.concat(c.substr(F.lit(1), i - 1), c.substr(i + 1, F.length(c))))


def _indexed(words: DataFrame, word: str, at: str) -> DataFrame:
    # One row per form before the form is made, so a long word's forms never stand in memory together.
    forms = words.select(word, digits(word).alias("_digits"), F.explode(F.sequence(F.lit(0), F.length(word))).alias(at))
    return forms.select(word, at, F.xxhash64("_digits", _without(word, at)).alias("_form"))


def one_slip_pairs(words: DataFrame, known: DataFrame) -> DataFrame:
    """``(word, match)``: each of ``words(word)`` with the ``known(match)`` one
    slip away that have the same digits in the same order.

    Both hold distinct values that aren't null, and no value is in both."""
    pairs = _indexed(words, "word", "_at").join(_indexed(known, "match", "_match_at"), "_form")
    a, b = F.col("_at"), F.col("_match_at")
    swapped = (F.abs(a - b) == 1) & (F.col("word").substr(a, F.lit(1)) == F.col("match").substr(b, F.lit(1)))
    # The forms are compared again, as different ones can share a hash.
    return pairs.where(((a == 0) | (b == 0) | (a == b) | swapped) & (_without("word", "_at") == _without("match", "_match_at"))
                       & (digits("word") == digits("match"))).select("word", "match").distinct()
