"""Arithmetic and classing expressions."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def safe_div(numerator: Column, denominator: Column) -> Column:
    """``numerator / denominator`` as a double; NULL when the denominator is 0 or NULL."""
    return F.when(denominator != 0, numerator.cast("double") / denominator.cast("double"))


def row_sum(cols: Sequence[Column]) -> Column:
    """Sum across columns with NULL counted as 0, so all-NULL gives 0."""
    total = F.lit(0.0)
    for c in cols:
        total = total + F.coalesce(c.cast("double"), F.lit(0.0))
    return total


def classify_breaks(col: Column, breaks: Sequence[float]) -> Column:
    """Class 1 below the first break, k+1 in ``[breaks[k-1], breaks[k])``, last class at or above the
    last break. Bands include their lower break; NULL stays NULL."""
    expr = F.when(col < breaks[0], F.lit(1))
    for i in range(1, len(breaks)):
        expr = expr.when(col < breaks[i], F.lit(i + 1))
    return expr.when(col >= breaks[-1], F.lit(len(breaks) + 1))


def power_of_ten_class(col: Column) -> Column:
    """``floor(log10(col))`` for positive values (1-9 give 0, 10-99 give 1); otherwise NULL."""
    return F.when(col > 0, F.floor(F.log10(col.cast("double"))).cast("int"))


def label_order(col: Column, levels: Sequence[str]) -> Column:
    """Display position of a label among ``levels`` (1-based); NULL for an unlisted label."""
    pos = F.array_position(F.array(*[F.lit(v) for v in levels]), col)
    return F.when(pos > 0, pos)


def format_count(col: Column) -> Column:
    """Whole number with thousands separators, e.g. ``62,000,000``."""
    return F.format_number(col, 0)


def format_percent(col: Column, digits: int = 0) -> Column:
    """A share as a percentage text, halves rounded to even, e.g. ``-55%``."""
    scaled = F.bround(col * 100, digits)
    text = scaled.cast("long").cast("string") if digits == 0 else F.format_number(scaled, digits)
    return F.concat(text, F.lit("%"))


def format_dollars(col: Column) -> Column:
    """Money with a dollar sign and cents, e.g. ``$12.50``."""
    return F.concat(F.lit("$"), F.format_number(col, 2))
