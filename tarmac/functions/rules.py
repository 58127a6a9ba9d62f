"""Row rules of the cleaning step, as Spark column expressions.

Every rule is a plain ``Column`` so Catalyst can merge it with the other
filters and push the null and range checks down to the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType, IntegralType, StringType

from tarmac.spec import TableSpec

# Names of the cleaning rules, in the order they are checked.
RULE_ORDER = ("year", "missing", "label", "not_positive")


def is_missing(df: DataFrame, column: str) -> Column:
    """True when the value is null, or NaN for a floating-point column."""
    dtype = df.schema[column].dataType
    c = F.col(column)
    if isinstance(dtype, (DoubleType, FloatType)):
        return c.isNull() | F.isnan(c)
    return c.isNull()


def broken_rules(df: DataFrame, spec: TableSpec) -> dict[str, Column]:
    """One expression per rule, true when the row breaks it; never null.

    year          the guard column differs from its value, or is null.
    missing       a required column (label, measures, categories) is null or NaN.
    label         the label is neither 0 nor 1.
    not_positive  a measure is not strictly above 0.

    Each later rule assumes the earlier ones hold, as in :func:`first_broken_rule`.
    """
    rules: dict[str, Column] = {}
    if spec.guard is not None:
        column, value = spec.guard
        rules["year"] = ~F.coalesce(F.col(column) == F.lit(value), F.lit(False))
    else:
        rules["year"] = F.lit(False)
    missing = F.lit(False)
    for column in spec.required:
        missing = missing | is_missing(df, column)
    rules["missing"] = missing
    label = F.col(spec.label)
    rules["label"] = ~F.coalesce((label == 0) | (label == 1), F.lit(False))
    positive = F.lit(True)
    for column in spec.measures:
        positive = positive & (F.col(column) > 0)
    rules["not_positive"] = ~F.coalesce(positive, F.lit(False))
    return rules


def first_broken_rule(df: DataFrame, spec: TableSpec) -> Column:
    """Name of the first rule the row breaks, or null when it passes them all."""
    rules = broken_rules(df, spec)
    expr = None
    for name in RULE_ORDER:
        expr = F.when(rules[name], F.lit(name)) if expr is None else expr.when(rules[name], F.lit(name))
    return expr


def passes_cleaning(df: DataFrame, spec: TableSpec) -> Column:
    """True when the row breaks none of the cleaning rules.

    Written as plain comparisons (a null makes the row fail, as a filter
    treats null as false) so that the guard, the label set and the positive
    checks reach the Parquet scan as pushed filters and can skip row groups.
    """
    keep = F.lit(True)
    if spec.guard is not None:
        column, value = spec.guard
        keep = keep & (F.col(column) == F.lit(value))
    for column in spec.required:
        keep = keep & ~is_missing(df, column)
    keep = keep & F.col(spec.label).isin(0, 1)
    for column in spec.measures:
        keep = keep & (F.col(column) > 0)
    return keep


def as_digits(df: DataFrame, column: str) -> Column:
    """An integral id written as plain decimal digits, never with a fraction.

    Integral columns cast straight to text. Fractional and text columns go
    through a 64-bit integer first, so 10397.0 becomes '10397'; values with a
    real fraction, or that do not parse, become null.
    """
    dtype = df.schema[column].dataType
    c = F.col(column)
    if isinstance(dtype, IntegralType):
        return c.cast("string")
    if isinstance(dtype, StringType):
        c = c.try_cast("double")
    whole = c.try_cast("bigint")
    return F.when(whole.cast("double") == c, whole.cast("string"))


def as_int(df: DataFrame, column: str) -> Column:
    """A calendar or label value as a 32-bit integer; text goes through double."""
    dtype = df.schema[column].dataType
    c = F.col(column)
    if isinstance(dtype, IntegralType):
        return c.cast("int")
    if isinstance(dtype, StringType):
        c = c.try_cast("double")
    return c.try_cast("int")
