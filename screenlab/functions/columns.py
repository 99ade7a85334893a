"""Column-level helpers shared by every operator.

Column names in screen files contain spaces, parentheses and colons, so every
reference to a column goes through :func:`col`, which quotes the name.

"Missing" has one meaning throughout the library: a null, or a NaN in a
floating-point column.  Sentinel texts such as ``UNKNOWN`` are values.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def quote(name: str) -> str:
    """Backtick-quote a column name for use inside SQL expressions."""
    return "`" + name.replace("`", "``") + "`"


def col(name: str) -> Column:
    """A column reference that is safe for any name (dots, spaces, colons)."""
    return F.col(quote(name))


def field_type(df: DataFrame, name: str) -> T.DataType:
    return df.schema[name].dataType


def is_float_type(dtype: T.DataType) -> bool:
    return isinstance(dtype, (T.DoubleType, T.FloatType))


def is_numeric_type(dtype: T.DataType) -> bool:
    """Integer, decimal and floating types; booleans are not numeric."""
    return isinstance(dtype, T.NumericType)


def is_missing(df: DataFrame, name: str) -> Column:
    """True where the value is null, or NaN in a floating-point column."""
    c = col(name)
    if is_float_type(field_type(df, name)):
        return c.isNull() | F.isnan(c)
    return c.isNull()


def is_present(df: DataFrame, name: str) -> Column:
    return ~is_missing(df, name)


def nan_to_null(c: Column) -> Column:
    """Turn NaN into null so that aggregates skip it the way null is skipped."""
    return F.nanvl(c, F.lit(None).cast("double"))


def clean_double(df: DataFrame, name: str) -> Column:
    """The column as a double with NaN turned into null."""
    c = col(name).cast("double")
    if is_float_type(field_type(df, name)):
        return nan_to_null(c)
    return c


def round_half_even(numerator: Column, denominator: Column, scale: float, decimals: int) -> Column:
    """``round(scale * numerator / denominator, decimals)`` with ties to even.

    The product is formed from the integer counts before dividing, so a value
    that is exactly halfway at the last kept digit is recognised as a tie.  Null when
    the denominator is 0.
    """
    factor = scale * (10 ** decimals)
    share = F.try_divide(F.lit(factor) * numerator.cast("double"), denominator.cast("double"))
    return F.rint(share) / F.lit(float(10**decimals))


def percent(count: Column, total: Column) -> Column:
    """Unrounded ``100 * count / total``; null when total is 0."""
    return F.try_divide(F.lit(100.0) * count.cast("double"), total.cast("double"))


def require_columns(df: DataFrame, names: Iterable[str], what: str = "input") -> None:
    """Fail before any job runs when a required column is absent."""
    absent = [n for n in names if n not in df.columns]
    if absent:
        raise ValueError(f"{what} lacks required column(s): {', '.join(absent)}")


def present_columns(
    df: DataFrame, names: Sequence[str], on_missing: str = "warn", what: str = "input"
) -> list[str]:
    """Filter ``names`` to those present in ``df`` under an absent-name policy.

    ``on_missing`` is ``'raise'`` (fail naming the absent columns), ``'warn'``
    (warn about each and skip it) or ``'skip'`` (skip silently).
    """
    import warnings

    if on_missing not in ("raise", "warn", "skip"):
        raise ValueError(f"on_missing must be 'raise', 'warn' or 'skip', not {on_missing!r}")
    absent = [n for n in names if n not in df.columns]
    if absent and on_missing == "raise":
        raise ValueError(f"{what} lacks column(s): {', '.join(absent)}")
    if on_missing == "warn":
        for n in absent:
            warnings.warn(f"{what} has no column {n!r}; it is skipped", stacklevel=3)
    return [n for n in names if n in df.columns]


def string_columns(df: DataFrame) -> list[str]:
    return [f.name for f in df.schema.fields if isinstance(f.dataType, T.StringType)]


def numeric_columns(df: DataFrame) -> list[str]:
    return [f.name for f in df.schema.fields if is_numeric_type(f.dataType)]


def type_name(dtype: T.DataType) -> str:
    """Spark's SQL name of a type, such as ``bigint``, ``string`` or ``double``."""
    return dtype.simpleString()
