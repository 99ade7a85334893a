"""Column-level reshaping: projections, renames, type selection, key
standardisation, sentinel filling and missing-value indicators.

All of these are narrow transformations: they run inside the scan's stage and
let Catalyst prune the columns that are not used downstream.
"""

from __future__ import annotations

import warnings
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from screenlab.functions.columns import (
    col,
    is_float_type,
    is_missing,
    is_numeric_type,
)

#: Identifier columns of screen tables that carry no signal for a model.
IDENTIFIER_COLUMNS = (
    "NLME_RESULT_ID",
    "NLME_CURVE_ID",
    "COSMIC_ID",
    "SANGER_MODEL_ID",
    "COMPANY_ID",
    "WEBRELEASE",
    "DATASET",
    "DRUG_ID",
)


def select_columns(
    df: DataFrame, columns: Sequence[str | Sequence[str]], on_missing: str = "warn"
) -> DataFrame:
    """Project the requested columns, in request order.

    Each item is a name or a list of candidate names, of which the first
    present one is used.  Absent items are handled by ``on_missing``:
    ``'raise'`` fails before any data is read, naming them; ``'warn'`` warns
    about each and skips it; ``'skip'`` drops them silently.
    """
    if on_missing not in ("raise", "warn", "skip"):
        raise ValueError(f"on_missing must be 'raise', 'warn' or 'skip', not {on_missing!r}")
    chosen: list[str] = []
    absent: list[str] = []
    for item in columns:
        candidates = [item] if isinstance(item, str) else list(item)
        hit = next((c for c in candidates if c in df.columns), None)
        if hit is None:
            absent.append(" / ".join(candidates))
        elif hit not in chosen:
            chosen.append(hit)
    if absent and on_missing == "raise":
        raise ValueError(f"input lacks requested column(s): {', '.join(absent)}")
    if on_missing == "warn":
        for name in absent:
            warnings.warn(f"requested column {name!r} is absent and skipped", stacklevel=2)
    return df.select(*[col(c) for c in chosen])


def drop_identifiers(df: DataFrame, columns: Sequence[str] = IDENTIFIER_COLUMNS) -> DataFrame:
    """Drop whichever of the identifier columns are present (exact names)."""
    present = [c for c in columns if c in df.columns]
    return df.drop(*present)


def rename_columns(
    df: DataFrame, mapping: Mapping[str, str] | None = None, names: Sequence[str] | None = None
) -> DataFrame:
    """Rename by name (entries for absent names are ignored) or by position."""
    if names is not None:
        if len(names) != len(df.columns):
            raise ValueError(f"expected {len(df.columns)} names, got {len(names)}")
        return df.toDF(*names)
    mapping = {k: v for k, v in (mapping or {}).items() if k in df.columns}
    return df.withColumnsRenamed(mapping)


def select_by_type(df: DataFrame, kind: str = "numeric") -> DataFrame:
    """Numeric (integer, decimal, floating) or categorical (string) columns, in order."""
    if kind == "numeric":
        keep = [f.name for f in df.schema.fields if is_numeric_type(f.dataType)]
    elif kind == "categorical":
        keep = [f.name for f in df.schema.fields if isinstance(f.dataType, T.StringType)]
    else:
        raise ValueError(f"kind must be 'numeric' or 'categorical', not {kind!r}")
    return df.select(*[col(c) for c in keep])


def features_and_label(df: DataFrame, target: str, features: Sequence[str] | None = None) -> DataFrame:
    """The feature columns (listed, or all but the target) followed by the target."""
    if target not in df.columns:
        raise ValueError(f"input lacks the target column {target!r}")
    feats = [c for c in df.columns if c != target] if features is None else list(features)
    absent = [c for c in feats if c not in df.columns]
    if absent:
        raise ValueError(f"input lacks feature column(s): {', '.join(absent)}")
    return df.select(*[col(c) for c in feats], col(target))


_LONG_MIN = -9.223372036854775808e18
_LONG_LIMIT = 9.223372036854775808e18


def standardize_key(df: DataFrame, name: str) -> DataFrame:
    """Turn a key stored as a float (or text) into a nullable 64-bit integer.

    Whole values convert exactly; null and NaN become null; a fractional
    value, an infinity or a value outside the 64-bit range fails the job,
    naming the column.  Text goes through a decimal so that ``'12.0'`` works.
    """
    dtype = df.schema[name].dataType
    c = col(name)
    if isinstance(dtype, (T.LongType, T.IntegerType, T.ShortType, T.ByteType)):
        return df.withColumn(name, c.cast("long"))
    if isinstance(dtype, T.StringType):
        d = c.try_cast("decimal(38,10)")
        bad = c.isNotNull() & (d.isNull() | (d != F.floor(d)) | (d < F.lit(_LONG_MIN)) | (d >= F.lit(_LONG_LIMIT)))
        value = d.cast("long")
    else:
        x = c.cast("double")
        missing = x.isNull() | F.isnan(x)
        bad = ~missing & (
            (x == F.lit(float("inf")))
            | (x == F.lit(float("-inf")))
            | (x != F.floor(x))
            | (x < F.lit(_LONG_MIN))
            | (x >= F.lit(_LONG_LIMIT))
        )
        value = F.when(missing, F.lit(None).cast("long")).otherwise(x.cast("long"))
    message = F.concat(F.lit(f"column {name}: value is not a whole 64-bit number: "), c.cast("string"))
    return df.withColumn(
        name, F.when(bad, F.raise_error(message).cast("long")).otherwise(value).cast("long")
    )


def fill_category(df: DataFrame, columns: Sequence[str], value: str = "MISSING") -> DataFrame:
    """Replace nulls in ``columns`` by a sentinel; the columns become strings."""
    return df.withColumns({c: F.coalesce(col(c).cast("string"), F.lit(value)) for c in columns if c in df.columns})


def missing_indicators(df: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Every column becomes a boolean that is true where the value is missing.

    Missing means null, or NaN in a floating-point column; sentinel texts are
    values.  Columns in ``keep`` pass through unchanged.
    """
    out = []
    for f in df.schema.fields:
        if f.name in keep:
            out.append(col(f.name))
        else:
            out.append(is_missing(df, f.name).alias(f.name))
    return df.select(*out)


def float_columns(df: DataFrame) -> list[str]:
    return [f.name for f in df.schema.fields if is_float_type(f.dataType)]


def unpivot_columns(
    df: DataFrame, columns: Sequence[str], cast: str, ids: Sequence[str] = (), name: str = "column", value: str = "value"
) -> DataFrame:
    """Long form ``(ids..., column, value)`` of several columns cast to one type.

    Lets one scan and one aggregate serve many columns.  NaN becomes null for
    floating-point inputs.
    """
    exprs = []
    for c in columns:
        e = col(c).cast(cast)
        if cast == "double" and is_float_type(df.schema[c].dataType):
            e = F.nanvl(e, F.lit(None).cast("double"))
        exprs.append(e.alias(c))
    base = df.select(*[col(i) for i in ids], *exprs)
    return base.unpivot(
        ids=[col(i) for i in ids] if ids else [],
        values=[col(c) for c in columns],
        variableColumnName=name,
        valueColumnName=value,
    )


__all__ = [
    "IDENTIFIER_COLUMNS",
    "select_columns",
    "drop_identifiers",
    "rename_columns",
    "select_by_type",
    "features_and_label",
    "standardize_key",
    "fill_category",
    "missing_indicators",
    "unpivot_columns",
]
