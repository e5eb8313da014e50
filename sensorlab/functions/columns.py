"""Column-name quoting and missing-value handling.

Source tables may carry names with spaces or dots, so every name that comes
from data or from a caller is quoted before it becomes a column reference.
Statistics treat NULL and floating-point NaN alike as missing; ``clean``
maps NaN to NULL so that built-in aggregates skip both.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def quoted(name: str) -> str:
    """Backtick-quote a column name so dots and spaces are taken literally."""
    return "`" + name.replace("`", "``") + "`"


def col(name: str) -> Column:
    """Reference a column by its exact name."""
    return F.col(quoted(name))


def clean(value: str | Column) -> Column:
    """The double value, NaN turned into NULL."""
    c = col(value) if isinstance(value, str) else value
    return F.nanvl(c.cast("double"), F.lit(None).cast("double"))


def present(value: str | Column) -> Column:
    """True when the value is neither NULL nor NaN."""
    c = col(value) if isinstance(value, str) else value
    return c.isNotNull() & ~F.isnan(c)


def all_present(names: Iterable[str]) -> Column:
    """True when every named column is neither NULL nor NaN."""
    cond = F.lit(True)
    for name in names:
        cond = cond & present(name)
    return cond


def is_floating(dtype: T.DataType) -> bool:
    return isinstance(dtype, (T.DoubleType, T.FloatType))


def long_form(df: DataFrame, ids: Sequence[str], features: Sequence[str],
              value: str = "x", drop_missing: bool = False,
              beside: Mapping[str, Sequence[Column]] | None = None) -> DataFrame:
    """One row per input row and feature: ``ids``, ``feature``, ``value``.

    The value is cast to double with NaN as NULL.  With ``drop_missing`` the
    NULL cells are filtered out.  ``beside`` names further columns, with one
    expression for each feature.  The features are unpivoted in one
    generator, so adding features widens a single scan instead of adding
    scans.
    """
    cells = F.array(*[
        F.struct(F.lit(f).alias("feature"), clean(f).alias(value),
                 *[each[i].alias(name) for name, each in (beside or {}).items()]) for i, f in enumerate(features)
    ])
    out = df.select(*[col(i) for i in ids], F.inline(cells))
    if drop_missing:
        out = out.filter(F.col(value).isNotNull())
    return out


def order_columns(df: DataFrame, names: Sequence[str]) -> DataFrame:
    """Select the given columns, in the given order."""
    return df.select(*[col(n) for n in names])
