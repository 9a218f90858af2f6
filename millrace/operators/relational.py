"""Projections, filters, lookups and unions."""

from __future__ import annotations

import datetime as _dt
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: A lookup side is broadcast only when it is proven to hold at most this many rows.
BROADCAST_MAX_ROWS = 2_000_000


def _as_date(value) -> Column:
    if isinstance(value, (_dt.date, _dt.datetime)):
        value = value.isoformat()[:10]
    return F.to_date(F.lit(value))


def in_date_range(date_col: str, start, end, dtype: T.DataType | None = None) -> Column:
    """``start <= date <= end`` with both days included.

    The bounds are cast, never the column, so the predicate reaches the scan. On a
    timestamp column the end bound is the start of the next day, so the whole end day is
    kept.
    """
    col = F.col(date_col)
    lo, hi = _as_date(start), _as_date(end)
    if isinstance(dtype, (T.TimestampType, T.TimestampNTZType)):
        cast = "timestamp" if isinstance(dtype, T.TimestampType) else "timestamp_ntz"
        return (col >= lo.cast(cast)) & (col < F.date_add(hi, 1).cast(cast))
    return col.between(lo, hi)


def filter_series(df: DataFrame, key_col: str, key, date_col: str, start, end) -> DataFrame:
    """One key (or every non-NULL key when ``key`` is None) within an inclusive date range."""
    dtype = df.schema[date_col].dataType
    key_pred = F.col(key_col).isNotNull() if key is None else F.col(key_col) == F.lit(key)
    return df.filter(key_pred & in_date_range(date_col, start, end, dtype))


def is_small(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> bool:
    """True when ``df`` holds at most ``max_rows`` rows; reads at most ``max_rows + 1``."""
    return df.limit(max_rows + 1).count() <= max_rows


def lookup_enrich(
    df: DataFrame,
    key: str,
    mapping: DataFrame | Mapping[str, str],
    output: str,
    lookup_key: str | None = None,
    lookup_value: str | None = None,
    max_broadcast_rows: int = BROADCAST_MAX_ROWS,
) -> DataFrame:
    """Add ``output`` by exact many-to-one lookup of ``key``; a miss keeps the row with NULL.

    ``mapping`` is a dict (inlined as a map literal, no join) or a DataFrame with unique
    keys. A DataFrame side is broadcast only after a bounded count proves it small;
    otherwise the join shuffles and adaptive execution splits skewed keys. An existing
    ``output`` column is replaced.
    """
    base = df.drop(output) if output in df.columns else df
    if isinstance(mapping, Mapping):
        pairs = [x for k, v in mapping.items() for x in (F.lit(k), F.lit(v))]
        lookup = F.create_map(*pairs) if pairs else F.create_map().cast("map<string,string>")
        return base.withColumn(output, F.try_element_at(lookup, F.col(key)))
    lookup_key = lookup_key or key
    lookup_value = lookup_value or output
    side = mapping.select(F.col(lookup_key).alias("__lk"), F.col(lookup_value).alias(output))
    if is_small(side, max_broadcast_rows):
        side = F.broadcast(side)
    joined = base.join(side, base[key] == side["__lk"], "left")
    return joined.drop("__lk")


_NUMERIC_RANK = {T.IntegerType: 1, T.LongType: 2, T.DoubleType: 3}


def _widen(types: list[T.DataType]) -> T.DataType:
    if len({t.simpleString() for t in types}) == 1:
        return types[0]
    ranks = [_NUMERIC_RANK.get(type(t)) for t in types if not isinstance(t, T.NullType)]
    if ranks and all(r is not None for r in ranks):
        return [T.IntegerType(), T.LongType(), T.DoubleType()][max(ranks) - 1]
    return T.StringType()


def union_by_name(*dfs: DataFrame) -> DataFrame:
    """N-way UNION ALL matching columns by name; absent columns are NULL, duplicates stay.

    Types of a column that differ between inputs are widened first (int → bigint →
    double, anything else → string), so no implicit cast fails at run time.
    """
    if not dfs:
        raise ValueError("union_by_name needs at least one DataFrame")
    seen: dict[str, list[T.DataType]] = {}
    for df in dfs:
        for field in df.schema.fields:
            seen.setdefault(field.name, []).append(field.dataType)
    target = {name: _widen(types) for name, types in seen.items()}
    aligned = [
        df.select(
            *[
                (F.col(n).cast(target[n]) if n in df.columns else F.lit(None).cast(target[n])).alias(n)
                for n in target
            ]
        )
        for df in dfs
    ]
    out = aligned[0]
    for df in aligned[1:]:
        out = out.unionByName(df)
    return out


def preview(df: DataFrame, n: int = 20, order_by: list[str] | None = None) -> DataFrame:
    """The first ``n`` rows; ordered (and so repeatable) when ``order_by`` is given."""
    return (df.orderBy(*order_by) if order_by else df).limit(n)
