"""Dimension joins whose strategy depends on checked sizes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest dimension, in rows, that is shipped whole to every task. Sales reps
# and catalogue products stay far below it at the sizes seen so far.
BROADCAST_ROW_LIMIT = 2_000_000
# Largest dimension in bytes of text plus 16 for every other value.
BROADCAST_BYTE_LIMIT = 256 << 20
# A fact key holding at least this share of the fact's rows counts as hot.
HOT_SHARE = 0.01


def fits(df: DataFrame, limit: int) -> bool:
    """True when ``df`` has at most ``limit`` rows and stays below ``BROADCAST_BYTE_LIMIT``.

    One aggregate answers both: text and binary columns are measured, any
    other value counts as 16 bytes.
    """
    wide = [f.name for f in df.schema.fields if f.dataType.typeName() in ("string", "binary")]
    measured = [F.coalesce(F.octet_length(F.col(f"`{c}`")), F.lit(0)).cast("long") for c in wide]
    width = sum(measured, F.lit(16 * len(df.columns)))
    rows, size = df.agg(F.count("*"), F.sum(width)).first()
    return rows <= limit and (size or 0) <= BROADCAST_BYTE_LIMIT


def small_side(df: DataFrame, limit: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """``df`` marked for broadcast when :func:`fits` says that it is small.

    The check runs ``df`` once; call this on stored tables or small aggregates.
    """
    return F.broadcast(df) if fits(df, limit) else df


def hot_keys(fact: DataFrame, key: str, share: float = HOT_SHARE) -> list:
    """Keys holding at least ``share`` of the rows of ``fact``.

    Exact: the per-key counts combine map-side before they shuffle, and at
    most ``1 / share`` keys can qualify, so the list is small.
    """
    counts = fact.filter(F.col(key).isNotNull()).groupBy(key).agg(F.count("*").alias("_n"))
    total = counts.agg(F.sum("_n")).first()[0] or 0
    if total == 0:
        return []
    threshold = max(1, int(total * share))
    return [r[0] for r in counts.filter(F.col("_n") >= threshold).select(key).collect()]


def skew_split_join(
    fact: DataFrame,
    dim: DataFrame,
    key: str,
    how: str = "inner",
    share: float = HOT_SHARE,
    limit: int = BROADCAST_ROW_LIMIT,
) -> DataFrame:
    """Joins a large dimension, keeping hot fact keys out of the shuffle.

    Rows of hot keys join the few matching dimension rows by broadcast; all
    other rows take a shuffled join, where no key is large any more. No row
    is dropped: the two parts are disjoint and cover the fact.
    """
    if how not in ("inner", "left"):
        raise ValueError("skew_split_join supports inner and left joins")
    hot = hot_keys(fact, key, share)
    if not hot:
        return fact.join(dim, key, how)
    is_hot = F.col(key).isin(hot)
    hot_dim = dim.filter(is_hot)
    if not fits(hot_dim, limit):
        return fact.join(dim, key, how)
    hot_part = fact.filter(is_hot).join(F.broadcast(hot_dim), key, how)
    cold_part = fact.filter(~is_hot | F.col(key).isNull()).join(dim.filter(~is_hot), key, how)
    return hot_part.unionByName(cold_part)


def join_dimension(
    fact: DataFrame, dim: DataFrame, key: str, how: str = "inner", limit: int = BROADCAST_ROW_LIMIT
) -> DataFrame:
    """Equi-join of a fact to a dimension on a shared column name.

    A dimension of at most ``limit`` rows is broadcast, so the fact side is
    never shuffled and a hot key (one rep with a tenth of all lines) costs
    nothing extra. A larger dimension is joined with :func:`skew_split_join`.
    """
    if fits(dim, limit):
        return fact.join(F.broadcast(dim), key, how)
    return skew_split_join(fact, dim, key, how, limit=limit)
