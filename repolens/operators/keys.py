"""Key-level operators: ledgers of seen keys, lookups, priority enrichment.

Every operator here is keyed by the repository key ``owner/name``.  They all
exchange on that key, so consecutive joins and aggregates reuse one hash
partitioning instead of shuffling again.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from repolens.functions.columns import trim_ws


def ledger_keys(ledger: DataFrame, line_col: str = "line", out: str = "reponame") -> DataFrame:
    """Distinct keys of an append-only ledger.

    Lines are stripped of surrounding space, tab, CR and LF; blank lines are
    dropped.  Keys are compared exactly, so case is significant.
    """
    keys = ledger.select(trim_ws(F.col(line_col)).alias(out))
    return keys.filter(F.col(out) != "").distinct()


def merge_keys(ledger: DataFrame, keys: DataFrame, col: str = "reponame") -> DataFrame:
    """Set union of two key tables."""
    return ledger.select(col).unionByName(keys.select(col)).distinct()


def last_per_key(df: DataFrame, key: str, order: str, values: Sequence[str],
                 count_as: str | None = None) -> DataFrame:
    """One row per key carrying ``values`` from the row with the highest ``order``.

    ``max(struct(order, ...))`` is deterministic, unlike ``last`` after a sort,
    and is computed with map-side partial aggregation.
    """
    aggs = [F.max(F.struct(F.col(order).alias("_o"), *[F.col(v) for v in values])).alias("_last")]
    if count_as:
        aggs.append(F.count(F.lit(1)).alias(count_as))
    out = df.groupBy(key).agg(*aggs)
    cols = [F.col(key)] + [F.col(f"_last.{v}").alias(v) for v in values]
    if count_as:
        cols.append(F.col(count_as))
    return out.select(*cols)


def first_per_key(df: DataFrame, key: str, order: Sequence[str]) -> DataFrame:
    """One row per key: the row that is smallest by ``order`` (then by the other columns)."""
    others = [c for c in df.columns if c != key and c not in order]
    packed = F.min(F.struct(*[F.col(c) for c in order], *[F.col(c) for c in others])).alias("_first")
    return df.groupBy(key).agg(packed).select(key, *[F.col(f"_first.{c}").alias(c) for c in df.columns if c != key])


def enrich_by_priority(df: DataFrame, key: str, lookups: Sequence[tuple[str, DataFrame]],
                       value: str, source_col: str = "source") -> DataFrame:
    """Attach ``value`` from the first lookup that holds the row's key.

    ``lookups`` is an ordered list of ``(name, table)`` where each table has
    one row per key with columns ``key`` and ``value``.  Key presence decides,
    never the value: a matched null is kept and a 0 wins.  Rows found in no
    lookup are dropped; repeated input rows stay repeated.  Plain
    ``coalesce`` could not tell a matched null from a miss, so each lookup
    carries a match marker.
    """
    out = df
    value_exprs, match_exprs = [], []
    for i, (name, table) in enumerate(lookups):
        v, m = f"_v{i}", f"_m{i}"
        right = table.select(F.col(key).alias(f"_k{i}"), F.col(value).alias(v), F.lit(True).alias(m))
        out = out.join(right, out[key] == right[f"_k{i}"], "left").drop(f"_k{i}")
        value_exprs.append((m, v, name))
        match_exprs.append(F.col(m).isNotNull())
    val = None
    src = None
    for m, v, name in reversed(value_exprs):
        val = F.when(F.col(m).isNotNull(), F.col(v)) if val is None else \
            F.when(F.col(m).isNotNull(), F.col(v)).otherwise(val)
        src = F.when(F.col(m).isNotNull(), F.lit(name)) if src is None else \
            F.when(F.col(m).isNotNull(), F.lit(name)).otherwise(src)
    any_match = match_exprs[0]
    for e in match_exprs[1:]:
        any_match = any_match | e
    drop = [c for m, v, _ in value_exprs for c in (m, v)]
    return out.filter(any_match).withColumn(value, val).withColumn(source_col, src).drop(*drop)


def unmatched_keys(df: DataFrame, key: str, lookups: Sequence[DataFrame],
                   count_as: str = "rows") -> DataFrame:
    """Keys of ``df`` found in none of the lookups, with their row counts."""
    counted = df.groupBy(key).agg(F.count(F.lit(1)).alias(count_as))
    for table in lookups:
        counted = counted.join(table.select(key), key, "left_anti")
    return counted
