"""Shares of a total and ranked selections, without single-task windows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def with_share(df: DataFrame, count_col: str, by: list[str] | None = None,
               share_col: str = "share") -> DataFrame:
    """Add ``count / total`` where total sums ``count_col`` over ``by`` groups.

    The totals are a separate aggregate joined back on the group keys, so the
    work stays distributed.  With no groups the total is a scalar subquery,
    computed once and used as a constant.
    """
    by = list(by or [])
    if not by:
        total = df.agg(F.sum(count_col)).scalar()
        return df.withColumn(share_col, F.col(count_col) / total)
    totals = df.groupBy(*by).agg(F.sum(count_col).alias("_total"))
    out = df.join(totals, on=by, how="inner")
    return out.select(*[F.col(c) for c in df.columns],
                      (F.col(count_col) / F.col("_total")).alias(share_col))


def top_k_per_group(df: DataFrame, group_cols: list[str], order: list[Column], k: int,
                    rank_col: str = "rank", split_col: str | None = None,
                    splits: int = 64) -> DataFrame:
    """Keep the first ``k`` rows of each group under a total ``order``.

    Runs in two rounds so one large group never lands whole in one task: the
    rows of each group are first spread over ``splits`` hash buckets (on
    ``split_col`` or a hash of all columns) and each bucket keeps its own
    first ``k``; the second round ranks at most ``k * splits`` rows per group.
    ``order`` must be total (break ties) for the result to be deterministic.
    """
    bucket = F.pmod(F.hash(F.col(split_col)) if split_col else F.hash(*df.columns), F.lit(splits))
    staged = df.withColumn("_bucket", bucket)
    first = Window.partitionBy(*group_cols, "_bucket").orderBy(*order)
    staged = staged.withColumn("_r", F.row_number().over(first)).where(F.col("_r") <= k)
    final = Window.partitionBy(*group_cols).orderBy(*order)
    out = staged.drop("_bucket", "_r").withColumn(rank_col, F.row_number().over(final))
    return out.where(F.col(rank_col) <= k)
