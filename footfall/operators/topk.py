"""Top-k rows per group without sending a whole group to one task.

``row_number() over (partition by group order by ...) <= k`` is planned by
Spark as a partial window group limit before the shuffle: every input
partition keeps at most k rows per group, so after the shuffle a group holds
at most k rows per input partition however large it is (a chain or channel
with a third of all rows included). The order must be total (include
tie-breakers) for the result to be deterministic.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_k_per_group(
    df: DataFrame,
    group_cols: Sequence[str],
    order: Sequence[Column],
    k: int,
    rank_col: str = "rank",
) -> DataFrame:
    """Keep ranks 1..k of ``order`` within each group, adding ``rank_col`` (INT)."""
    rank = F.row_number().over(Window.partitionBy(*[F.col(c) for c in group_cols]).orderBy(*order))
    return df.withColumn(rank_col, rank).where(F.col(rank_col) <= k).withColumn(rank_col, F.col(rank_col).cast("int"))


def top_k(df: DataFrame, order: Sequence[Column], k: int, rank_col: str = "rank") -> DataFrame:
    """Global top k with a 1-based INT rank.

    ``orderBy(...).limit(k)`` is planned as a per-partition top-k followed by a
    merge of k rows per partition, so no task sorts the whole input.
    """
    best = df.orderBy(*order).limit(k)
    return best.withColumn(rank_col, F.row_number().over(Window.orderBy(*order)).cast("int"))
