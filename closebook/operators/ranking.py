"""Ranking, top-N per group and hierarchical subtotals."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from closebook.functions.amounts import ColumnOrName, sum_measures


def row_number_in_group(
    partition_col: str, by: ColumnOrName, tiebreak_col: str
) -> Column:
    """Return the 1-based row number in each group, ordered by `by` descending, then `tiebreak_col` ascending, nulls last."""
    return F.row_number().over(
        Window.partitionBy(partition_col).orderBy(
            F.desc(by), F.asc_nulls_last(tiebreak_col)
        )
    )


def top_n_per_group(
    df: DataFrame, count: int, partition_col: str, by: ColumnOrName, tiebreak_col: str
) -> DataFrame:
    """Return the top `count` rows of each group, with their rank in `position`.

    Spark applies the limit in every task before the shuffle, which avoids shuffling entire groups.
    """
    return df.withColumn(
        "position", row_number_in_group(partition_col, by, tiebreak_col)
    ).filter(F.col("position") <= count)


def rollup_subtotals(
    totals: DataFrame,
    period_col: str,
    hierarchy: Mapping[str, str],
    measures: Sequence[str],
) -> DataFrame:
    """Sum the measures per period at every level of a hierarchy, given as {level name: column} from the top down.

    Columns below a row's `level` are null. The grand total has the level 'total'.
    """
    columns = list(hierarchy.values())
    grouping_sets = [
        [period_col, *columns[:depth]] for depth in range(len(columns) + 1)
    ]
    rollup_depth = F.bit_count(F.grouping_id())
    level = F.lit([*reversed(list(hierarchy)), "total"])[rollup_depth]
    subtotals = totals.groupingSets(grouping_sets, period_col, *columns).agg(
        level.alias("level"), *sum_measures(measures)
    )
    return subtotals.select(period_col, "level", *columns, *measures)
