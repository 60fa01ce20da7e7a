"""Running aggregates and ranks over groups of any size, up to the whole table.

A plain window function processes each group in a single task. These operators first split the rows
into evenly sized range partitions on the sort order. Windows run within each partition, and the few
groups that span a partition boundary are combined with the aggregates of preceding partitions.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from claimloom.operators.joins import Lookup, size_stats
from claimloom.workspace import materialize, materialize_and_aggregate

_PARTITION_ID = "_slice"
_GLOBAL_GROUP_KEY = "_everything"


def with_running_aggregates(
    df: DataFrame,
    group_by: Sequence[str],
    order_by: Sequence[str],
    sums: Sequence[str] = (),
    maxima: Sequence[str] = (),
) -> DataFrame:
    """Add `running_<name>` and `overall_<name>` for each column in `sums` and `maxima`.

    The running value covers the group's rows up to the current row, including ties; the overall
    value covers the whole group. Null values are ignored, and a null key forms its own group.
    Tied rows share a partition, so pre-aggregate them or add a tiebreaker if there can be many.
    """
    partitioned = materialize(_range_partition(df, [*group_by, *order_by]))
    return _compute_running_aggregates(partitioned, group_by, order_by, sums, maxima)


def with_average_rank(
    df: DataFrame, value_col: str, group_by: Sequence[str] = ()
) -> DataFrame:
    """Add `average_rank` (ascending from 1, ties sharing the mean of their ranks) and `ranked`.

    `ranked` is the group size. `df` is read twice, so materialize it if it is expensive to compute.
    """
    join_key = F.struct(*group_by, value_col).alias("_tie")
    value_counts = df.groupBy(*group_by, value_col).agg(F.count("*").alias("tied"))
    partitioned = _range_partition(value_counts, [*group_by, value_col])
    # Each row yields one rank row of similar size, so these stats also apply to the rank lookup.
    partitioned, stats = materialize_and_aggregate(partitioned, size_stats(partitioned))
    ranks = _compute_running_aggregates(
        partitioned, group_by, [value_col], sums=["tied"]
    ).select(
        join_key,
        F.expr("running_tied - (tied - 1) / 2").alias("average_rank"),
        F.col("overall_tied").alias("ranked"),
    )
    return Lookup(ranks, ["_tie"], stats).join(df.select("*", join_key)).drop("_tie")


def _range_partition(df: DataFrame, order_by: Sequence[str]) -> DataFrame:
    partitioned = df.repartitionByRange(*order_by)
    return partitioned.withColumns(
        {_PARTITION_ID: F.spark_partition_id(), _GLOBAL_GROUP_KEY: F.lit(0)}
    )


def _compute_running_aggregates(
    partitioned: DataFrame,
    group_by: Sequence[str],
    order_by: Sequence[str],
    sums: Sequence[str],
    maxima: Sequence[str] = (),
) -> DataFrame:
    keys = list(group_by) or [_GLOBAL_GROUP_KEY]
    agg_funcs = {name: F.sum for name in sums} | {name: F.max for name in maxima}

    group_window = Window.partitionBy(*keys)
    preceding_window = group_window.orderBy(_PARTITION_ID).rowsBetween(
        Window.unboundedPreceding, -1
    )
    # Only a partition's first and last groups can span a boundary: at most two rows per partition.
    boundary_aggs = (
        partitioned.groupBy(*keys, _PARTITION_ID)
        .agg(*(func(name).alias(name) for name, func in agg_funcs.items()))
        .select(
            F.struct(*keys, _PARTITION_ID).alias("_piece"),
            F.count("*").over(group_window).alias("_pieces"),
            *(
                func(name).over(preceding_window).alias(f"_before_{name}")
                for name, func in agg_funcs.items()
            ),
            *(
                func(name).over(group_window).alias(f"_all_{name}")
                for name, func in agg_funcs.items()
            ),
        )
        .filter("_pieces > 1")
    )

    running_window = Window.partitionBy(*keys, _PARTITION_ID).orderBy(*order_by)
    partition_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    local_aggs = partitioned.select(
        "*",
        *(
            func(name).over(running_window).alias(f"_so_far_{name}")
            for name, func in agg_funcs.items()
        ),
        *(
            func(name).over(partition_window).alias(f"_piece_{name}")
            for name, func in agg_funcs.items()
        ),
    )

    result_cols = []
    for name in agg_funcs:
        combine = F.greatest if name in maxima else _null_safe_add
        result_cols += [
            combine(f"_before_{name}", f"_so_far_{name}").alias(f"running_{name}"),
            F.coalesce(f"_all_{name}", f"_piece_{name}").alias(f"overall_{name}"),
        ]
    join_condition = F.struct(*keys, _PARTITION_ID) == F.col("_piece")
    input_cols = partitioned.drop(_PARTITION_ID, _GLOBAL_GROUP_KEY).columns
    return local_aggs.join(F.broadcast(boundary_aggs), join_condition, "left").select(
        *input_cols, *result_cols
    )


def _null_safe_add(left: str, right: str) -> Column:
    return F.coalesce(F.col(left) + F.col(right), left, right)
