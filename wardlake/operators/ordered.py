"""Window calculations over groups of any size.

A Spark window processes each group in a single task. These operators instead range-partition rows by
group and sort order, splitting a large group across consecutive, normally sized partitions. The window
runs within each partition, and its result is combined with aggregates from the group's other partitions.
"""

from collections.abc import Mapping, Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wardlake.functions import all_of, ratio_rounded_up
from wardlake.operators.joins import lookup
from wardlake.sources import materialize

# monotonically_increasing_id stores the row index within a partition in its lower 33 bits.
_ROWS_PER_PARTITION = 1 << 33


def _range_partition(
    df: DataFrame, keys: Sequence[str], order: Sequence[Column | str]
) -> DataFrame:
    """Range-partition and sort ``df``, adding the partition id ``_slice`` and the index ``_row`` within it.

    Range boundaries are sampled, so the result is materialized to keep them stable.
    """
    partitioned = df.repartitionByRange(*keys, *order).sortWithinPartitions(
        *keys, *order
    )
    position = F.monotonically_increasing_id() % _ROWS_PER_PARTITION
    return materialize(
        partitioned.withColumns({"_slice": F.spark_partition_id(), "_row": position})
    )


def _join_summary(
    df: DataFrame, summary: DataFrame, on: Sequence[str], how: str
) -> DataFrame:
    """Run a null-safe broadcast join to a summary, which has at most two rows per shuffle partition."""
    renamed = summary.withColumnsRenamed({column: f"_of_{column}" for column in on})
    join_condition = all_of(
        F.col(column).eqNullSafe(F.col(f"_of_{column}")) for column in on
    )
    return df.join(F.broadcast(renamed), join_condition, how).drop(
        *[f"_of_{column}" for column in on]
    )


def running(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    *,
    number: str | None = None,
    sums: Mapping[str, str] | None = None,
    previous: Mapping[str, str] | None = None,
    following: Mapping[str, str] | None = None,
) -> DataFrame:
    """Add running values within each group of ``keys``, or over all rows if there are no keys.

    ``order`` should have few ties, since tied rows land in the same partition. ``number`` names a 1-based
    row number column. The other arguments map output columns to source columns: ``sums`` gives cumulative
    sums including the current row (nulls count as 0), while ``previous`` and ``following`` give the nearest
    non-null value strictly before or after it.
    """
    partitioned = _range_partition(df, keys, order)
    local_window = Window.partitionBy(*keys, "_slice")
    group_window = Window.partitionBy(*keys)
    preceding = (Window.unboundedPreceding, -1)
    prior_partitions = group_window.orderBy("_slice").rowsBetween(*preceding)
    running_window = local_window.orderBy("_row").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )

    # For each output column: the per-partition aggregate, the carry-over from other partitions, and the final value.
    partial_aggs = {}
    carry_exprs = {}
    output_exprs = {}
    if number:
        partial_aggs[number] = F.count("*")
        carry_exprs[number] = F.sum(number).over(prior_partitions)
        position = F.row_number().over(running_window) if keys else F.col("_row") + 1
        output_exprs[number] = F.zeroifnull(number) + position
    for name, column in (sums or {}).items():
        partial_aggs[name] = F.sum(column)
        carry_exprs[name] = F.sum(name).over(prior_partitions)
        output_exprs[name] = F.zeroifnull(name) + F.zeroifnull(
            F.sum(column).over(running_window)
        )
    for column_map, direction, agg_func in (
        (previous, F.asc, F.max_by),
        (following, F.desc, F.min_by),
    ):
        for name, column in (column_map or {}).items():
            partial_aggs[name] = agg_func(
                column, F.when(F.col(column).isNotNull(), F.col("_row"))
            )
            carry_exprs[name] = F.last(name, True).over(
                group_window.orderBy(direction("_slice")).rowsBetween(*preceding)
            )
            nearest = F.last(column, True).over(
                local_window.orderBy(direction("_row")).rowsBetween(*preceding)
            )
            output_exprs[name] = F.coalesce(nearest, name)

    # A group can span partitions only if it contains the first row of one. The cross-partition windows therefore
    # see one or two rows per partition, even when there are no keys and all rows form one group.
    split_groups = (
        _join_summary(
            partitioned, partitioned.filter("_row = 0").select(*keys), keys, "left_semi"
        )
        if keys
        else partitioned
    )
    summary = split_groups.groupBy(*keys, "_slice").agg(
        *[expr.alias(name) for name, expr in partial_aggs.items()]
    )
    joined = _join_summary(
        partitioned, summary.withColumns(carry_exprs), [*keys, "_slice"], "left"
    )
    return joined.select(
        *df.columns, *[expr.alias(name) for name, expr in output_exprs.items()]
    )


def _count_ties(df: DataFrame, keys: Sequence[str], value_col: str) -> DataFrame:
    return df.groupBy(*keys, value_col).agg(F.count("*").alias("_tied"))


def _with_rank(
    df: DataFrame, tie_counts: DataFrame, columns: Sequence[str], rank_col: str
) -> DataFrame:
    """Add each row's rank from ``tie_counts``, where ``_through`` is the cumulative row count including its ties."""
    # Join on a struct for null-safe equality, since plain null join keys never match.
    join_key = F.struct(*columns).alias("_tie")
    ranks = tie_counts.select(
        join_key, (F.col("_through") - F.col("_tied") + 1).alias(rank_col)
    )
    return lookup(df.select("*", join_key), ranks, "_tie").drop("_tie")


def rank_within(
    df: DataFrame, keys: Sequence[str], value_col: str, rank_col: str
) -> DataFrame:
    """Add ``rank_col``: 1 plus the number of rows in the group with a greater value. Nulls rank last.

    Tied rows are counted instead of sorted, so any number of rows may tie.
    """
    df = materialize(df)
    tie_counts = running(
        _count_ties(df, keys, value_col),
        keys,
        [F.desc(value_col)],
        sums={"_through": "_tied"},
    )
    return _with_rank(df, materialize(tie_counts), [*keys, value_col], rank_col)


def top_within(
    df: DataFrame, keys: Sequence[str], value_col: str, top_n: int, rank_col: str
) -> DataFrame:
    """Return the rows whose rank, as defined by ``rank_within``, is at most ``top_n``.

    Each task first keeps its local top rows. These candidates are ranked by their distinct values, at most
    ``top_n`` per group and task, so even a huge tie for first place is never shuffled to a single task.
    """
    local_window = Window.partitionBy(*keys, "_task").orderBy(F.desc(value_col))
    ranked = df.withColumn("_task", F.spark_partition_id()).withColumn(
        rank_col, F.rank().over(local_window)
    )
    candidates = materialize(ranked.filter(F.col(rank_col) <= top_n).select(df.columns))
    running_count = F.sum("_tied").over(
        Window.partitionBy(*keys).orderBy(F.desc(value_col))
    )
    ranked = _with_rank(
        candidates,
        _count_ties(candidates, keys, value_col).withColumn("_through", running_count),
        [*keys, value_col],
        rank_col,
    )
    return ranked.filter(F.col(rank_col) <= top_n).withColumn(
        rank_col, F.col(rank_col).cast("int")
    )


def exact_quantiles(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    quantiles: Mapping[str, Fraction],
) -> DataFrame:
    """Return ``n_values`` and exact quantiles per group of non-null keys. Quantile q is at position ceil(q * n).

    Equal values are pre-aggregated before the shuffle, and no task has to hold all of a group's values.
    """
    histogram = _count_ties(df.filter(F.isnotnull(value_col)), keys, value_col)
    ranked = running(histogram, keys, [value_col], sums={"_through": "_tied"})
    group_sizes = materialize(
        ranked.groupBy(*keys).agg(F.sum("_tied").alias("n_values"))
    )

    def build_quantile_agg(quantile: Fraction) -> Column:
        position = ratio_rounded_up(
            F.col("n_values") * quantile.numerator, quantile.denominator
        )
        return F.min(F.when(F.col("_through") >= position, F.col(value_col)))

    quantile_aggs = [
        build_quantile_agg(quantile).alias(name) for name, quantile in quantiles.items()
    ]
    return (
        lookup(ranked, group_sizes, keys).groupBy(*keys, "n_values").agg(*quantile_aggs)
    )
