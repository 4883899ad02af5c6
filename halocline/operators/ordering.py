"""Skew-resistant window functions for groups of any size.

A standard window processes a whole group in one task, and a single index file, listing or
tethered platform can account for a third of all rows. Here each row has a `block` number that is
non-decreasing in sort order. The window runs within each block, and one summary row per block
then propagates sums and adjacent values across block boundaries.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from itertools import accumulate
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    get,
    greatest,
    least,
    lit,
    max_by,
    min_by,
    monotonically_increasing_id,
    spark_partition_id,
    struct,
)

from halocline.workspace import materialize

BLOCK = "block"

# monotonically_increasing_id stores the row number within a partition in its lower 33 bits.
_ROW_IN_PARTITION_MASK = 2**33 - 1


class BlockWindowFunction(NamedTuple):
    """A window function evaluated over blocks in three steps."""

    summarise: Callable[[Column], Column]
    """Aggregates a block, given the struct of ordering columns."""
    carry: Callable[[Column, WindowSpec], Column]
    """Computes each block's carry value from the block summaries of its group."""
    finish: Callable[[Column, WindowSpec], Column]
    """Computes a row's result from the carry value and the window over its own block."""


def lag(value: Column) -> BlockWindowFunction:
    """Return the previous row's value, or null for a group's first row."""
    return _adjacent_value(value, max_by, F.lag)


def lead(value: Column) -> BlockWindowFunction:
    """Return the next row's value, or null for a group's last row."""
    return _adjacent_value(value, min_by, F.lead)


def running_sum(value: Column) -> BlockWindowFunction:
    """Return the cumulative sum, including the current row. `value` must not be null."""
    return BlockWindowFunction(
        lambda order: F.sum(value),
        lambda summary, window: F.sum(summary).over(_cumulative_frame(window, -1)),
        lambda carry, window: coalesce(carry, lit(0))
        + F.sum(value).over(_cumulative_frame(window, 0)),
    )


def row_number() -> BlockWindowFunction:
    """Return the 1-based row number within each group."""
    return running_sum(lit(1))


def group_sum(value: Column) -> BlockWindowFunction:
    """Return the sum over the whole group."""
    return BlockWindowFunction(
        lambda order: F.sum(value),
        lambda summary, window: F.sum(summary).over(
            _cumulative_frame(window, Window.unboundedFollowing)
        ),
        lambda carry, window: carry,
    )


def max_before(value: Column) -> BlockWindowFunction:
    """Return the maximum value over the preceding rows, or null if there is none."""
    return _extreme_before(value, F.max, greatest)


def min_before(value: Column) -> BlockWindowFunction:
    """Return the minimum value over the preceding rows, or null if there is none."""
    return _extreme_before(value, F.min, least)


def with_block_windows(
    df: DataFrame,
    group_cols: Sequence[str],
    order: Sequence[str],
    /,
    **columns: BlockWindowFunction,
) -> DataFrame:
    """Add window columns to a DataFrame with a `block` column. `group_cols` must not hold nulls."""
    keys = [*group_cols, BLOCK]
    across_blocks = Window.partitionBy(*group_cols).orderBy(BLOCK)
    within_block = Window.partitionBy(*keys).orderBy(*order)
    window_fns = {f"_carry_{name}": fn for name, fn in columns.items()}

    sort_key = struct(*order)
    summaries = df.groupBy(*keys).agg(
        *(fn.summarise(sort_key).alias(c) for c, fn in window_fns.items())
    )
    carries = summaries.withColumns(
        {c: fn.carry(col(c), across_blocks) for c, fn in window_fns.items()}
    )
    result_cols = [fn.finish(col(c), within_block) for c, fn in window_fns.items()]
    # The join and the window share one shuffle of the rows.
    joined = df.join(carries.hint("merge"), keys)
    return joined.withColumns(dict(zip(columns, result_cols))).drop(*window_fns)


def assign_range_blocks(df: DataFrame, *order: str | Column) -> DataFrame:
    """Range-partition rows into roughly equal blocks, for orderings with no natural block key.

    Block boundaries come from sampling, so the result is materialized to keep them stable.
    """
    partitioned = df.repartitionByRange(*order).sortWithinPartitions(*order)
    return materialize(partitioned.withColumn(BLOCK, spark_partition_id()))


def with_global_position(
    df: DataFrame,
    order: Sequence[str | Column],
    output_col: str,
    weight_col: str | None = None,
) -> tuple[DataFrame, int]:
    """Number all rows from 0 in global sort order, without an unpartitioned window.

    With `weight_col`, a row occupies as many positions as its weight and is assigned the first.
    Returns the numbered rows and the total number of positions.
    """
    blocks = assign_range_blocks(df, *order)
    # Only one value per partition is collected to the driver.
    block_sizes = dict(blocks.groupBy(BLOCK).agg(F.sum(weight_col or lit(1))).collect())
    block_starts = accumulate(
        (block_sizes.get(b, 0) for b in range(max(block_sizes, default=0))), initial=0
    )
    block_start = get(lit(list(block_starts)).cast("array<bigint>"), BLOCK)
    if weight_col:
        within_block = Window.partitionBy(BLOCK).orderBy(*order)
        offset = F.sum(weight_col).over(_cumulative_frame(within_block, 0)) - col(
            weight_col
        )
    else:
        offset = monotonically_increasing_id().bitwiseAND(_ROW_IN_PARTITION_MASK)
    return blocks.withColumn(output_col, block_start + offset).drop(BLOCK), sum(
        block_sizes.values()
    )


def _cumulative_frame(window: WindowSpec, frame_end: int) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, frame_end)


def _extreme_before(
    value: Column, agg_fn: Callable, combine_fn: Callable
) -> BlockWindowFunction:
    return BlockWindowFunction(
        lambda order: agg_fn(value),
        lambda summary, window: agg_fn(summary).over(_cumulative_frame(window, -1)),
        lambda carry, window: combine_fn(
            carry, agg_fn(value).over(_cumulative_frame(window, -1))
        ),
    )


def _adjacent_value(
    value: Column, boundary_fn: Callable, offset_fn: Callable
) -> BlockWindowFunction:
    # Wrap the value in a struct to distinguish a null value from a missing adjacent row.
    wrapped = struct(value.alias("value"))
    return BlockWindowFunction(
        lambda order: boundary_fn(wrapped, order),
        lambda summary, window: offset_fn(summary).over(window),
        lambda carry, window: coalesce(offset_fn(wrapped).over(window), carry)["value"],
    )
