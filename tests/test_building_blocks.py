"""Tests that distributed operators match their single-node equivalents under any partitioning."""

import random
from bisect import bisect_left
from types import SimpleNamespace

import pyarrow as pa
import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor, lag, lead, row_number, when

from halocline import workspace
from halocline.operators import buckets, index_reports, ordering
from halocline.operators.components import connected_components
from halocline.operators.relational import top_n_per_group
from halocline.sources.feeds import TableFeed
from tests.support import by_hand
from tests.support.compare import as_tuples, assert_same_rows


@pytest.fixture
def skewed(spark):
    """Return a skewed DataFrame of 600 rows, half in one group, with some null values."""
    row_id = col("id")
    return spark.range(600, numPartitions=5).select(
        when(row_id % 2 == 0, 0).otherwise(row_id % 41).alias("group"),
        (row_id * 7919 % 601).alias("at"),
        when(row_id % 5 != 0, row_id * 31 % 17).alias("value"),
    )


@pytest.mark.usefixtures("like_a_cluster")
@pytest.mark.parametrize("natural", [True, False])
def test_block_windows_match_native_windows(skewed, natural):
    if natural:
        blocks_df = skewed.withColumn(ordering.BLOCK, floor(col("at") / 7))
    else:
        blocks_df = ordering.assign_range_blocks(skewed, "group", "at")
    assert blocks_df.filter("group = 0").select(ordering.BLOCK).distinct().count() > 2

    value = col("value")
    sort_key = col("at")
    window = Window.partitionBy("group").orderBy("at")
    expr_pairs = {
        "before": (ordering.lag(value), lag(value).over(window)),
        "after": (ordering.lead(value), lead(value).over(window)),
        "number": (ordering.row_number(), row_number().over(window)),
        "so_far": (ordering.running_sum(sort_key), F.sum(sort_key).over(window)),
        "total": (
            ordering.group_sum(value),
            F.sum(value).over(Window.partitionBy("group")),
        ),
        "peak": (
            ordering.max_before(value),
            F.max(value).over(window.rowsBetween(-600, -1)),
        ),
    }
    actual_df = ordering.with_block_windows(
        blocks_df, ["group"], ["at"], **{n: p[0] for n, p in expr_pairs.items()}
    )
    assert_same_rows(
        actual_df.drop(ordering.BLOCK),
        skewed.withColumns({n: p[1] for n, p in expr_pairs.items()}),
    )


@pytest.mark.parametrize("threshold", ["1000", "-1"])
def test_top_n_per_group_with_and_without_window_group_limit(
    skewed, configure, threshold
):
    configure({"spark.sql.optimizer.windowGroupLimitThreshold": threshold})
    ranked_df = skewed.withColumn(
        "rank", row_number().over(Window.partitionBy("group").orderBy("at"))
    )
    assert_same_rows(
        top_n_per_group(skewed, ["group"], ["at"], 9, "rank"),
        ranked_df.filter("rank <= 9"),
    )


def test_update_order_can_be_reversed(spark, awkward):
    entries = TableFeed(spark, awkward).global_entries()
    asc_rows, desc_rows = (
        sorted(as_tuples(index_reports.number_by_update_order(entries, d)))
        for d in (False, True)
    )
    assert [row[1:] for row in desc_rows] == [row[1:] for row in reversed(asc_rows)]


@settings(max_examples=8, deadline=None, database=None, derandomize=True)
@given(
    rows_per_date=st.lists(
        st.sampled_from([1, 1, 1, 2, 3, 40]), min_size=5, max_size=150
    ),
    size=st.integers(0, 9),
    dates_per_task=st.sampled_from([30, 1000]),
)
@example(rows_per_date=[], size=1000, dates_per_task=1000)
@example(rows_per_date=[1] * 1001, size=1000, dates_per_task=1000)
@example(rows_per_date=[1] * 1002, size=1000, dates_per_task=1000)
@example(rows_per_date=[999, 5000, 1, 1000, 1], size=1000, dates_per_task=1000)
@example(rows_per_date=[1, 2, 1, 1, 90, 1, 3] * 30, size=3, dates_per_task=24)
def test_parallel_bucketing_matches_sequential_bucketing(
    spark, rows_per_date, size, dates_per_task
):
    dates = [
        f"{number:014d}"
        for number, count in enumerate(rows_per_date, 1)
        for _ in range(count)
    ]
    pending_df = spark.createDataFrame(
        pa.table({"date_update": pa.array(dates, pa.string())})
    )
    cutoffs = by_hand.compute_batch_cutoffs(dates, by_hand.INITIAL_CHECKPOINT, size)
    bucket_by_date = {date: bisect_left(cutoffs, date) for date in dates}
    expected = [
        (date, bucket + 1, cutoffs[bucket]) for date, bucket in bucket_by_date.items()
    ]
    assert_same_rows(
        buckets.assign_date_buckets(pending_df, size, dates_per_task), expected
    )
    assert buckets.get_next_cutoff(pending_df, size) == next(iter(cutoffs), None)


def test_connected_components_on_chain_star_and_ring_graphs(spark):
    chain = list(range(400))
    random.Random(2).shuffle(chain)
    star, ring = range(500, 600), range(700, 720)
    edges = [
        *zip(chain, chain[1:]),
        *((550, n) for n in star),
        *zip(ring, [*ring[1:], ring[0]]),
    ]
    expected = [
        (node, min(nodes))
        for nodes in (chain, star, ring)
        for node in nodes
        if node != min(nodes)
    ]
    assert_same_rows(connected_components(spark.createDataFrame(edges)), expected)


def test_intermediate_results_use_configured_checkpoint_dir(spark):
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir")
    assert workspace.new_folder_path(spark, "x").startswith(checkpoint_dir)
    assert checkpoint_dir in spark.sparkContext.getCheckpointDir()


def test_cluster_requires_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        workspace.get_shared_folder(SimpleNamespace(sparkContext=context, conf={}))
