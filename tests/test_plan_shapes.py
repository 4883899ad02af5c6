"""Tests for the physical plan properties that the jobs rely on to scale."""

import re

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, spark_partition_id, when

from halocline.operators import index
from halocline.operators.relational import (
    BROADCAST_LIMIT_SETTING,
    HOT_KEY_SETTING,
    join_lookup,
)
from halocline.plans import analyses, files, indexes, loads
from halocline.sources.feeds import TableFeed
from halocline.sources.tables import read_table
from tests.conftest import CLUSTER_LIKE_SETTINGS
from tests.support import tables
from tests.support.compare import assert_same_rows


@pytest.fixture
def plan_of(capsys):
    def explain(df):
        capsys.readouterr()
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


def find_operators(plan, name_pattern):
    return re.findall(
        rf"^\(\d+\) {name_pattern}\b.*?\n\n", plan, re.MULTILINE | re.DOTALL
    )


@pytest.mark.parametrize(
    "job", [files.profile_table, files.index_file_mismatches, files.list_scan_profiles]
)
def test_file_content_is_decoded_once_and_never_shuffled_or_broadcast(
    spark, realistic, plan_of, job
):
    plan = plan_of(job(spark, realistic))
    assert len(find_operators(plan, "MapInArrow")) == 1
    assert "BatchEvalPython" not in plan
    exchanges = find_operators(plan, "(?:Broadcast)?Exchange")
    assert exchanges and not any("content#" in exchange for exchange in exchanges)


@pytest.mark.parametrize(
    "job", [files.profile_table, indexes.bucket_plan, loads.global_backfill]
)
def test_global_index_is_scanned_at_most_twice(spark, realistic, monkeypatch, job):
    rows_read = spark.sparkContext.accumulator(0)
    original_table = TableFeed.table

    def count_rows(batches):
        for batch in batches:
            rows_read.add(batch.num_rows)
            yield batch

    def spy_table(feed, name):
        df = original_table(feed, name)
        return df.mapInArrow(count_rows, df.schema) if name == "global_index" else df

    monkeypatch.setattr(TableFeed, "table", spy_table)
    job(spark, realistic).write.save(format="noop", mode="append")
    assert 0 < rows_read.value <= 2 * len(tables.read_rows(realistic, "global_index"))


@pytest.mark.parametrize(
    "job",
    [
        indexes.index_table,
        files.variable_catalog,
        files.latest_calibrations,
        files.best_value_levels,
    ],
)
def test_row_wise_jobs_do_not_shuffle(spark, realistic, plan_of, job):
    assert not find_operators(plan_of(job(spark, realistic)), "Exchange")


@pytest.mark.parametrize(
    "job", [analyses.standard_levels, analyses.level_checks, analyses.mixed_layer_depth]
)
def test_per_profile_jobs_use_one_shuffle_and_no_python_udfs(
    spark, realistic, plan_of, job
):
    plan = plan_of(job(spark, realistic))
    assert len(find_operators(plan, "Exchange")) == 1
    assert "Python" not in plan


def test_header_extraction_uses_hash_aggregate_without_sort(spark, realistic, plan_of):
    plan = plan_of(index.headers(read_table(spark, realistic, "global_index")))
    assert find_operators(plan, "ObjectHashAggregate") and "Sort" not in plan


def test_position_jobs_prune_measurement_columns(spark, realistic, plan_of):
    (scan,) = find_operators(
        plan_of(analyses.map_tile_counts(spark, realistic)), "Scan parquet"
    )
    assert "array<double>" not in scan


def test_preview_limit_is_applied_before_shuffle(spark, realistic, plan_of):
    limits = find_operators(
        plan_of(indexes.index_preview(spark, realistic)), "WindowGroupLimit"
    )
    assert any("Partial" in limit for limit in limits)


@pytest.mark.parametrize("how", ["inner", "left", "semi", "anti"])
def test_large_lookup_is_not_broadcast_and_hot_keys_are_salted(
    spark, plan_of, configure, how
):
    # A third of the rows have key 0, which is in the lookup, and another third have a null key.
    join_key = when(col("id") % 3 == 0, 0).when(col("id") % 3 == 1, col("id"))
    skewed_df = spark.range(6000, numPartitions=8).withColumn("key", join_key)
    lookup_df = skewed_df.filter("key % 2 = 0").groupBy("key").count()
    assert "BroadcastHashJoin" in plan_of(join_lookup(skewed_df, lookup_df, "key", how))

    configure(
        {
            **CLUSTER_LIKE_SETTINGS,
            BROADCAST_LIMIT_SETTING: "10000",
            HOT_KEY_SETTING: "250",
        }
    )
    joined_df = join_lookup(skewed_df, lookup_df, "key", how)
    assert "Broadcast" not in plan_of(joined_df)
    assert_same_rows(joined_df, skewed_df.join(lookup_df, "key", how))
    partition_counts_df = joined_df.groupBy("key", spark_partition_id()).count()
    assert partition_counts_df.agg(F.max("count")).first()[0] <= 1000
