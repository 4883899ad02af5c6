"""Relational operators that handle data skew."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_repeat,
    arrays_zip,
    broadcast,
    coalesce,
    col,
    desc,
    explode,
    lit,
    map_from_arrays,
    max_by,
    octet_length,
    pmod,
    posexplode,
    sequence,
    spark_partition_id,
    struct,
    to_json,
    when,
    xxhash64,
)

from halocline.workspace import materialize

# Session config keys: the maximum broadcast size, and the row count above which a key is hot.
BROADCAST_LIMIT_SETTING = "spark.halocline.broadcastLimitBytes"
HOT_KEY_SETTING = "spark.halocline.hotKeyRows"
_DEFAULTS = {BROADCAST_LIMIT_SETTING: 16 * 2**20, HOT_KEY_SETTING: 50_000}

_ROW_OVERHEAD_BYTES = 128
# Keys beyond this limit each hold less than 0.1% of the rows and are joined without salting.
_MAX_SALTED_KEYS = 1000


def join_lookup(
    df: DataFrame, lookup: DataFrame, on: str | Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join a potentially skewed DataFrame to a lookup table with one row per key.

    The lookup is materialized and its size estimated first. A small lookup is broadcast to
    avoid shuffling `df`; a large one falls back to `join_salted`.
    """
    keys = [on] if isinstance(on, str) else list(on)
    lookup = materialize(lookup)
    if _is_small(lookup):
        return df.join(broadcast(lookup), keys, how)
    return join_salted(df, lookup, keys, how)


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Materialize `df` and hint a broadcast join if it is small, or a sort-merge join otherwise."""
    df = materialize(df)
    return broadcast(df) if _is_small(df) else df.hint("merge")


def join_salted(
    df: DataFrame, lookup: DataFrame, keys: list[str], how: str
) -> DataFrame:
    """Run an inner, left, semi or anti shuffle join, salting the hot keys of `df`.

    A hot key's lookup row is replicated for every salt. The salt is derived from the partition
    ID, which, unlike a random number or a counter, is stable across task retries.
    """
    key_hash = col("_hash")
    rows_per_salt = _get_int_setting(df, HOT_KEY_SETTING)
    # Sorting by hash first is also much faster for keys with long common prefixes, such as paths.
    left, right = (side.withColumn("_hash", xxhash64(*keys)) for side in (df, lookup))
    counts = left.groupBy(key_hash).count().filter(col("count") > rows_per_salt)
    helper_columns = ["_hash"]
    if hot_keys := dict(counts.orderBy(desc("count")).take(_MAX_SALTED_KEYS)):
        salt_counts = [math.ceil(count / rows_per_salt) for count in hot_keys.values()]
        salts_by_hash = map_from_arrays(
            lit(list(hot_keys)).cast("array<bigint>"), lit(salt_counts)
        )
        n_salts = when(
            key_hash.isin(list(hot_keys)), salts_by_hash[key_hash]
        ).otherwise(1)
        left = left.withColumn("_salt", spark_partition_id() % n_salts)
        right = right.withColumn("_salt", explode(sequence(lit(0), n_salts - 1)))
        helper_columns.append("_salt")
    return left.join(right.hint("merge"), [*helper_columns, *keys], how).drop(
        *helper_columns
    )


def keep_latest(df: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """Deduplicate by `keys`, keeping the row with the greatest `order` values.

    Partial aggregation drops superseded rows before the shuffle.
    """
    value_columns = [name for name in df.columns if name not in keys]
    latest = max_by(struct(*value_columns), struct(*order))
    return df.groupBy(*keys).agg(latest.alias("latest")).select(*keys, "latest.*")


def top_n_per_group(
    df: DataFrame,
    group_by: Sequence[str],
    order: Sequence[str | Column],
    n: int,
    rank_column: str,
) -> DataFrame:
    """Return the top `n` rows of each group, with a 1-based rank in `rank_column`.

    A partial top-N runs per partition first, so the final ranking sees only those candidates.
    """

    def keep_top_n(candidates: DataFrame, *keys: str) -> DataFrame:
        row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
        return candidates.withColumn(rank_column, row_number).filter(
            col(rank_column) <= n
        )

    # Up to this threshold, Spark applies the partial top-N before the shuffle automatically.
    if n > int(
        df.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    ):
        sharded = df.withColumn("_shard", pmod(xxhash64(*order), lit(256)))
        df = keep_top_n(sharded, *group_by, "_shard").drop("_shard")
    return keep_top_n(df, *group_by)


def unnest(
    df: DataFrame,
    array_columns: Sequence[str],
    index_column: str,
    min_length: Column | None = None,
) -> DataFrame:
    """Zip and explode array columns into one row per element, with a 0-based `index_column`.

    Each array is replaced by its element, or by null if the array is null or too short. Each
    input row yields as many rows as its longest array has elements, and at least `min_length`.
    """
    arrays = [coalesce(name, array()).alias(name) for name in array_columns]
    if min_length is not None:
        arrays.append(array_repeat(lit(True), min_length).alias("_present"))
    other_columns = [name for name in df.columns if name not in array_columns]
    exploded = df.select(
        *other_columns, posexplode(arrays_zip(*arrays)).alias(index_column, "_element")
    )
    return exploded.select(
        *other_columns, index_column, *(f"_element.{name}" for name in array_columns)
    )


def _get_int_setting(df: DataFrame, name: str) -> int:
    return int(df.sparkSession.conf.get(name, str(_DEFAULTS[name])))


def _is_small(df: DataFrame) -> bool:
    """Check whether `df` fits the broadcast limit, using that limit to cap the rows scanned."""
    limit_bytes = _get_int_setting(df, BROADCAST_LIMIT_SETTING)
    first_rows = df.coalesce(1).limit(max(limit_bytes, 0) // _ROW_OVERHEAD_BYTES + 1)
    row_bytes = octet_length(to_json(struct("*"))) + _ROW_OVERHEAD_BYTES
    return (first_rows.agg(F.sum(row_bytes)).first()[0] or 0) <= limit_bytes
