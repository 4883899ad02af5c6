"""Fleet statistics: per-float lifetimes, cycle gaps and missions, and fleet-wide totals.

All public functions take records from the store.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    col,
    count,
    count_distinct,
    count_if,
    date_add,
    datediff,
    explode,
    floor,
    grouping_id,
    lag,
    lead,
    least,
    lit,
    max_by,
    sequence,
    size,
    struct,
    when,
    year,
)

from halocline.functions.measurements import FILL, max_pressure
from halocline.operators import ordering, profiles
from halocline.operators.profiles import PROFILE_KEY
from halocline.workspace import materialize

_CYCLES_PER_BLOCK = 2**12


def summarize_floats(records: DataFrame) -> DataFrame:
    """Return one row per float, with its lifetime, maximum pressure and last known position."""
    last_fix_cols = ["latitude", "longitude", "platform_type", "project_name"]
    current = profiles.get_current_profiles(
        records, "juld", *last_fix_cols, deepest=max_pressure(col("pres"))
    )
    last_fix = max_by(
        struct(col("cycle_number").alias("last_cycle"), *last_fix_cols),
        when(profiles.is_located(), struct("juld", "cycle_number")),
    )
    floats = current.groupBy("platform_number").agg(
        count("*").alias("n_profiles"),
        count_if(profiles.is_located()).alias("n_fixes"),
        F.min(profiles.observed_at()).alias("first_seen"),
        F.max(profiles.observed_at()).alias("last_seen"),
        F.max("deepest").alias("max_pres"),
        last_fix.alias("last_fix"),
    )
    return floats.select("*", "last_fix.*").drop("last_fix")


def missing_cycles(
    records: DataFrame, cycles_per_block: int = _CYCLES_PER_BLOCK
) -> DataFrame:
    """Find gaps in each float's stored cycle numbers, returning one row per missing range."""
    cycle = col("cycle_number")
    cycles = (
        records.filter((cycle >= 0) & (cycle != FILL)).select(*PROFILE_KEY).distinct()
    )
    lagged = _with_cycle_windows(cycles, cycles_per_block, before=ordering.lag(cycle))
    return lagged.filter(cycle - col("before") > 1).select(
        "platform_number",
        (col("before") + 1).alias("first_missing"),
        (cycle - 1).alias("last_missing"),
        (cycle - col("before") - 1).alias("n_missing"),
    )


def missions(
    records: DataFrame, cycles_per_block: int = _CYCLES_PER_BLOCK
) -> DataFrame:
    """Summarize each float's periods of unchanged mission number, numbered in cycle order."""
    mission = col("config_mission_number")
    max_pres = max_pressure(col("pres"))
    current = profiles.get_current_profiles(
        records, "config_mission_number", deepest=max_pres
    )
    valid_df = materialize(
        current.filter((col("cycle_number") != FILL) & (mission != FILL))
    )
    lagged = _with_cycle_windows(
        valid_df, cycles_per_block, before=ordering.lag(mission)
    )
    starts_period = (~mission.eqNullSafe(col("before"))).cast("int")
    numbered = _with_cycle_windows(
        lagged, cycles_per_block, period=ordering.running_sum(starts_period)
    )
    period = col("period").cast("int").alias("period_no")
    return numbered.groupBy("platform_number", period, mission).agg(
        F.min("cycle_number").alias("first_cycle"),
        F.max("cycle_number").alias("last_cycle"),
        count("*").alias("n_profiles"),
        F.max("deepest").alias("max_pres"),
    )


def count_daily_active_floats(records: DataFrame, active_days: int = 30) -> DataFrame:
    """Return the exact daily count of floats that reported within the last `active_days`.

    A report's active interval ends before the float's next report, so no float is counted twice
    on a day and plain sums replace a distinct count.
    """
    day = col("day")
    dated = profiles.get_current_profiles(records, day=profiles.observed_on()).filter(
        day.isNotNull()
    )
    reports = dated.groupBy("platform_number", "day").agg(
        count("*").alias("n_profiles")
    )
    # Each window partition has at most one row per calendar day, regardless of the profile count.
    float_window = Window.partitionBy("platform_number").orderBy("day")
    intervals = reports.withColumns(
        {
            "span": least(
                datediff(lead(day).over(float_window), day), lit(active_days)
            ),
            "is_new": lag(day).over(float_window).isNull(),
        }
    )
    exploded = intervals.withColumn("later", explode(sequence(lit(0), col("span") - 1)))
    is_report_day = col("later") == 0
    return exploded.groupBy(date_add(day, "later").alias("day")).agg(
        count("*").alias("n_active"),
        F.sum(when(is_report_day, col("n_profiles")).otherwise(0)).alias("n_profiles"),
        count_if(is_report_day & col("is_new")).alias("n_new"),
    )


def rollup_holdings(records: DataFrame) -> DataFrame:
    """Count profiles, floats and levels by project, float model and year, with rollup subtotals."""
    group_cols = ["project_name", "platform_type", "year"]
    current = profiles.get_current_profiles(
        records,
        *group_cols[:2],
        year=year(profiles.observed_on()),
        n_levels=size("pres"),
    )
    per_float = current.groupBy(*group_cols, "platform_number").agg(
        count("*").alias("n_profiles"), F.sum("n_levels").alias("n_levels")
    )
    totals = per_float.rollup(*group_cols).agg(
        (len(group_cols) - bit_count(grouping_id())).alias("depth"),
        F.sum("n_profiles").alias("n_profiles"),
        count_distinct("platform_number").alias("n_floats"),
        F.sum("n_levels").alias("n_levels"),
    )
    return totals.select("depth", *group_cols, "n_profiles", "n_floats", "n_levels")


def _with_cycle_windows(
    df: DataFrame, cycles_per_block: int, **columns: ordering.BlockWindowFunction
) -> DataFrame:
    blocks = df.withColumn(
        ordering.BLOCK, floor(col("cycle_number") / cycles_per_block)
    )
    return ordering.with_block_windows(
        blocks, ["platform_number"], ["cycle_number"], **columns
    )
