"""Materialized views that are updated incrementally as rows are appended to the store.

Each is a streaming aggregation whose changed rows are upserted into a table. Partial aggregation
runs before the shuffle, so the views tolerate data that is heavily skewed towards one float.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    floor,
    lag,
    size,
    struct,
    unix_seconds,
    when,
    window,
)
from pyspark.sql.streaming import StreamingQuery

from halocline.functions import measurements, stamps
from halocline.operators import profiles
from halocline.sources.ledger import Ledger, Table
from halocline.streaming.sinks import KeyedTable, start_transactional_sink

# A float that is inactive for longer than this starts a new reporting session.
SESSION_GAP_SECONDS = 30 * measurements.SECONDS_PER_DAY

# Update timestamps outside this year range are treated as data entry errors.
_PLAUSIBLE_YEARS = (1950, 2999)

LATEST_POSITIONS = KeyedTable(
    Table(
        "latest_positions",
        "platform_number string, record_id bigint, cycle_number int, observed_at timestamp, "
        "latitude double, longitude double, date_update string, n_records bigint",
    ),
    ["platform_number"],
    max_parts=1,
)
DAILY_UPDATES = KeyedTable(
    Table(
        "daily_updates",
        "day timestamp, project_name string, platform_number string, "
        "n_records bigint, n_levels bigint",
    ),
    ["day", "project_name", "platform_number"],
)
REPORTING_SLOTS = KeyedTable(
    Table(
        "reporting_slots",
        "platform_number string, slot bigint, first_seen timestamp, last_seen timestamp, "
        "n_records bigint, first_cycle int, last_cycle int",
    ),
    ["platform_number", "slot"],
)


def start_latest_positions(
    records: DataFrame, ledger: Ledger, interval: str | None = None
) -> StreamingQuery:
    """Maintain `LATEST_POSITIONS`: each float's latest position and count of located records."""
    position = struct(
        "juld", "date_update", "record_id", "cycle_number", "latitude", "longitude"
    )
    latest_positions = (
        records.filter(profiles.is_located())
        .groupBy("platform_number")
        .agg(F.max(position).alias("latest"), count("*").alias("n_records"))
        .select("platform_number", "latest.*", "n_records")
        .withColumn("observed_at", profiles.observed_at())
    )
    return _start_upsert_stream(latest_positions, LATEST_POSITIONS, ledger, interval)


def start_daily_updates(
    records: DataFrame, ledger: Ledger, interval: str | None = None
) -> StreamingQuery:
    """Maintain the update counts per day, project and float used by `read_weekly_activity`.

    Daily windows store each row once, whereas sliding weekly windows would store it seven times.
    Grouping by float keeps the distinct float count exact.
    """
    date_update = col("date_update")
    valid_records = records.filter(
        stamps.parts(date_update)["year"].between(*_PLAUSIBLE_YEARS)
    )
    daily_counts = (
        valid_records.withColumn("updated_at", stamps.to_time(date_update))
        .groupBy(window("updated_at", "1 day"), "project_name", "platform_number")
        .agg(count("*").alias("n_records"), F.sum(size("pres")).alias("n_levels"))
        .withColumn("day", col("window.start"))
    )
    return _start_upsert_stream(daily_counts, DAILY_UPDATES, ledger, interval)


def read_weekly_activity(ledger: Ledger) -> DataFrame:
    """Count records, floats and levels per project in 7-day windows from each UTC midnight."""
    windowed = DAILY_UPDATES.read(ledger).withColumn(
        "week", window("day", "7 days", "1 day")
    )
    return windowed.groupBy(
        col("week.start").alias("window_start"), "project_name"
    ).agg(
        F.sum("n_records").alias("n_records"),
        count_distinct("platform_number").alias("n_floats"),
        F.sum("n_levels").alias("n_levels"),
    )


def start_reporting_slots(
    records: DataFrame, ledger: Ledger, interval: str | None = None
) -> StreamingQuery:
    """Maintain the aggregates per float and time slot used by `read_sessions`.

    The slot length equals the session gap, so a slot never contains more than one session.
    """
    observed_at = col("seen")
    cycle = col("cycle_number")
    valid_cycle = when(cycle != measurements.FILL, cycle)
    slots = (
        records.withColumn("seen", profiles.observed_at())
        .filter(observed_at.isNotNull())
        .withColumn("slot", floor(unix_seconds(observed_at) / SESSION_GAP_SECONDS))
        .groupBy("platform_number", "slot")
        .agg(
            F.min(observed_at).alias("first_seen"),
            F.max(observed_at).alias("last_seen"),
            count("*").alias("n_records"),
            F.min(valid_cycle).alias("first_cycle"),
            F.max(valid_cycle).alias("last_cycle"),
        )
    )
    return _start_upsert_stream(slots, REPORTING_SLOTS, ledger, interval)


def read_sessions(ledger: Ledger) -> DataFrame:
    """Return each float's reporting sessions, including the one that is still open."""
    # Window partitions stay small: about twelve slots per float per year at any reporting rate.
    slot_window = Window.partitionBy("platform_number").orderBy("slot")
    gap = unix_seconds("first_seen") - unix_seconds(lag("last_seen").over(slot_window))
    sessionized = (
        REPORTING_SLOTS.read(ledger)
        .withColumn("resumes", gap > SESSION_GAP_SECONDS)
        .withColumn("session", count_if("resumes").over(slot_window))
    )
    sessions = sessionized.groupBy("platform_number", "session").agg(
        F.min("first_seen").alias("first_seen"),
        F.max("last_seen").alias("last_seen"),
        F.sum("n_records").alias("n_records"),
        F.min("first_cycle").alias("first_cycle"),
        F.max("last_cycle").alias("last_cycle"),
    )
    return sessions.drop("session")


def _start_upsert_stream(
    aggregate: DataFrame, target: KeyedTable, ledger: Ledger, interval: str | None
) -> StreamingQuery:
    return start_transactional_sink(
        aggregate, ledger, target.table.name, target.upsert, interval, "update"
    )
