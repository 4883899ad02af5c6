"""Reports on classified index lines and their entries. None of them opens a profile file."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    asc,
    col,
    count,
    count_if,
    desc,
    floor,
    get,
    lit,
    min_by,
    split,
    struct,
    unix_seconds,
    when,
)

from halocline.functions import stamps, text
from halocline.operators import index, ordering
from halocline.operators.index import INDEX_KEY
from halocline.operators.relational import top_n_per_group


def with_line_numbers(lines: DataFrame, block_bytes: int = 2**20) -> DataFrame:
    """Number the lines of large listings from 0, processing each in blocks of `block_bytes`."""
    blocks = lines.withColumn(ordering.BLOCK, floor(col("position") / block_bytes))
    numbered = ordering.with_block_windows(
        blocks, ["index_url"], ["position"], place=ordering.row_number()
    )
    return numbered.select(
        "index_url", (col("place") - 1).alias("line_no"), "kind", "line"
    )


def summarise(lines: DataFrame) -> DataFrame:
    """Return each index's root, header size, line and entry counts, and latest update."""
    date_update = when(index.is_entry(), text.last_field(col("line")))
    return (
        lines.withColumn("date_update", date_update)
        .groupBy(*INDEX_KEY, "root")
        .agg(
            (count_if(col("kind") == "comment") + 1).alias("header_line_count"),
            count_if(index.is_data()).alias("n_data_lines"),
            count("date_update").alias("n_entries"),
            stamps.max_stamp(col("date_update")).alias("latest_update"),
        )
    )


def preview(lines: DataFrame, limit: int) -> DataFrame:
    """Return the first `limit` data lines of each index, including malformed ones."""
    data_lines = lines.filter(index.is_data()).select(*INDEX_KEY, "position", "line")
    line = col("line")
    return top_n_per_group(data_lines, INDEX_KEY, ["position"], limit, "row_no").select(
        *INDEX_KEY,
        "row_no",
        text.first_field(line).alias("file"),
        array_join(text.split_fields(line), "").alias("joined"),
    )


def count_lines_by_institution(lines: DataFrame) -> DataFrame:
    """Return the line count and first listed file for each index and institution."""
    grouped = index.parse_named_columns(lines, ["institution"]).groupBy(
        *INDEX_KEY, "institution"
    )
    first_file = min_by(text.first_field(col("line")), "position")
    return grouped.agg(
        count("*").alias("n_lines"), text.null_if_empty(first_file).alias("first_file")
    )


def summarize_float_folders(entries: DataFrame) -> DataFrame:
    """Return entry and file counts and the latest file for each data centre and float folder."""
    files = entries.groupBy("file").agg(
        count("*").alias("n_entries"),
        stamps.max_stamp(col("date_update")).alias("date_update"),
    )
    file = col("file")
    path_parts = split(file, "/")
    latest = F.max(struct("date_update", text.file_name(file).alias("name")))
    return files.groupBy(
        get(path_parts, 0).alias("centre"), get(path_parts, 1).alias("float_folder")
    ).agg(
        F.sum("n_entries").alias("n_entries"),
        count("*").alias("n_files"),
        count_if(index.is_reviewed(file)).alias("n_reviewed"),
        latest["date_update"].alias("latest_update"),
        latest["name"].alias("latest_file"),
    )


def summarize_update_dates(entries: DataFrame, checkpoint: str) -> DataFrame:
    """Summarize each distinct update timestamp, with its parts and a checkpoint comparison."""
    date_update = col("date_update")
    return entries.groupBy(date_update).agg(
        *(part.alias(name) for name, part in stamps.parts(date_update).items()),
        stamps.to_time(date_update).isNotNull().alias("is_real"),
        count("*").alias("n_entries"),
        stamps.compare(date_update, lit(checkpoint)).alias("versus_checkpoint"),
    )


def summarize_backlog(entries: DataFrame, checkpoint: str) -> DataFrame:
    """Summarize each institution's backlog of entries newer than the checkpoint."""
    date_update = col("date_update")
    files = entries.groupBy("institution", "path").agg(
        count("*").alias("n_entries"),
        count_if(date_update > checkpoint).alias("n_pending"),
        stamps.min_stamp(when(date_update > checkpoint, date_update)).alias(
            "oldest_pending"
        ),
        stamps.max_stamp(date_update).alias("latest_update"),
    )
    return files.groupBy(
        text.null_if_empty(col("institution")).alias("institution")
    ).agg(
        lit(checkpoint).alias("progress"),
        F.sum("n_entries").alias("n_entries"),
        F.sum("n_pending").alias("n_pending"),
        count_if(col("n_pending") > 0).alias("n_pending_files"),
        stamps.min_stamp(col("oldest_pending")).alias("oldest_pending"),
        stamps.max_stamp(col("latest_update")).alias("latest_update"),
    )


def number_by_update_order(entries: DataFrame, descending: bool = False) -> DataFrame:
    """Number all entries from 0, ordered by update timestamp, then path."""
    direction = desc if descending else asc
    # Including the line position lets range partitioning split duplicates across partitions.
    order = [direction(name) for name in ("date_update", "path", "line_at")]
    projected = entries.select("path", "date_update", col("position").alias("line_at"))
    numbered, _ = ordering.with_global_position(projected, order, "position")
    return numbered.select("position", "path", "date_update")


def compute_publication_delays(entries: DataFrame) -> DataFrame:
    """Compute exact quantiles of publication delay by institution and review status.

    The delay is the number of seconds from measurement to last update. Entries are first counted
    per distinct delay, and the quantiles are derived from the cumulative counts.
    """
    group_cols = ["institution", "reviewed"]
    delay = col("delay")
    weight = col("weight")
    updated_at, measured_at = (
        unix_seconds(stamps.to_time(col(c))) for c in ("date_update", "date")
    )
    delays = entries.select(
        "institution",
        index.is_reviewed(col("file")).alias("reviewed"),
        (updated_at - measured_at).alias("delay"),
    )
    counts = delays.groupBy(*group_cols, "delay").agg(
        count_if(delay >= 0).alias("weight"), count_if(delay < 0).alias("n_negative")
    )
    blocks = ordering.assign_range_blocks(
        counts.filter(weight + col("n_negative") > 0), *group_cols, "delay"
    )
    ranked = ordering.with_block_windows(
        blocks,
        group_cols,
        ["delay"],
        place=ordering.running_sum(weight),
        n=ordering.group_sum(weight),
    )

    def quantile(percent: int) -> Column:
        reaches_quantile = (weight > 0) & (col("place") * 100 >= col("n") * percent)
        return F.min(when(reaches_quantile, delay))

    summary = ranked.groupBy(*group_cols).agg(
        F.sum("n_negative").alias("n_negative"),
        F.sum(weight).alias("n_delays"),
        quantile(50).alias("median_seconds"),
        quantile(90).alias("p90_seconds"),
        quantile(100).alias("max_seconds"),
    )
    return summary.withColumn("institution", text.null_if_empty(col("institution")))
