"""Pipeline that converts a raw text corpus into packed training sequences.

Each stage consumes the full output of the previous one, and all but the last preserve the document
schema. Stage outputs are written to the shared folder and read back by the next stage, so losing
an executor only recomputes part of one stage, and each intermediate corpus can be inspected.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, size, struct, when

from halocline.llm import decontamination, jobs, line_dedup, simhash, toxicity
from halocline.llm.corpus import read_corpus
from halocline.session import build_session
from halocline.sources.tables import write_table
from halocline.workspace import new_folder_path


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents above their language's toxicity threshold. Without labels, drop nothing."""
    labels = read_corpus(spark, sf_dir, "labels").filter(~jobs.toxicity_held_out())
    return toxicity.drop_toxic(docs, labels)


def remove_duplicate_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove near-duplicates of earlier lines, and drop documents whose lines are all removed.

    Documents that had no words to begin with are kept. `n_chars` is recomputed for modified texts.
    """
    deduplicated_df = line_dedup.remove_duplicate_lines(
        docs.select("doc_id", "text", struct("*").alias("row"))
    )
    n_removed = size("removed_lines")
    row = col("row").withField("text", col("text"))
    if "n_chars" in docs.columns:
        n_chars = when(n_removed > 0, length("text")).otherwise(col("row.n_chars"))
        row = row.withField("n_chars", n_chars)
    filtered_df = deduplicated_df.filter(
        (n_removed == 0) | (n_removed < col("n_lines"))
    )
    return filtered_df.select(row.alias("row")).select("row.*")


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first row of each near-duplicate group. Texts without words form a single group."""
    return simhash.drop_near_duplicates(docs, shingle_words=3, max_distance=3)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents in which at least 5% of the text overlaps with the benchmark."""
    return decontamination.drop_contaminated(
        docs, read_corpus(spark, sf_dir, "benchmark")
    )


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document chunk, with its token IDs and its position in a sequence."""
    return jobs.pack_documents(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("line_dedup", remove_duplicate_lines),
    ("simhash_near_dedup", drop_near_duplicates),
    ("benchmark_decontamination", drop_contaminated),
    ("packing", pack),
]


def run_pipeline(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table in `sf_dir` and return the packed chunks."""
    docs = read_corpus(spark, sf_dir)
    staging_dir = new_folder_path(spark, "corpus")
    for name, stage in STAGES:
        docs = write_table(stage(spark, docs, sf_dir), staging_dir, name)
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(
        description="Turn a text corpus into packed sequences."
    )
    parser.add_argument(
        "tables", help="the folder of the tables documents, labels and benchmark"
    )
    parser.add_argument("output", help="a new folder for the packed pieces")
    options = parser.parse_args()
    run_pipeline(build_session(), options.tables).write.parquet(options.output)


if __name__ == "__main__":
    main()
