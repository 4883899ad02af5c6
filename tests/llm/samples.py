"""Small test corpora. All texts are synthetic."""

from __future__ import annotations

import random
import re
import string
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

Document = tuple[int | None, str | None]

# Names that the operators use for output or intermediate columns.
CLASHING_NAMES = (
    "doc row fields score slots found latest shard n_words matches threshold fingerprint "
    "version votes label start words group _hash _salt"
).split()

_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def generate_text(seed: int, n_words: int, vocabulary: int = 5000) -> str:
    rng = random.Random(seed)
    return " ".join(f"w{rng.randrange(vocabulary)}" for _ in range(n_words))


def make_edge_case_documents() -> list[Document]:
    """Return null, empty and very long texts, unusual characters, a duplicate row and a null ID."""
    return [
        (9001, None),
        (9002, ""),
        (9003, " \t\n\r\n\x0b\x0c "),
        (9004, "one"),
        (9005, "Ünï cödé 😀 İ ΣΑΣ \x00nul \x1c\x85 é x " + "y" * 300),
        (9006, generate_text(9006, 30_000)),
        (9007, generate_text(9007, 40)),
        (9007, generate_text(9007, 40)),
        (9007, generate_text(9008, 25)),
        (-(2**62), "  Padded,\ttext.\r\n\nSecond LINE here.\n"),
        (None, generate_text(9007, 40) + "\n" + generate_text(9009, 30)),
    ]


def make_documents_df(
    spark: SparkSession, documents: list[Document], n_partitions: int = 3
) -> DataFrame:
    ids = [d[0] for d in documents]
    texts = [d[1] for d in documents]
    table = pa.table(
        {"doc_id": pa.array(ids, pa.int64()), "text": pa.array(texts, pa.string())}
    )
    return spark.createDataFrame(table).repartition(n_partitions)


def with_clashing_columns(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {name: lit("mine") for name in [*CLASHING_NAMES, "dotted.name"]}
    )


def assert_columns_preserved(
    result: DataFrame, overwritten: set[str] = frozenset()
) -> None:
    table = result.toArrow()
    assert len(set(table.column_names)) == len(table.column_names)
    for name in [*CLASHING_NAMES, "dotted.name"]:
        assert (table[name][0].as_py() == "mine") != (name in overwritten), name


def read_stored_rows(data_dir: str, table_name: str, *columns: str) -> list[tuple]:
    table = pq.read_table(
        Path(data_dir, f"{table_name}.parquet"), columns=list(columns)
    )
    return list(zip(*table.to_pydict().values()))


def lower(text: str | None) -> str:
    return (text or "").translate(_LOWER)


def spaced_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def plain_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower(text))


def place(doc_id: int | None) -> float:
    return float("inf") if doc_id is None else doc_id
