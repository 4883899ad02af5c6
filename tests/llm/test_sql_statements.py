"""Check that each corpus job with an equivalent SQL statement returns the same rows as the SQL."""

from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from halocline.llm import jobs, sql
from tests.llm import samples
from tests.llm.samples import generate_text
from tests.support.compare import assert_same_rows


@pytest.fixture(scope="module")
def odd_corpus(tmp_path_factory) -> str:
    # Synthetic cases: duplicates, a repeated word, and overlap with long, short and
    # duplicate benchmark items.
    benchmark_text = generate_text(1, 40)
    data_dir = tmp_path_factory.mktemp("odd_corpus")
    texts = [text for _, text in samples.make_edge_case_documents()]
    texts += [
        f"{benchmark_text}\n{generate_text(2, 30)}",
        f"{benchmark_text.upper()} too\n\n{benchmark_text}",
        "la " * 60,
        "One, two!",
    ]
    items = [
        (1, benchmark_text),
        (1, benchmark_text),
        (1, "one two"),
        (10, "la " * 15),
        (None, "one"),
        (2, None),
    ]
    tables = {
        "documents": pa.table({"doc_id": range(len(texts)), "text": texts}),
        "benchmark": pa.table(list(zip(*items)), names=["item_id", "text"]),
    }
    for name, table in tables.items():
        pq.write_table(table, data_dir / f"{name}.parquet")
    return str(data_dir)


@pytest.mark.parametrize("corpus", ["realistic", "odd_corpus"])
@pytest.mark.parametrize("name", sql.names())
def test_job_matches_sql_statement(request, spark, name, corpus):
    data_dir = request.getfixturevalue(corpus)
    with duckdb.connect() as connection:
        for table in ("documents", "benchmark"):
            connection.register(
                table, pq.read_table(Path(data_dir, f"{table}.parquet"))
            )
        expected = connection.sql(sql.load_statement(name)).to_arrow_table()
    actual = getattr(jobs, name)(spark, data_dir).toArrow()
    assert actual.column_names == expected.column_names
    assert_same_rows(actual, expected, tolerance=1e-5)
