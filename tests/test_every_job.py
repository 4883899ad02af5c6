"""Tests that apply to every built-in job."""

import re
from pathlib import Path

import pytest

from halocline.plans import catalog
from tests.support import tables
from tests.support.side_by_side import run_cases

JOB_LIST_PATH = Path(__file__).parents[1] / "docs" / "jobs.md"


@pytest.fixture(scope="module")
def on_empty_tables(request, spark, tmp_path_factory):
    empty_tables_dir = tables.add_rows(tmp_path_factory.mktemp("empty"))

    def run_job(name):
        result_df = catalog.discover_jobs()[name](spark, empty_tables_dir)
        return result_df.dtypes, result_df.collect()

    return run_cases(request, run_job)


@pytest.mark.parametrize("name", catalog.discover_jobs())
def test_empty_input_returns_documented_schema_and_no_rows(on_empty_tables, name):
    dtypes, rows = on_empty_tables[name].result()
    schema_match = re.search(
        rf"^\| `{name}` \|.*\| `(.*)` \|$", JOB_LIST_PATH.read_text(), re.MULTILINE
    )
    assert ", ".join(map(" ".join, dtypes)) == schema_match[1]
    assert rows == []
