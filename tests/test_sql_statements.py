"""Test that each job with an equivalent SQL statement returns the same results as the SQL."""

import pytest

from halocline.plans import catalog, sql
from tests.conftest import CLUSTER_LIKE_SETTINGS
from tests.support import duck
from tests.support.compare import assert_same_rows
from tests.support.garbled import write_fuzzed_tables
from tests.support.side_by_side import run_cases


@pytest.fixture(scope="module")
def on_realistic(request, spark, realistic):
    return run_cases(
        request, lambda name: catalog.discover_jobs()[name](spark, realistic).toArrow()
    )


@pytest.fixture(scope="module")
def on_awkward(request, spark, awkward):
    session = spark.newSession()
    for key, value in CLUSTER_LIKE_SETTINGS.items():
        session.conf.set(key, value)
    return run_cases(
        request, lambda name: catalog.discover_jobs()[name](session, awkward).toArrow()
    )


@pytest.fixture(scope="module")
def garbled(tmp_path_factory):
    return write_fuzzed_tables(tmp_path_factory.mktemp("garbled"), seed=1)


@pytest.fixture(scope="module")
def on_garbled(request, spark, garbled):
    return run_cases(
        request, lambda name: catalog.discover_jobs()[name](spark, garbled).toArrow()
    )


def assert_matches_statement(actual, data_dir, name):
    expected = duck.query(data_dir, sql.load_statement(name))
    assert actual.column_names == expected.column_names
    assert expected.num_rows > 0
    assert_same_rows(actual, expected, tolerance=1e-7)


@pytest.mark.parametrize("name", sql.names())
def test_matches_sql_on_realistic_tables(on_realistic, realistic, name):
    assert_matches_statement(on_realistic[name].result(), realistic, name)


@pytest.mark.parametrize("name", sql.names())
def test_matches_sql_on_edge_cases_with_many_partitions(on_awkward, awkward, name):
    assert_matches_statement(on_awkward[name].result(), awkward, name)


@pytest.mark.parametrize("name", sql.names())
def test_matches_sql_on_fuzzed_tables(on_garbled, garbled, name):
    assert_matches_statement(on_garbled[name].result(), garbled, name)
