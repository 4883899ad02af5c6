"""Tests for column expressions, evaluated on literal values."""

import math
import operator
from datetime import datetime
from itertools import product

import pytest
from pyspark.sql.functions import array, lit

from halocline.functions import geo, seawater, stamps, text
from tests.support.compare import as_tuples


@pytest.fixture
def evaluate(spark):
    def apply(function, *cases):
        arguments = [case if isinstance(case, tuple) else (case,) for case in cases]
        columns = [
            function(*map(lit, args)).alias(f"_{n}") for n, args in enumerate(arguments)
        ]
        return list(as_tuples(spark.range(1).select(*columns))[0])

    return apply


def test_timestamp_strings_compare_chronologically(evaluate):
    pairs = list(
        product(
            [stamps.MIN_STAMP, "20191231235959", "20200101000000", "20200101000001"],
            repeat=2,
        )
    )
    for comparison in (operator.lt, operator.le, operator.eq, operator.ge, operator.gt):
        assert evaluate(comparison, *pairs) == [
            comparison(int(a), int(b)) for a, b in pairs
        ]
    assert evaluate(stamps.compare, *pairs) == [(a > b) - (a < b) for a, b in pairs]


def test_timestamp_parts_skip_calendar_validation(evaluate):
    actual = evaluate(
        lambda stamp: array(*stamps.parts(stamp).values()), "20200032246199"
    )
    assert actual == [(2020, 0, 32, 24, 61, 99)]


def test_to_time_parses_only_valid_timestamps(evaluate):
    valid = ["20240229235959", "00010101000000", "19691231235959", "99991231235959"]
    assert evaluate(stamps.to_time, valid[0]) == [datetime(2024, 2, 29, 23, 59, 59)]
    assert (
        evaluate(lambda stamp: stamps.from_timestamp(stamps.to_time(stamp)), *valid)
        == valid
    )
    invalid = [
        "21000229000000",
        "20240101000060",
        "00000101000000",
        "20240101000000\n",
        "2024",
        "",
    ]
    assert evaluate(stamps.to_time, *invalid) == [None] * len(invalid)


def test_trim_strips_control_characters_but_not_unicode_whitespace(evaluate):
    assert evaluate(text.trimmed, "\0\t a\0b \r\n", "\xa0a\x85", " ") == [
        "a\0b",
        "\xa0a\x85",
        "",
    ]


def test_json_array_encodes_non_finite_values_as_null(evaluate):
    numbers = [-18.031999588012695, math.nan, -math.inf]
    assert evaluate(text.json_array, numbers) == ["[-18.031999588012695,null,null]"]


def test_distance_is_accurate_from_millimetres_to_antipodes(evaluate):
    km_per_degree = math.pi * 6371 / 180
    point_pairs = [
        (5.0, 5.0, 5.0, 5.0),
        (0.0, 0.0, 0.0, 1e-8),
        (0.0, 179.5, 0.0, -179.5),
        (10.0, 0.0, -10.0, 180.0),
    ]
    expected = [0, km_per_degree * 1e-8, km_per_degree, km_per_degree * 180]
    assert evaluate(geo.distance_km, *point_pairs) == pytest.approx(expected, abs=1e-9)


def test_density_matches_the_published_check_values(evaluate):
    published = {
        (0.0, 5.0, 0.0): 999.96675,
        (0.0, 25.0, 10000.0): 1037.90204,
        (35.0, 5.0, 0.0): 1027.67547,
        (35.0, 5.0, 10000.0): 1069.48914,
        (35.0, 25.0, 10000.0): 1062.53817,
    }
    cases = [(psal, t68 / seawater.T68_PER_T90, pres) for psal, t68, pres in published]
    assert evaluate(seawater.density, *cases) == pytest.approx(
        list(published.values()), abs=1e-5
    )
