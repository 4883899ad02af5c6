"""Check analyses that SQL cannot express against reference implementations or error bounds."""

import math
import random
from collections import Counter, defaultdict
from datetime import UTC, datetime
from itertools import pairwise

import numpy as np
import pytest
from pyspark.sql.functions import col, spark_partition_id

from halocline.operators import (
    fleet,
    grid_search,
    index_reports,
    levels,
    nearest,
    proximity,
    tracks,
)
from halocline.plans import analyses, sql
from halocline.sources.feeds import TableFeed
from halocline.sources.tables import read_records
from tests.support import duck, tables
from tests.support.compare import as_dicts, as_tuples, assert_same_rows
from tests.support.shuffles import count_shuffled_rows
from tests.support.tables import add_record_ids, record


def reference_simplified_tracks(data_dir):
    def distance_to_segment(point, start, end):
        fraction = ((point - start) / (end - start)).real if end != start else 0
        return abs(point - start - min(1, max(0, fraction)) * (end - start))

    def douglas_peucker(points, first, last):
        distances = {
            i: distance_to_segment(points[i], points[first], points[last])
            for i in range(first + 1, last)
        }
        if (max_distance := max(distances.values(), default=0)) <= 0.25:
            return set()
        pivot = min(
            i for i, distance in distances.items() if distance >= max_distance - 1e-9
        )
        return (
            douglas_peucker(points, first, pivot)
            | {pivot}
            | douglas_peucker(points, pivot, last)
        )

    columns = "platform_number, cycle_number, latitude, longitude"
    fixes = duck.query_with_shared_ctes(
        data_dir, f"SELECT {columns} FROM fixes ORDER BY juld, cycle_number"
    )
    for platform, track in fixes.groupby("platform_number"):
        wrap_offsets = [
            360 * ((b - a < -180) - (b - a > 180)) for a, b in pairwise(track.longitude)
        ]
        points = (
            track.longitude + np.cumsum([0, *wrap_offsets]) + 1j * track.latitude
        ).tolist()
        vertex_indices = sorted(
            {0, len(points) - 1} | douglas_peucker(points, 0, len(points) - 1)
        )
        for vertex_number, i in enumerate(vertex_indices, 1):
            yield platform, int(track.cycle_number.iloc[i]), vertex_number, points[
                i
            ].imag, points[i].real


def test_track_simplification(spark, data_dir):
    assert_same_rows(
        analyses.track_simplification(spark, data_dir),
        reference_simplified_tracks(data_dir),
    )


@pytest.mark.usefixtures("like_a_cluster")
def test_track_simplification_across_tasks_matches_reference(spark, tmp_path):
    # Edge cases: tied peak distances, a closed loop, and a track that circles the globe.
    shapes = {
        "peaks": [(n / 4, float(n in (20, 40, 60))) for n in range(80)],
        "loop": [
            (math.cos(n % 60 * math.pi / 30), math.sin(n % 60 * math.pi / 30))
            for n in range(61)
        ],
        "around": [((n * 17.0) % 360 - 180, n * n / 200) for n in range(70)],
    }
    rows = [
        record(name, cycle, longitude=x, latitude=y)
        for name, points in shapes.items()
        for cycle, (x, y) in enumerate(points)
    ]
    data_dir = tables.add_rows(tmp_path, stored_profiles=add_record_ids(rows))
    simplified_df = tracks.simplify_tracks(
        read_records(spark, data_dir), points_per_task=25
    )
    assert_same_rows(simplified_df, reference_simplified_tracks(data_dir))


@pytest.mark.parametrize(
    ("name", "operator"),
    [
        ("cycle_gaps", fleet.missing_cycles),
        ("mission_periods", fleet.missions),
    ],
)
def test_cycle_sequences_across_many_blocks(spark, realistic, name, operator):
    actual = operator(read_records(spark, realistic), cycles_per_block=3)
    assert_same_rows(actual, duck.query(realistic, sql.load_statement(name)))


def test_line_numbers_across_many_blocks(spark, realistic):
    actual = index_reports.with_line_numbers(
        TableFeed(spark, realistic).global_lines(), block_bytes=500
    )
    assert_same_rows(
        actual, duck.query(realistic, sql.load_statement("index_line_numbers"))
    )


@pytest.mark.parametrize("name", ["nearby_profile_pairs", "nearest_other_float"])
def test_proximity_with_skewed_and_duplicate_positions(spark, tmp_path, name):
    rng = random.Random(4)

    def make_record_near(platform, cycle, lat, lon, jitter):
        position = {"latitude": lat, "longitude": lon}
        position = {
            axis: value + rng.uniform(-jitter, jitter)
            for axis, value in position.items()
        }
        return record(platform, cycle, juld=rng.uniform(25000, 25040), **position)

    rows = [make_record_near("tethered", n, 22.4, -37.5, 0.05) for n in range(600)]
    rows += [make_record_near(f"crowd{n}", 1, -40, 100, 1) for n in range(500)]
    rows += [make_record_near(f"lone{n}", 1, 0, 0, 89) for n in range(60)]
    rows += [
        record(f"copy{n // 2}", n, juld=25020.0, latitude=22.0, longitude=-37.5)
        for n in range(12)
    ]
    rows += [
        record(f"edge{n}", 1, juld=juld)
        for n, juld in enumerate([10.0, 20.0, 30.000001])
    ]
    data_dir = tables.add_rows(tmp_path, stored_profiles=add_record_ids(rows))
    actual = getattr(analyses, name)(spark, data_dir)
    assert_same_rows(
        actual, duck.query(data_dir, sql.load_statement(name)), tolerance=1e-7
    )


@pytest.mark.usefixtures("like_a_cluster")
def test_nearest_with_many_floats_at_identical_positions(spark, tmp_path):
    # Whole-day timestamps put many pairs exactly ten days apart and on time bucket boundaries.
    rng = random.Random(9)
    rows = [
        record(
            f"f{rng.randrange(300)}",
            n,
            juld=float(rng.randrange(25000, 25200)),
            **position,
        )
        for position in (
            {"latitude": 0.0, "longitude": 0.0},
            {"latitude": -0.0, "longitude": 0.0},
            {},
        )
        for n in range(500)
    ]
    rows += [record("early", n, juld=24000.0 + n) for n in range(3)]
    rows += [
        record("outside", n, juld=24000.0 + 100 * n, latitude=12.0) for n in range(14)
    ]
    data_dir = tables.add_rows(tmp_path, stored_profiles=add_record_ids(rows))
    expected = duck.query(data_dir, sql.load_statement("nearest_other_float"))
    assert_same_rows(
        analyses.nearest_other_float(spark, data_dir), expected, tolerance=1e-7
    )


@pytest.fixture(scope="module")
def busy_platforms(tmp_path_factory):
    """Write platforms with jittered, stationary or duplicate fixes, some barely within range."""
    rng = random.Random(11)
    moorings = {
        "swinging": (10.0, 179.99, 0.03, 30),
        "neighbour": (10.2, 179.95, 0.03, 30),
        "still": (10.1, 179.7, 0.0, 30),
        "stuck": (10.1, 179.7, 0.0, 0),
        "barely": (10.705, 179.95, 0.03, 30),
        "beyond": (9.485, 179.99, 0.03, 30),
    }
    rows = [
        record(
            name,
            cycle,
            juld=25000.0 + rng.randint(0, 4 * days) / 4,
            latitude=lat + rng.uniform(-jitter, jitter),
            longitude=(lon + rng.uniform(-jitter, jitter) + 180) % 360 - 180,
        )
        for name, (lat, lon, jitter, days) in moorings.items()
        for cycle in range(400)
    ]
    return tables.add_rows(
        tmp_path_factory.mktemp("busy"), stored_profiles=add_record_ids(rows)
    )


@pytest.mark.parametrize("name", ["nearest_other_float", "float_encounter_groups"])
def test_bounding_box_pruning_preserves_results(
    spark, busy_platforms, monkeypatch, name
):
    monkeypatch.setattr(grid_search, "_BOX_FIXES", 6)
    expected = duck.query(busy_platforms, sql.load_statement(name))
    assert_same_rows(
        getattr(analyses, name)(spark, busy_platforms), expected, tolerance=1e-7
    )


def test_salted_tiles_with_bounding_boxes_preserve_results(
    spark, busy_platforms, monkeypatch
):
    monkeypatch.setattr(grid_search, "_BOX_FIXES", 6)
    monkeypatch.setattr(grid_search, "_TILE_SEARCHERS", 50)
    monkeypatch.setattr(nearest, "_DIRECT_PAIRS", 0)
    expected = duck.query(busy_platforms, sql.load_statement("nearest_other_float"))
    assert_same_rows(
        analyses.nearest_other_float(spark, busy_platforms), expected, tolerance=1e-7
    )


@pytest.mark.usefixtures("like_a_cluster")
def test_dense_cell_pairs_are_distributed_across_partitions(spark, tmp_path):
    rows = [record(name, cycle, juld=25000.0) for name in "ab" for cycle in range(1000)]
    records_df = read_records(
        spark, tables.add_rows(tmp_path, stored_profiles=add_record_ids(rows))
    )
    by_partition = proximity.find_encounters(records_df).groupBy(spark_partition_id())
    partition_counts = [n_pairs for _, n_pairs in by_partition.count().collect()]
    assert sum(partition_counts) == 1000**2
    assert max(partition_counts) < 0.3 * sum(partition_counts)


@pytest.mark.usefixtures("like_a_cluster")
def test_position_jumps_flags_exactly_the_injected_outliers(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(tracks, "_STRETCH_FIXES", 7)
    far = (-40.0, 20.0)
    farther = (60.0, -100.0)
    origin = (0.0, 0.0)
    outliers = {5: far, 20: far, 21: farther, 35: far, 36: farther, 37: origin}
    outliers |= dict.fromkeys([50, 51, 52, 65, 67], origin)
    positions = [outliers.get(cycle, (10.0, 100 + cycle / 10)) for cycle in range(80)]
    rows = [
        record("a", n, latitude=y, longitude=x) for n, (y, x) in enumerate(positions)
    ]
    # A float redeployed elsewhere has one implausible track segment but no invalid positions.
    rows += [
        record("moved", n, longitude=100.0 if n < 10 else -30.0) for n in range(20)
    ]
    data_dir = tables.add_rows(tmp_path, stored_profiles=add_record_ids(rows))
    actual = analyses.position_jumps(spark, data_dir)
    assert_same_rows(
        [row[:4] for row in as_tuples(actual)],
        [("a", n, *outliers[n]) for n in outliers],
    )
    assert_same_rows(
        actual,
        duck.query(data_dir, sql.load_statement("position_jumps")),
        tolerance=1e-7,
    )


def test_drift_currents_recovers_velocity_despite_position_jump(spark, tmp_path):
    step = 10 / math.radians(6371)
    rows = [
        record("a", n, latitude=1 - n * step, longitude=1 + 3 * n * step)
        for n in range(10)
    ]
    rows[4] |= {"latitude": -50.0}
    data_dir = tables.add_rows(tmp_path, stored_profiles=add_record_ids(rows))
    assert_same_rows(
        analyses.drift_currents(spark, data_dir), [(0, 0, 7, 1, 3.0, -1.0)], 1e-3
    )


def test_grid_gap_fill(spark, data_dir):
    statement = """
        SELECT month, floor(map_lat)::INT, floor(map_lon)::INT, avg(surface_temp), count(*)
        FROM surface_fixes GROUP BY ALL"""
    rows = as_tuples(duck.query(data_dir, sql.with_shared_ctes(statement)))
    observed, counts = ({row[:3]: row[n] for row in rows} for n in (3, 4))
    temps, fill_iteration = observed, dict.fromkeys(observed, 0)
    for iteration in range(1, 9):
        neighbour_temps = defaultdict(list)
        for (month, lat, lon), temp in temps.items():
            for y, x in (
                (lat + 1, lon),
                (lat - 1, lon),
                (lat, lon + 1),
                (lat, lon - 1),
            ):
                if -90 <= y < 90:
                    neighbour_temps[month, y, (x + 180) % 360 - 180].append(temp)
        temps = {
            cell: sum(values) / len(values) for cell, values in neighbour_temps.items()
        } | observed
        fill_iteration = dict.fromkeys(temps, iteration) | fill_iteration
    expected = [
        (*cell, temp, fill_iteration[cell], counts.get(cell, 0))
        for cell, temp in temps.items()
    ]
    assert_same_rows(analyses.grid_gap_fill(spark, data_dir), expected, tolerance=1e-9)


def test_approx_coverage(spark, data_dir):
    statement = """
        SELECT (floor(map_lat / 10) * 10)::INT AS y, (floor(map_lon / 10) * 10)::INT AS x,
            year(observed_at) AS t, count(*), count(DISTINCT (platform_number, cycle_number)),
            count(DISTINCT platform_number)
        FROM records WHERE observed_at IS NOT NULL AND has_position
        GROUP BY GROUPING SETS ((y, x, t), (y, x), (t))"""
    exact = {
        r[:3]: r[3:]
        for r in as_tuples(duck.query(data_dir, sql.with_shared_ctes(statement)))
    }
    estimated = as_tuples(analyses.approx_coverage(spark, data_dir))
    assert_same_rows(
        [row[:4] for row in estimated], [(*key, n[0]) for key, n in exact.items()]
    )
    for row in estimated:
        assert min(row[4:]) >= 1
        assert row[4:] == pytest.approx(exact[row[:3]][1:], rel=0.05, abs=2)


def test_approx_level_quantiles(spark, data_dir):
    statement = """
        SELECT floor(map_lat / 10) * 10 AS lat, floor(l.pres / 100) * 100 AS depth, l.temp, l.psal
        FROM current_profiles JOIN levels l USING (platform_number, cycle_number)
        WHERE has_position"""
    long_df = (
        duck.query_with_shared_ctes(data_dir, statement).melt(["lat", "depth"]).dropna()
    )
    groups = {
        key: sorted(g.value) for key, g in long_df.groupby(["variable", "lat", "depth"])
    }
    rows = as_tuples(analyses.approx_level_quantiles(spark, data_dir))
    assert sorted(row[:3] for row in rows) == sorted(groups)
    for row in rows:
        values = groups[row[:3]]
        assert row[3:6] == (n := len(values), values[0], values[-1])
        assert sorted(row[6:]) == list(row[6:])
        for q, estimate in zip((0.05, 0.5, 0.95), row[6:]):
            assert (
                estimate
                in values[
                    max(0, math.floor((q - 0.01) * n) - 1) : math.ceil((q + 0.01) * n)
                ]
            )


def test_map_sample_returns_expected_number_of_input_fixes(spark, data_dir):
    statement = """SELECT (floor(map_lat / 5) * 5)::INT, (floor(map_lon / 5) * 5)::INT,
        platform_number, cycle_number, latitude, longitude FROM fixes"""
    fixes = set(as_tuples(duck.query(data_dir, sql.with_shared_ctes(statement))))
    cell_counts = Counter(fix[:2] for fix in fixes)
    sample = as_tuples(analyses.map_sample(spark, data_dir))
    expected = [
        (*cell, rank + 1, n)
        for cell, n in cell_counts.items()
        for rank in range(min(n, 10))
    ]
    assert_same_rows([row[:4] for row in sample], expected)
    assert len({row[:2] + row[4:] for row in sample} & fixes) == len(sample)


def test_map_sample_is_deterministic_and_unbiased(spark, tmp_path):
    # Each cell has one fix from each of four floats; the first float's fix is stored five times.
    rows = [
        record(
            platform, cell, latitude=cell % 20 * 5.0 - 50, longitude=cell // 20 * 5.0
        )
        for cell in range(600)
        for platform in "aaaaabcd"
    ]
    forward_dir = tables.add_rows(
        tmp_path / "forward", stored_profiles=add_record_ids(rows)
    )
    backward_dir = tables.add_rows(
        tmp_path / "backward", stored_profiles=add_record_ids(rows[::-1])
    )
    sample = as_tuples(analyses.map_sample(spark, forward_dir, size=1, seed=9))
    assert_same_rows(analyses.map_sample(spark, backward_dir, size=1, seed=9), sample)
    assert set(
        as_tuples(analyses.map_sample(spark, forward_dir, size=1, seed=10))
    ) != set(sample)
    assert Counter(row[4] for row in sample) == pytest.approx(
        dict.fromkeys("abcd", 150), abs=40
    )


def test_region_extract_without_date_line_crossing(spark, realistic):
    period = datetime(2020, 1, 1, tzinfo=UTC), datetime(2021, 1, 1, tzinfo=UTC)
    region = levels.Region(0, 40, -60, 20, *period, 100, 900)
    statement = f"""FROM ({sql.load_statement("profile_levels")})
        WHERE latitude BETWEEN 0 AND 40 AND longitude BETWEEN -60 AND 20
            AND year(observed_at) = 2020 AND pres BETWEEN 100 AND 900
            AND coalesce(temp, psal) IS NOT NULL"""
    expected = duck.query(realistic, statement)
    assert expected.num_rows > 0
    assert_same_rows(analyses.region_extract(spark, realistic, region=region), expected)


def test_density_and_heat_content(spark, data_dir):
    rows = as_dicts(analyses.density_and_heat_content(spark, data_dir))
    expected_levels = duck.query(data_dir, sql.with_shared_ctes("FROM levels"))
    assert_same_rows([tuple(row.values())[:6] for row in rows], expected_levels)
    for row in rows:
        is_complete = None not in (row["pres"], row["temp"], row["psal"])
        assert 990 < row["density"] < 1090 if is_complete else row["density"] is None

    def compute_heat(points, max_pres):
        if not points.pres.min() <= max_pres <= points.pres.max():
            return None
        pressures = np.r_[0, points.pres[points.pres < max_pres], max_pres]
        temp_integral = np.trapezoid(
            np.interp(pressures, points.pres, points.value), pressures
        )
        return float(temp_integral) * 1e4 / 9.80665 * 3991.87 / 1e9

    temp_profiles = duck.query_with_shared_ctes(
        data_dir, "FROM points WHERE quantity = 'temp' ORDER BY pres"
    )
    actual = {
        tuple(row.values())[:2]: (row["heat_above_300"], row["heat_above_700"])
        for row in rows
    }
    for key, points in temp_profiles.groupby(["platform_number", "cycle_number"]):
        assert actual[key] == pytest.approx(
            (compute_heat(points, 300), compute_heat(points, 700))
        )


def test_expanded_search_prunes_out_of_range_targets(spark, tmp_path, monkeypatch):
    rows = [record(name, n, juld=20000.0 + 30 * n) for name in "ab" for n in range(100)]
    rows += [
        record(
            "far", 1, juld=20000.0, latitude=-10.0, longitude=rows[0]["longitude"] - 179
        )
    ]
    rows += [record("alone", 1, juld=10000.0)]
    data_dir = tables.add_rows(tmp_path, stored_profiles=add_record_ids(rows))
    target_counts = []

    def spy_decisive_pairs(queries_df, targets_df, grid, prune):
        target_counts.append(targets_df.count())
        return grid_search.decisive_pairs(queries_df, targets_df, grid, prune)

    monkeypatch.setattr(nearest, "decisive_pairs", spy_decisive_pairs)
    expected = duck.query(data_dir, sql.load_statement("nearest_other_float"))
    assert_same_rows(
        analyses.nearest_other_float(spark, data_dir), expected, tolerance=1e-7
    )
    assert len(target_counts) > 1 and max(target_counts[1:]) <= 2


def test_dense_cell_boxes_are_not_replicated_for_one_query_point(
    spark, tmp_path, monkeypatch
):
    rows = [record(f"f{n:04d}", 1, juld=25000.0) for n in range(2000)]
    records_df = read_records(
        spark, tables.add_rows(tmp_path, stored_profiles=add_record_ids(rows))
    )
    points_df = proximity.get_search_points(records_df)
    right_dfs = []
    original_join = type(points_df).join

    def spy_join(left, right, *args):
        right_dfs.append(right)
        return original_join(left, right, *args)

    monkeypatch.setattr(type(points_df), "join", spy_join)
    query_df = points_df.filter(col("platform_number") == "f0000")
    assert (
        grid_search.find_nearby_pairs(
            query_df, points_df, grid_search.Grid(50, 10)
        ).count()
        == 1999
    )
    assert max(df.count() for df in right_dfs) <= len(rows)


def test_nearest_shuffles_a_bounded_number_of_rows_per_fix(spark, tmp_path):
    rng = random.Random(5)
    rows = [
        record(
            f"f{n % 100}",
            n,
            juld=rng.uniform(25000, 25200),
            latitude=rng.uniform(-60, 60),
            longitude=rng.uniform(-180, 180),
        )
        for n in range(3000)
    ]
    data_dir = tables.add_rows(tmp_path, stored_profiles=add_record_ids(rows))
    n_shuffled = count_shuffled_rows(
        spark, lambda: analyses.nearest_other_float(spark, data_dir)
    )
    assert 0 < n_shuffled <= 12 * len(rows)


def test_hot_tile_query_points_are_distributed_across_partitions(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(grid_search, "_TILE_SEARCHERS", 20)
    rows = [record("tethered", n, juld=25000.0) for n in range(2000)]
    rows += [record("passing", 1, juld=25000.0)]
    records_df = read_records(
        spark, tables.add_rows(tmp_path, stored_profiles=add_record_ids(rows))
    )
    points_df = proximity.get_search_points(records_df)
    target_df = points_df.filter(col("platform_number") == "passing")
    pairs_df = grid_search.find_nearby_pairs(
        points_df, target_df, grid_search.Grid(50, 10, tile_cells=3)
    )
    partition_counts = [
        n_pairs
        for _, n_pairs in pairs_df.groupBy(spark_partition_id()).count().collect()
    ]
    assert sum(partition_counts) == 2000
    assert max(partition_counts) < 0.3 * sum(partition_counts)


@pytest.mark.parametrize(
    ("n_searchers", "n_fixes", "is_crowded"),
    [(3, 300, False), (300, 300, True), (1, 9000, True)],
)
def test_direct_join_requires_moderate_cell_size_and_few_query_points(
    spark, tmp_path, n_searchers, n_fixes, is_crowded
):
    rows = [record(f"f{n}", n, juld=25000.0) for n in range(n_fixes)]
    records_df = read_records(
        spark, tables.add_rows(tmp_path, stored_profiles=add_record_ids(rows))
    )
    points_df = proximity.get_search_points(records_df)
    grid = grid_search.Grid(50, 10, direct_pairs=10_000)
    queries_df = points_df.filter(col("cycle_number") < n_searchers)
    pairs_df, dense_remainder = grid_search._search_sparse_cells(
        queries_df, points_df, grid
    )
    assert (dense_remainder is not None) == is_crowded
    assert pairs_df.count() == (0 if is_crowded else n_searchers * (n_fixes - 1))


def test_nearest_with_null_keys_and_duplicate_rows(spark, tmp_path):
    fixes = [
        ("a", 1, 0.0),
        (None, 1, 0.5),
        ("b", None, 1.0),
        ("b", 2, 3.0),
        (None, None, 3.0),
    ]
    rows = add_record_ids(
        [
            record("", 0, juld=25000.0, latitude=0.0, longitude=lon)
            | {"platform_number": platform, "cycle_number": cycle}
            for platform, cycle, lon in fixes
        ]
    )
    km_per_degree = math.radians(6371)
    expected = [("a", 1, "b", None, km_per_degree), ("b", None, "a", 1, km_per_degree)]
    expected += [
        ("b", 2, "a", 1, 3 * km_per_degree),
        (None, 1, None, None, None),
        (None,) * 5,
    ]
    data_dir = tables.add_rows(tmp_path, stored_profiles=rows + rows)
    assert_same_rows(
        analyses.nearest_other_float(spark, data_dir), expected, tolerance=1e-7
    )
