"""Check exact models against NumPy and learned models by their accuracy on held-out data."""

import math
import random
import re

import numpy as np
import pytest

from halocline.models import objective_analysis
from halocline.sources.tables import read_records
from tests.support import duck, tables
from tests.support.tables import add_record_ids, record

KEY_COLUMNS = ["platform_number", "cycle_number"]
FORECAST_START_JULD = 26114


@pytest.fixture(autouse=True)
def in_many_partitions(configure):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})


def to_pandas(df):
    return df.toArrow().to_pandas()


def load_complete_vectors(data_dir, quantities, pressures):
    long_df = duck.query_with_shared_ctes(
        data_dir, f"FROM interpolated WHERE pres IN {pressures}"
    )
    return long_df.pivot(index=KEY_COLUMNS, columns="pres", values=quantities).dropna()


def great_circle_km(lat_a, lon_a, lat_b, lon_b):
    a = np.radians(lat_a)
    b = np.radians(lat_b)
    dlon = np.radians(lon_b - lon_a)
    cross_norm = np.hypot(
        np.cos(b) * np.sin(dlon),
        np.cos(a) * np.sin(b) - np.sin(a) * np.cos(b) * np.cos(dlon),
    )
    return 6371 * np.arctan2(
        cross_norm, np.sin(a) * np.sin(b) + np.cos(a) * np.cos(b) * np.cos(dlon)
    )


def test_objective_analysis_recovers_field_in_unobserved_cells(spark, tmp_path):
    def compute_true_temp(lat, lon):
        eddies = 2 * np.sin(np.radians(lon) * 12) * np.cos(np.radians(lat) * 12)
        return 25 * np.cos(np.radians(lat)) + eddies

    rng, rows = random.Random(6), []
    for n in range(700):
        lat, lon = rng.uniform(-40, 40), (rng.uniform(120, 240) + 180) % 360 - 180
        temp = [float(compute_true_temp(lat, lon)) + rng.gauss(0, 0.2)] * 5
        rows.append(record(f"f{n}", 1, latitude=lat, longitude=lon, temp=temp))
    rows.append(record("polar", 1, latitude=89.0, longitude=0.0, temp=[0.0] * 5))
    records_df = read_records(
        spark, tables.add_rows(tmp_path, stored_profiles=add_record_ids(rows))
    )
    maps = to_pandas(objective_analysis.analyse(records_df, pressures=[10]))

    assert not maps.duplicated(["variable", "cell_lat", "cell_lon"]).any()
    assert (maps.groupby("variable").n_profiles.sum() == len(rows)).all()
    assert np.allclose(maps[maps.variable == "psal"].value, 35.45)
    temp = maps[maps.variable == "temp"]
    assert temp[temp.cell_lat == 87].cell_lon.nunique() == 120

    in_region = (temp.cell_lat.abs() < 35) & (temp.cell_lon.abs() > 125)
    gaps = temp[in_region & (temp.n_profiles == 0)]
    residuals = gaps.value - compute_true_temp(gaps.cell_lat + 1.5, gaps.cell_lon + 1.5)
    assert len(gaps) > 300
    assert residuals.std() < 0.35
    assert (residuals.abs() < 2 * gaps.error).mean() > 0.85
    assert (
        temp[temp.n_profiles > 0].error.mean()
        < gaps.error.mean()
        < temp[~in_region].error.mean()
    )


def test_objective_analysis_outperforms_background_on_held_out_profiles(
    spark, realistic
):
    statement = """
        SELECT i.pres, year(observed_at) AS year, month(observed_at) AS month, i.temp, i.psal,
            floor(map_lat / 3) * 3 AS cell_lat, floor(map_lon / 3) * 3 AS cell_lon
        FROM interpolated i JOIN fixes USING (platform_number, cycle_number)
        WHERE cycle_number % 5 = 0"""
    cell_keys = ["pres", "year", "month", "cell_lat", "cell_lon"]
    held_out = (
        duck.query_with_shared_ctes(realistic, statement)
        .melt(cell_keys, value_name="measured")
        .dropna()
    )
    train_df = read_records(spark, realistic).where("cycle_number % 5 != 0")
    maps = to_pandas(objective_analysis.analyse(train_df)).merge(
        held_out, on=["variable", *cell_keys]
    )
    abs_errors = maps[["value", "background"]].sub(maps.measured, axis=0).abs()
    mae = abs_errors.groupby(maps.variable).mean()
    assert len(maps) > 1000 and (mae.value < 0.9 * mae.background).all()
