"""Forecast a float's next surface position from the velocities of its previous trajectory legs.

An autoregressive model fits a coefficient for each of the two previous velocities. Positions are
represented as unit vectors, so tracks may cross the date line or a pole.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    any_value,
    array,
    atan2,
    coalesce,
    col,
    degrees,
    explode,
    hypot,
    least,
    lit,
    struct,
    try_divide,
    when,
)

from halocline.functions import geo
from halocline.models import least_squares
from halocline.operators import ordering, profiles, tracks
from halocline.operators.profiles import PROFILE_KEY
from halocline.operators.relational import unnest
from halocline.workspace import materialize

# Limit how far a velocity is extrapolated, because currents change over time.
_MAX_DAYS = 30.0

_VELOCITY_COLUMNS = ["velocity", "last_velocity", "earlier_velocity"]


def forecast(records_df: DataFrame, cutoff: datetime) -> DataFrame:
    """Train on position fixes before `cutoff` and forecast each later fix from its predecessors.

    `error_km` is the forecast error; `stay_error_km` is the error of a no-movement baseline.
    """
    legs_df = materialize(_build_trajectory_legs(records_df))
    observed_at = profiles.observed_at()
    prev_fix = col("last")
    training_df = unnest(
        legs_df.filter(observed_at < cutoff).select(_VELOCITY_COLUMNS).dropna(),
        _VELOCITY_COLUMNS,
        "axis",
    )
    target, *features = map(col, _VELOCITY_COLUMNS)
    weights = (
        training_df.agg(least_squares.linear_fit(features, target)).first()[0].slopes
    )

    horizon_days = least(col("juld") - prev_fix.juld, lit(_MAX_DAYS))
    start_position = [prev_fix.place[axis] for axis in range(3)]
    x, y, z = (
        coord
        + horizon_days
        * sum(w * coalesce(v[axis], lit(0.0)) for w, v in zip(weights, features))
        for axis, coord in enumerate(start_position)
    )
    predictions_df = legs_df.filter(
        (observed_at >= cutoff) & col("has_two_before")
    ).withColumns(
        {
            "predicted_latitude": degrees(atan2(z, hypot(x, y))),
            "predicted_longitude": degrees(atan2(y, x)),
        }
    )
    actual_position = [col("place")[axis] for axis in range(3)]
    predicted_position = geo.unit_vector(
        col("predicted_latitude"), col("predicted_longitude")
    )
    return predictions_df.select(
        *PROFILE_KEY,
        "latitude",
        "longitude",
        "predicted_latitude",
        "predicted_longitude",
        geo.great_circle_distance_km(predicted_position, actual_position).alias(
            "error_km"
        ),
        geo.great_circle_distance_km(start_position, actual_position).alias(
            "stay_error_km"
        ),
    )


def _build_trajectory_legs(records_df: DataFrame) -> DataFrame:
    """Return each fix with its previous fix (`last`), leg velocity and two lagged velocities."""
    position = array(*geo.unit_vector(col("latitude"), col("longitude")))
    numbered_df = tracks.with_track_windows(
        tracks.get_track_points(records_df), seq=ordering.row_number()
    )
    fix = struct(
        "cycle_number", "juld", "latitude", "longitude", position.alias("place")
    )
    # Build the lags by replicating each fix to its own sequence number and the next three.
    lags = list(range(len(_VELOCITY_COLUMNS) + 1))
    lag = col("age")
    exploded_df = numbered_df.withColumn("fix", fix).withColumn(
        "age", explode(lit(lags))
    )
    lagged_df = exploded_df.groupBy("platform_number", col("seq") + lag).agg(
        *(any_value(when(lag == n, col("fix")), True).alias(f"fix_{n}") for n in lags)
    )
    fixes = [col(f"fix_{n}") for n in lags]
    return lagged_df.filter(fixes[0].isNotNull()).select(
        "platform_number",
        "fix_0.*",
        fixes[1].alias("last"),
        fixes[2].isNotNull().alias("has_two_before"),
        *(
            _velocity(a, b).alias(name)
            for name, a, b in zip(_VELOCITY_COLUMNS, fixes[1:], fixes)
        ),
    )


def _velocity(start: Column, end: Column) -> Column:
    days = end.juld - start.juld
    displacement = [end.place[axis] - start.place[axis] for axis in range(3)]
    is_plausible = (
        geo.vector_length(displacement) * geo.EARTH_RADIUS_KM
        < days * tracks.MAX_KM_PER_DAY
    )
    return when(
        is_plausible, array(*(try_divide(delta, days) for delta in displacement))
    )
