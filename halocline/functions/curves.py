"""Per-row array expressions for a profile's temperature or salinity curve over pressure."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    get,
    least,
    lit,
    size,
    sort_array,
    struct,
    transform,
    when,
)

from halocline.functions.measurements import array_sum, is_valid


def bind_once(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate `value` once and reuse it throughout `body`.

    Spark does not eliminate common subexpressions inside lambdas.
    """
    return transform(array(value), lambda bound_value: body(bound_value))[0]


def build_curve(quantity: str) -> Column:
    """Return the levels with valid `pres` and `quantity` as (`pres`, `level`, `value`) structs.

    Points are sorted by ascending pressure and deduplicated on it, keeping the first level.
    """
    levels = transform(
        "pres",
        lambda pres, level: struct(
            pres.alias("pres"),
            level.alias("level"),
            get(quantity, level).alias("value"),
        ),
    )
    valid_levels = F.filter(
        levels, lambda x: is_valid("pres", x.pres) & is_valid(quantity, x.value)
    )

    def deduplicate_by_pressure(points: Column) -> Column:
        return F.filter(
            points, lambda x, i: ~x.pres.eqNullSafe(get(points, i - 1).pres)
        )

    return bind_once(sort_array(valid_levels), deduplicate_by_pressure)


def integrate_curve(points: Column, max_pres: float) -> Column:
    """Integrate a curve over pressure from the surface to `max_pres` with the trapezoidal rule.

    Water above the first point is assumed to be well mixed (constant value). Returns null if
    `max_pres` is outside the curve's pressure range.
    """

    def integrate_layer(lower: Column, index: Column) -> Column:
        upper = get(points, index - 1)
        thickness = least(lower.pres, lit(float(max_pres))) - upper.pres
        slope = (lower.value - upper.value) / (lower.pres - upper.pres)
        return (
            when(index == 0, lower.pres * lower.value)
            .when(thickness > 0, thickness * (upper.value + slope * thickness / 2))
            .otherwise(0.0)
        )

    in_range = (get(points, 0).pres <= max_pres) & (
        get(points, size(points) - 1).pres >= max_pres
    )
    return when(in_range, array_sum(transform(points, integrate_layer)))
