"""Converter for dissolved oxygen, which only some floats measure and the standard schema omits."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import array_min, array_position, get, isnan, transform, when

from halocline.operators.converter import Converter, Field, from_entry
from halocline.operators.file_contents import GOOD_FLAGS
from halocline.sources.variables import AnyVariable, first_profile

_LEVEL_DIMENSIONS = ("N_PROF", "N_LEVELS")
_PRESSURE = first_profile("PRES")
_SCREENING_VARIABLES = (
    first_profile(AnyVariable("DOXY", numeric=True, dimensions=_LEVEL_DIMENSIONS)),
    first_profile(AnyVariable("DOXY_QC", numeric=False, dimensions=_LEVEL_DIMENSIONS)),
    first_profile("PRES_QC"),
)


def _screen_oxygen(oxygen: Column, flags: Column, pressure_flags: Column) -> Column:
    """Return oxygen per level, or null where it is NaN, a fill value or fails either QC flag."""

    def mask_invalid(value: Column, level: Column) -> Column:
        passes_qc = flags["texts"][level].isin(*GOOD_FLAGS) & pressure_flags[
            level
        ].isin(*GOOD_FLAGS)
        return when(
            passes_qc & ~isnan(value) & ~value.eqNullSafe(oxygen["fill_value"]), value
        )

    return transform(oxygen["numbers"], mask_invalid)


def _min_oxygen(*screening: Column) -> Column:
    return array_min(_screen_oxygen(*screening))


def _pressure_at_min_oxygen(pressure: Column, *screening: Column) -> Column:
    level = array_position(_screen_oxygen(*screening), _min_oxygen(*screening)) - 1
    return get(pressure, level.cast("int"))


OXYGEN_CONVERTER = Converter(
    [
        Field("path", "string", from_entry(lambda entry: entry.path)),
        Field("date_update", "string", from_entry(lambda entry: entry.date_update)),
        Field("platform_number", "string", first_profile("PLATFORM_NUMBER")),
        Field("juld", "double", first_profile("JULD")),
        Field("pres", "array<double>", _PRESSURE),
        Field("doxy", "array<double>", _SCREENING_VARIABLES, _screen_oxygen),
        Field("min_doxy", "double", _SCREENING_VARIABLES, _min_oxygen),
        Field(
            "pres_at_min",
            "double",
            (_PRESSURE, *_SCREENING_VARIABLES),
            _pressure_at_min_oxygen,
        ),
    ]
)
