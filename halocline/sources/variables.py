"""Specifications for reading documented and undocumented variables from profile files."""

from __future__ import annotations

import re
from dataclasses import dataclass, replace

# A trailing dimension that matches this pattern is the length of a fixed-width string.
_TEXT_DIMENSION = re.compile(r"STRING[0-9]+|DATE_TIME")


@dataclass(frozen=True)
class Variable:
    """A NetCDF variable to read, matched exactly on name, type and dimensions.

    With `first_only`, only index 0 of the outermost dimension is read.
    """

    name: str
    data_type: str
    dimensions: tuple[str, ...]
    first_only: bool = False

    @property
    def is_text(self) -> bool:
        """Whether the variable holds strings. Other char variables hold single-character flags."""
        last_dim = self.dimensions[-1] if self.dimensions else ""
        return (
            self.data_type == "char" and _TEXT_DIMENSION.fullmatch(last_dim) is not None
        )

    @property
    def axes(self) -> tuple[str, ...]:
        """The dimensions that become nested arrays, outermost first."""
        return self.dimensions[int(self.first_only) : -1 if self.is_text else None]

    def accepts(self, data_type: str, dimensions: tuple[str, ...]) -> bool:
        """Return whether the type and dimensions declared in a file match this variable's."""
        return (data_type, dimensions) == (self.data_type, self.dimensions)


@dataclass(frozen=True)
class AnyVariable:
    """A variable matched by name and read with whatever type and dimensions each file declares.

    Its value is a struct. `numbers` (as doubles) or `texts` holds the flattened elements, and
    `shape` the length of each axis. `data_type`, `dimensions` and `fill_value` come from the
    file's declaration. Set `numeric` or `dimensions` to restrict which declarations match.
    """

    name: str
    numeric: bool | None = None
    dimensions: tuple[str, ...] | None = None
    first_only: bool = False

    def accepts(self, data_type: str, dimensions: tuple[str, ...]) -> bool:
        """Return whether the type and dimensions declared in a file satisfy the constraints."""
        return (
            self.numeric in (None, data_type != "char")
            and self.dimensions in (None, dimensions)
            and len(Variable(self.name, data_type, dimensions).axes) >= self.first_only
        )


FileVariable = Variable | AnyVariable

SENSORS = ("PRES", "TEMP", "PSAL")

# The variables of the profile file format: name, type and dimensions.
_VARIABLE_SPECS = (
    # File metadata.
    ("DATA_TYPE", "char", "STRING16"),
    ("FORMAT_VERSION", "char", "STRING4"),
    ("HANDBOOK_VERSION", "char", "STRING4"),
    ("REFERENCE_DATE_TIME", "char", "DATE_TIME"),
    ("DATE_CREATION", "char", "DATE_TIME"),
    ("DATE_UPDATE", "char", "DATE_TIME"),
    # Per-profile metadata.
    ("PLATFORM_NUMBER", "char", "N_PROF STRING8"),
    ("PROJECT_NAME", "char", "N_PROF STRING64"),
    ("PI_NAME", "char", "N_PROF STRING64"),
    ("STATION_PARAMETERS", "char", "N_PROF N_PARAM STRING16"),
    ("CYCLE_NUMBER", "int", "N_PROF"),
    ("DIRECTION", "char", "N_PROF"),
    ("DATA_CENTRE", "char", "N_PROF STRING2"),
    ("DC_REFERENCE", "char", "N_PROF STRING32"),
    ("DATA_STATE_INDICATOR", "char", "N_PROF STRING4"),
    ("DATA_MODE", "char", "N_PROF"),
    ("PLATFORM_TYPE", "char", "N_PROF STRING32"),
    ("FLOAT_SERIAL_NO", "char", "N_PROF STRING32"),
    ("FIRMWARE_VERSION", "char", "N_PROF STRING32"),
    ("WMO_INST_TYPE", "char", "N_PROF STRING4"),
    ("JULD", "double", "N_PROF"),
    ("JULD_QC", "char", "N_PROF"),
    ("JULD_LOCATION", "double", "N_PROF"),
    ("LATITUDE", "double", "N_PROF"),
    ("LONGITUDE", "double", "N_PROF"),
    ("POSITION_QC", "char", "N_PROF"),
    ("POSITIONING_SYSTEM", "char", "N_PROF STRING8"),
    ("PROFILE_PRES_QC", "char", "N_PROF"),
    ("PROFILE_TEMP_QC", "char", "N_PROF"),
    ("PROFILE_PSAL_QC", "char", "N_PROF"),
    ("VERTICAL_SAMPLING_SCHEME", "char", "N_PROF STRING256"),
    ("CONFIG_MISSION_NUMBER", "int", "N_PROF"),
    # Per-level measurements.
    ("PRES", "float", "N_PROF N_LEVELS"),
    ("PRES_QC", "char", "N_PROF N_LEVELS"),
    ("PRES_ADJUSTED", "float", "N_PROF N_LEVELS"),
    ("PRES_ADJUSTED_QC", "char", "N_PROF N_LEVELS"),
    ("PRES_ADJUSTED_ERROR", "float", "N_PROF N_LEVELS"),
    ("TEMP", "float", "N_PROF N_LEVELS"),
    ("TEMP_QC", "char", "N_PROF N_LEVELS"),
    ("TEMP_ADJUSTED", "float", "N_PROF N_LEVELS"),
    ("TEMP_ADJUSTED_QC", "char", "N_PROF N_LEVELS"),
    ("TEMP_ADJUSTED_ERROR", "float", "N_PROF N_LEVELS"),
    ("PSAL", "float", "N_PROF N_LEVELS"),
    ("PSAL_QC", "char", "N_PROF N_LEVELS"),
    ("PSAL_ADJUSTED", "float", "N_PROF N_LEVELS"),
    ("PSAL_ADJUSTED_QC", "char", "N_PROF N_LEVELS"),
    ("PSAL_ADJUSTED_ERROR", "float", "N_PROF N_LEVELS"),
    # Processing history.
    ("HISTORY_INSTITUTION", "char", "N_HISTORY N_PROF STRING4"),
    ("HISTORY_STEP", "char", "N_HISTORY N_PROF STRING4"),
    ("HISTORY_SOFTWARE", "char", "N_HISTORY N_PROF STRING4"),
    ("HISTORY_SOFTWARE_RELEASE", "char", "N_HISTORY N_PROF STRING4"),
    ("HISTORY_REFERENCE", "char", "N_HISTORY N_PROF STRING64"),
    ("HISTORY_DATE", "char", "N_HISTORY N_PROF DATE_TIME"),
    ("HISTORY_ACTION", "char", "N_HISTORY N_PROF STRING4"),
    ("HISTORY_PARAMETER", "char", "N_HISTORY N_PROF STRING16"),
    ("HISTORY_START_PRES", "float", "N_HISTORY N_PROF"),
    ("HISTORY_STOP_PRES", "float", "N_HISTORY N_PROF"),
    ("HISTORY_PREVIOUS_VALUE", "float", "N_HISTORY N_PROF"),
    ("HISTORY_QCTEST", "char", "N_HISTORY N_PROF STRING16"),
    # Calibrations.
    ("PARAMETER", "char", "N_PROF N_CALIB N_PARAM STRING16"),
    ("SCIENTIFIC_CALIB_EQUATION", "char", "N_PROF N_CALIB N_PARAM STRING256"),
    ("SCIENTIFIC_CALIB_COEFFICIENT", "char", "N_PROF N_CALIB N_PARAM STRING256"),
    ("SCIENTIFIC_CALIB_COMMENT", "char", "N_PROF N_CALIB N_PARAM STRING256"),
    ("SCIENTIFIC_CALIB_DATE", "char", "N_PROF N_CALIB N_PARAM DATE_TIME"),
)

DOCUMENTED_VARIABLES = {
    name: Variable(name, data_type, tuple(dimensions.split()))
    for name, data_type, dimensions in _VARIABLE_SPECS
}


def whole_variable(variable: str | FileVariable) -> FileVariable:
    """Return a spec that reads all of a variable. Undocumented names resolve to `AnyVariable`."""
    if isinstance(variable, str):
        return DOCUMENTED_VARIABLES.get(variable) or AnyVariable(variable)
    return variable


def first_profile(variable: str | FileVariable) -> FileVariable:
    """Return a spec that reads index 0 of a variable's outermost dimension, usually `N_PROF`."""
    spec = whole_variable(variable)
    if isinstance(spec, Variable) and not spec.axes:
        raise ValueError(
            f"{spec.name} holds a single value; read it with whole_variable."
        )
    return replace(spec, first_only=True)
