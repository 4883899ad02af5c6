"""Declarative converters that map each index entry and its file to a row.

    depth = Converter([
        Field("float_id", "string", first_profile("PLATFORM_NUMBER")),
        Field("deepest", "double", first_profile("PRES"), convert=F.array_max),
        Field("oxygen", "array<double>", first_profile("DOXY")),
        Field("temp", "array<double>", (first_profile("TEMP"), first_profile("TEMP_QC")), mask),
        Field("name", "string", from_entry(lambda entry: file_name(entry.path))),
    ])
    depth.convert(entries, archive)

An entry produces a row only if every extractor returns a value. Each file is fetched and decoded
once regardless of the number of fields, and is skipped if an entry extractor rejects the entry.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    array_distinct,
    coalesce,
    col,
    concat,
    get,
    isnull,
    lit,
    size,
    struct,
    transform,
    when,
)
from pyspark.sql.types import ArrayType, DataType, StructField, StructType

from halocline.sources import netcdf
from halocline.sources.archive import NOT_FOUND_MESSAGE, Archive, read_listed_files
from halocline.sources.variables import AnyVariable, FileVariable, first_profile

PROBLEMS_TYPE = "array<struct<variable string, reason string>>"

# Lossless widening conversions for each numeric type.
_WIDER_TYPES = {
    "tinyint": ("smallint", "int", "bigint", "double"),
    "smallint": ("int", "bigint", "double"),
    "int": ("bigint", "double"),
    "float": ("double",),
}


class Entry(NamedTuple):
    """The index entry columns available to an extractor."""

    path: Column
    date_update: Column


@dataclass(frozen=True)
class EntryExtractor:
    """An extractor that computes a value from the index entry alone."""

    expression: Callable[[Entry], Column]

    def column(self) -> Column:
        """Apply the expression to the `path` and `date_update` columns."""
        return self.expression(Entry(col("path"), col("date_update")))


Extractor = FileVariable | EntryExtractor


def from_entry(expression: Callable[[Entry], Column]) -> EntryExtractor:
    """Create an extractor that reads the entry instead of its file. Null counts as missing."""
    return EntryExtractor(expression)


@dataclass(frozen=True)
class Field:
    """The definition of one output column.

    `convert` is any column function, including a pandas UDF. It receives the extracted value, with
    32-bit floats widened losslessly, and only for entries that produce a row. It may return null.
    With a tuple of extractors, it receives one argument per extractor.

    Without `convert`, a variable specified only by name yields its numeric or string values,
    depending on `data_type`: all of them for an array type, otherwise the first.
    """

    name: str
    data_type: str | DataType
    extractor: Extractor | tuple[Extractor, ...]
    convert: Callable[..., Column] | None = None

    def __post_init__(self) -> None:
        if len(self.extractors) != 1 and self.convert is None:
            raise ValueError(
                f"Field {self.name} needs a function that combines its extractors."
            )

    @property
    def extractors(self) -> tuple[Extractor, ...]:
        return (
            self.extractor if isinstance(self.extractor, tuple) else (self.extractor,)
        )


class Converter:
    """Converts index entries and their files to rows according to an ordered list of fields."""

    def __init__(self, fields: Iterable[Field]) -> None:
        self.fields = tuple(fields)
        self.names = [field.name for field in self.fields]
        if len({name.lower() for name in self.names}) < len(self.names):
            raise ValueError(
                f"Field names must differ, whatever their case: {self.names}"
            )
        file_variables = (
            e for f in self.fields for e in f.extractors if isinstance(e, FileVariable)
        )
        self._columns = {
            variable: f"_raw_{n}" for n, variable in enumerate(file_variables)
        }
        self._variables = {
            column: variable for variable, column in self._columns.items()
        }

    @property
    def schema(self) -> StructType:
        """The schema of the converted rows."""
        return StructType(
            [StructField(f.name, _parse_data_type(f.data_type)) for f in self.fields]
        )

    def convert(
        self, entries: DataFrame, archive: Archive, *extra_cols: str
    ) -> DataFrame:
        """Return one row per entry with a value for every field, passing through `extra_cols`."""
        return self.records(self.extract_listed(entries, archive), *extra_cols)

    def extract(self, files: DataFrame) -> DataFrame:
        """Replace each file's `content` with raw values and a `problems` array, usually empty."""
        decoded = netcdf.read_variables(files, self._variables)
        variable_problems = concat(
            transform("missing", lambda name: _problem(name, "missing_variable")),
            transform("mistyped", lambda name: _problem(name, "wrong_type")),
        )
        has_null = array_contains(
            array(lit(False), *map(isnull, self._variables)), True
        )
        problems = (
            when(col("absent"), _file_problem("absent"))
            .when(~col("readable"), _file_problem("unreadable"))
            .when(
                has_null & (size(variable_problems) == 0), _file_problem("no_profiles")
            )
            .otherwise(array_distinct(variable_problems))
        )
        passthrough_cols = files.drop("content").columns
        return decoded.select(
            *passthrough_cols, *self._variables, problems.alias("problems")
        )

    def extract_listed(self, entries: DataFrame, archive: Archive) -> DataFrame:
        """Add raw values, `problems` and, for an absent file, the source's `error` to every entry.

        A bad file affects only its own entries.
        """
        entry_checks = [
            when(extractor.column().isNull(), _problem(lit(field.name), "no_value"))
            for field in self.fields
            for extractor in field.extractors
            if isinstance(extractor, EntryExtractor)
        ]
        should_fetch = coalesce(*entry_checks).isNull() if entry_checks else lit(True)
        entry_problems = array_distinct(array_compact(array(*entry_checks)))
        file_problems = coalesce("problems", _file_problem("absent"))
        problems = when(should_fetch, file_problems).otherwise(entry_problems)
        error = when(isnull("problems"), NOT_FOUND_MESSAGE).otherwise(col("error"))
        extracted = read_listed_files(entries, archive, self.extract, should_fetch)
        return extracted.withColumns(
            {"problems": problems, "error": when(should_fetch, error)}
        )

    def records(self, extracted: DataFrame, *extra_cols: str) -> DataFrame:
        """Return the extracted rows that have no problems, cast to the declared schema."""
        valid_df = extracted.where(size("problems") == 0)
        values = [self._value(field) for field in self.fields]
        columns = []
        for value, actual, declared in zip(
            values, valid_df.select(*values).schema, self.schema
        ):
            if not _is_compatible_type(actual.dataType, declared.dataType):
                raise TypeError(
                    f"Field {declared.name} is declared as {declared.dataType.simpleString()} "
                    f"but its value is {actual.dataType.simpleString()}."
                )
            columns.append(value.cast(declared.dataType).alias(declared.name))
        return valid_df.select(
            *columns, *(name for name in extra_cols if name not in self.names)
        )

    def _value(self, field: Field) -> Column:
        def to_column(extractor: Extractor) -> Column:
            if isinstance(extractor, EntryExtractor):
                return extractor.column()
            raw = col(self._columns[extractor])
            if field.convert:
                return raw.cast(netcdf.spark_type(extractor).replace("float", "double"))
            return (
                _cast_to_declared_type(raw, field)
                if isinstance(extractor, AnyVariable)
                else raw
            )

        values = list(map(to_column, field.extractors))
        return field.convert(*values) if field.convert else values[0]


def get_skipped_entries(extracted: DataFrame, *extra_cols: str) -> DataFrame:
    """Return `path`, `date_update`, `problems` and `error` for entries that produce no row.

    The entry columns named in `extra_cols` are appended.
    """
    skipped_df = extracted.where(size("problems") > 0)
    return skipped_df.select("path", "date_update", "problems", "error", *extra_cols)


def _parse_data_type(data_type: str | DataType) -> DataType:
    return DataType.fromDDL(data_type) if isinstance(data_type, str) else data_type


def _cast_to_declared_type(raw_struct: Column, field: Field) -> Column:
    declared = _parse_data_type(field.data_type)
    elements = raw_struct["texts" if "string" in declared.simpleString() else "numbers"]
    return elements if isinstance(declared, ArrayType) else get(elements, 0)


def _is_compatible_type(actual: DataType, declared: DataType) -> bool:
    if isinstance(actual, ArrayType) and isinstance(declared, ArrayType):
        return _is_compatible_type(actual.elementType, declared.elementType)
    type_name = actual.simpleString()
    return declared.simpleString() in (type_name, *_WIDER_TYPES.get(type_name, ()))


def _problem(variable: Column, reason: str) -> Column:
    return struct(variable.alias("variable"), lit(reason).alias("reason"))


def _file_problem(reason: str) -> Column:
    return array(_problem(lit(None).cast("string"), reason))


# The columns of the standard profile row that come from the file. Each is the first profile's
# value of the variable with the same name in upper case.
_FILE_COLUMNS = {
    "juld": "double",
    "cycle_number": "int",
    "float_serial_no": "string",
    "pres": "array<double>",
    "temp": "array<double>",
    "psal": "array<double>",
    "longitude": "double",
    "latitude": "double",
    "config_mission_number": "int",
    "platform_type": "string",
    "project_name": "string",
    "platform_number": "string",
}

FILE_CONVERTER = Converter(
    Field(name, data_type, first_profile(name.upper()))
    for name, data_type in _FILE_COLUMNS.items()
)

# The standard row takes its update timestamp from the index; the one inside a file can be stale.
PROFILE_CONVERTER = Converter(
    [
        *FILE_CONVERTER.fields,
        Field("date_update", "string", from_entry(lambda e: e.date_update)),
    ]
)
