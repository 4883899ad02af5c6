"""Table scans over NetCDF files.

Each scan takes a batch or streaming DataFrame with a binary `content` column and replaces that
column with the decoded data. Decoding runs in the task that read the bytes, so they are never
shuffled. Python only extracts values from the files; all further processing is left to Spark.

A scan lowers the session's size limit for Arrow batches, unless one has been set.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator, Mapping

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrays_zip, inline
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from halocline.functions.text import WHITESPACE_AND_CONTROL_CHARS
from halocline.session import limit_arrow_batches
from halocline.sources._classic_header import (
    DTYPES,
    Attribute,
    Dataset,
    Declaration,
    HeaderCache,
    diagnose_open_failure,
    try_open,
)
from halocline.sources.variables import (
    AnyVariable,
    FileVariable,
    Variable,
    whole_variable,
)

_SPARK_TYPES = {"byte": "tinyint", "char": "string", "short": "smallint"}
_LIMIT_ATTRIBUTES = ("_FillValue", "valid_min", "valid_max")
_VARIABLES_COLUMN = (
    "variables array<struct<name string, data_type string, dimensions array<string>>>"
)
_ANY_VARIABLE_TYPE = (
    "struct<data_type string, dimensions array<string>, shape array<int>, "
    "numbers array<double>, texts array<string>, fill_value double>"
)

# Maximum files and bytes decoded at a time, regardless of the session's Arrow batch size.
_BATCH_FILES, _BATCH_BYTES = 1024, 4 * 2**20

_Slice = tuple[list[int], bytes]


class _Batch:
    """The parsed files of one Arrow batch (None if unreadable) and their distinct layouts."""

    def __init__(
        self, contents: list[bytes | None], header_cache: dict, schema: pa.Schema
    ) -> None:
        datasets = [try_open(content, header_cache) for content in contents]
        self.contents = contents
        self.datasets = datasets
        self._schema = schema
        layouts_by_id = {id(d.variables): d.variables for d in datasets if d}
        index_by_id = {layout_id: i for i, layout_id in enumerate(layouts_by_id)}
        self.layouts = list(layouts_by_id.values())
        self.layout_of_file = [d and index_by_id[id(d.variables)] for d in datasets]

    def per_file(self, column: str, extract: Callable[[Dataset], object]) -> pa.Array:
        return pa.array(
            [d and extract(d) for d in self.datasets], self._schema.field(column).type
        )

    def per_layout(self, column: str, extract: Callable[[tuple], object]) -> pa.Array:
        layout_values = pa.array(
            map(extract, self.layouts), self._schema.field(column).type
        )
        return layout_values.take(pa.array(self.layout_of_file, pa.int32()))

    def values(self, column: str, variable: FileVariable) -> pa.Array:
        positions = {
            i: _find_variable_index(layout, variable)
            for i, layout in enumerate(self.layouts)
        }
        locations = list(zip(self.datasets, map(positions.get, self.layout_of_file)))
        slices = [
            None if i is None else d.values(i, variable.first_only)
            for d, i in locations
        ]
        if isinstance(variable, Variable):
            return _decode_nested_array(variable, slices)
        structs = [
            s and _decode_any_variable(d.variables[i], *s)
            for (d, i), s in zip(locations, slices)
        ]
        return pa.array(structs, self._schema.field(column).type)


def read_variables(
    files: DataFrame,
    variables: Iterable[str | FileVariable] | Mapping[str, FileVariable],
) -> DataFrame:
    """Return one row per file and one column per variable: nested arrays or `AnyVariable` structs.

    Column names are the mapping's keys, or else the lowercased variable names. A column is null
    if the file lacks its variable. Strings are trimmed; flags and numbers are left raw.
    Also adds `absent` (null content), `readable`, `n_profiles` and, for readable files, the
    names of the `missing` and `mistyped` variables.
    """
    if not isinstance(variables, Mapping):
        variables = {item.name.lower(): item for item in map(whole_variable, variables)}
    requested = list(variables.values())

    def find_missing(layout: tuple[Declaration, ...]) -> list[str]:
        names = {declaration.name for declaration in layout}
        return [variable.name for variable in requested if variable.name not in names]

    def find_mistyped(layout: tuple[Declaration, ...]) -> list[str]:
        unmatched = [
            variable.name
            for variable in requested
            if _find_variable_index(layout, variable) is None
        ]
        return [name for name in unmatched if name not in find_missing(layout)]

    def decode(batch: _Batch) -> list[pa.Array]:
        return [
            batch.per_file(
                "n_profiles", lambda dataset: dataset.sizes.get("N_PROF", 0)
            ),
            batch.per_layout("missing", find_missing),
            batch.per_layout("mistyped", find_mistyped),
            *map(batch.values, variables, requested),
        ]

    added_columns = [
        "n_profiles int",
        "missing array<string>",
        "mistyped array<string>",
    ]
    added_columns += [
        f"`{column}` {spark_type(variable)}" for column, variable in variables.items()
    ]
    return _scan(files, ", ".join(added_columns), decode)


def read_headers(files: DataFrame) -> DataFrame:
    """Return one row per file with `format_version`, `dimensions`, `attributes` and `variables`.

    All four are null unless the file is `readable`. `text` is null for numeric attributes.
    """

    def decode(batch: _Batch) -> list[pa.Array]:
        return [
            batch.per_file("format_version", lambda dataset: dataset.version),
            batch.per_file("dimensions", lambda dataset: list(dataset.sizes.items())),
            batch.per_file(
                "attributes",
                lambda d: [(a.name, _decode_text_attribute(a)) for a in d.attributes],
            ),
            batch.per_layout("variables", _signatures),
        ]

    added_ddl = (
        "format_version int, dimensions map<string, int>, "
        f"attributes array<struct<name string, text string>>, {_VARIABLES_COLUMN}"
    )
    return _scan(files, added_ddl, decode)


def read_layouts(files: DataFrame) -> DataFrame:
    """Return `variables` layouts with their `files` (`path`, `format_version`, `n_profiles`).

    Every readable file appears once. A layout is far larger than the per-file fields, so files
    are grouped by layout within each batch; the same layout may recur in other batches.
    """
    schema = StructType.fromDDL(
        f"{_VARIABLES_COLUMN}, files array<struct<path string, format_version int, n_profiles int>>"
    )
    arrow_schema = to_arrow_schema(schema)

    def group_by_layout(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        header_cache = HeaderCache()
        for batch in _small_batches(batches):
            parsed = _Batch(
                batch.column("content").to_pylist(), header_cache, arrow_schema
            )
            paths = batch.column("path").to_pylist()
            groups = [[] for _ in parsed.layouts]
            for path, dataset, layout_index in zip(
                paths, parsed.datasets, parsed.layout_of_file
            ):
                if dataset:
                    groups[layout_index].append(
                        (path, dataset.version, dataset.sizes.get("N_PROF", 0))
                    )
            columns = {
                "variables": list(map(_signatures, parsed.layouts)),
                "files": groups,
            }
            yield pa.RecordBatch.from_pydict(columns, arrow_schema)

    limit_arrow_batches(files.sparkSession)
    return files.select("path", "content").mapInArrow(group_by_layout, schema)


def read_faults(files: DataFrame) -> DataFrame:
    """Return one row per file, with a `fault` if the file has content but is not `readable`.

    A fault has a `message` and a `cause`: empty, hdf5, foreign, bad_header or cut_data.
    """
    fault_type = pa.struct({"cause": pa.string(), "message": pa.string()})

    def decode(batch: _Batch) -> list[pa.Array]:
        parsed = zip(batch.contents, batch.datasets)
        return [
            pa.array(
                [
                    None if d or c is None else diagnose_open_failure(c)
                    for c, d in parsed
                ],
                fault_type,
            )
        ]

    return _scan(files, "fault struct<cause string, message string>", decode)


def read_declarations(files: DataFrame) -> DataFrame:
    """Return one row per file with its `variables` and their `shapes`, null unless `readable`."""

    def decode(batch: _Batch) -> list[pa.Array]:
        shapes = batch.per_file("shapes", lambda dataset: dataset.shapes)
        return [batch.per_layout("variables", _signatures), shapes]

    return _scan(files, f"{_VARIABLES_COLUMN}, shapes array<array<int>>", decode)


def read_numbers(files: DataFrame) -> DataFrame:
    """Return one row per readable file and numeric variable, documented or not.

    `values` holds all of the variable's values as doubles. `fill_value`, `valid_min` and
    `valid_max` come from its attributes in the file, and are null unless they are a single number.
    """

    def extract_metadata(layout: tuple[Declaration, ...]) -> list[tuple]:
        return [
            (d.name, d.data_type, *_read_limits(d))
            for d in layout
            if d.data_type != "char"
        ]

    def read_numeric_arrays(dataset: Dataset | None) -> list[np.ndarray]:
        return [
            np.frombuffer(dataset.values(position)[1], DTYPES[declared.data_type])
            for position, declared in enumerate(dataset.variables if dataset else ())
            if declared.data_type != "char"
        ]

    def decode(batch: _Batch) -> list[pa.Array]:
        arrays_per_file = list(map(read_numeric_arrays, batch.datasets))
        arrays = [array for file_arrays in arrays_per_file for array in file_arrays]
        values = pa.array(np.concatenate([np.empty(0), *arrays], dtype=np.float64))
        nested = _build_list_array(
            _build_list_array(values, list(map(len, arrays))),
            list(map(len, arrays_per_file)),
        )
        return [batch.per_layout("about", extract_metadata), nested]

    added_ddl = (
        "about array<struct<variable string, data_type string, "
        "fill_value double, valid_min double, valid_max double>>, values array<array<double>>"
    )
    passthrough_columns = files.drop("content").columns
    exploded = _scan(files, added_ddl, decode).select(
        *passthrough_columns, inline(arrays_zip("about", "values"))
    )
    return exploded.select(*passthrough_columns, "about.*", "values")


def spark_type(variable: FileVariable) -> str:
    """Return the Spark DDL type that a variable is read as."""
    if isinstance(variable, AnyVariable):
        return _ANY_VARIABLE_TYPE
    depth = len(variable.axes)
    return (
        "array<" * depth
        + _SPARK_TYPES.get(variable.data_type, variable.data_type)
        + ">" * depth
    )


def _scan(
    files: DataFrame, added: str, decode: Callable[[_Batch], list[pa.Array]]
) -> DataFrame:
    passthrough_schema = files.drop("content").schema
    added_schema = StructType.fromDDL(f"absent boolean, readable boolean, {added}")
    schema = StructType(passthrough_schema.fields + added_schema.fields)
    arrow_schema = to_arrow_schema(schema)
    passthrough_columns = passthrough_schema.names

    def decode_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        header_cache = HeaderCache()
        for batch in _small_batches(batches):
            content = batch.column("content")
            parsed = _Batch(content.to_pylist(), header_cache, arrow_schema)
            columns = [
                *map(batch.column, passthrough_columns),
                content.is_null(),
                pa.array(
                    [dataset is not None for dataset in parsed.datasets], pa.bool_()
                ),
                *decode(parsed),
            ]
            yield pa.RecordBatch.from_arrays(columns, names=arrow_schema.names)

    limit_arrow_batches(files.sparkSession)
    return files.mapInArrow(decode_files, schema)


def _small_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split batches to fit the file and byte limits. An oversized file gets its own batch."""
    for batch in batches:
        sizes = pc.binary_length(batch.column("content")).fill_null(0).to_numpy()
        offsets = np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])
        start = 0
        while start < batch.num_rows:
            end_by_size = (
                np.searchsorted(offsets, offsets[start] + _BATCH_BYTES, side="right")
                - 1
            )
            end = min(max(end_by_size, start + 1), start + _BATCH_FILES)
            # Copy the rows, because a slice would keep the whole input batch in memory.
            yield batch.take(np.arange(start, end))
            start = end


def _signatures(layout: tuple[Declaration, ...]) -> list[tuple]:
    return [
        (declared.name, declared.data_type, declared.dimensions) for declared in layout
    ]


def _find_variable_index(
    layout: tuple[Declaration, ...], variable: FileVariable
) -> int | None:
    for position, (name, data_type, dimensions, _) in enumerate(layout):
        if name == variable.name and variable.accepts(data_type, dimensions):
            return position
    return None


def _decode_any_variable(declared: Declaration, shape: list[int], raw: bytes) -> dict:
    """Decode an `AnyVariable` from one file into its struct value."""
    metadata = {
        "data_type": declared.data_type,
        "dimensions": declared.dimensions,
        "shape": shape,
    }
    if declared.data_type != "char":
        numbers = np.frombuffer(raw, DTYPES[declared.data_type]).astype(np.float64)
        return metadata | {"numbers": numbers, "fill_value": _read_limits(declared)[0]}
    text = raw.decode("latin-1")
    if not Variable(declared.name, declared.data_type, declared.dimensions).is_text:
        return metadata | {"texts": list(text)}
    *outer_shape, width = shape
    texts = [
        text[n * width : (n + 1) * width].strip(WHITESPACE_AND_CONTROL_CHARS)
        for n in range(math.prod(outer_shape))
    ]
    return metadata | {"shape": outer_shape, "texts": texts}


def _decode_nested_array(variable: Variable, slices: list[_Slice | None]) -> pa.Array:
    """Decode one variable for a whole batch at once, nesting the values by each file's shape."""
    non_null = [file_slice for file_slice in slices if file_slice]
    rank = len(variable.dimensions) - variable.first_only
    shapes = np.array([shape for shape, _ in non_null], np.int64).reshape(
        len(non_null), rank
    )
    lengths = [
        np.repeat(shapes[:, axis], shapes[:, :axis].prod(axis=1))
        for axis in range(rank)
    ]
    raw = b"".join([data for _, data in non_null])

    if variable.is_text:
        text = raw.decode("latin-1")
        ends = lengths.pop().cumsum().tolist()
        texts = [
            text[start:end].strip(WHITESPACE_AND_CONTROL_CHARS)
            for start, end in zip([0, *ends], ends)
        ]
        values = pa.array(texts, pa.string())
    elif variable.data_type == "char":
        values = pa.array([chr(code) for code in range(256)]).take(
            np.frombuffer(raw, np.uint8)
        )
    else:
        numbers = np.frombuffer(raw, DTYPES[variable.data_type])
        values = pa.array(numbers.astype(numbers.dtype.newbyteorder("=")))

    while lengths:
        values = _build_list_array(values, lengths.pop())
    has_value = np.array([file_slice is not None for file_slice in slices], bool)
    return values.take(pa.array(has_value.cumsum() - 1, mask=~has_value))


def _build_list_array(values: pa.Array, lengths: Iterable[int]) -> pa.ListArray:
    offsets = np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def _decode_text_attribute(attribute: Attribute) -> str | None:
    return (
        attribute.raw.decode("latin-1").strip(WHITESPACE_AND_CONTROL_CHARS)
        if attribute.data_type == "char"
        else None
    )


def _read_limits(declaration: Declaration) -> list[float | None]:
    numbers = {
        attribute.name: np.frombuffer(attribute.raw, DTYPES[attribute.data_type])
        for attribute in declaration.attributes
        if attribute.data_type != "char"
    }
    return [
        float(numbers[n][0]) if len(numbers.get(n, ())) == 1 else None
        for n in _LIMIT_ATTRIBUTES
    ]
