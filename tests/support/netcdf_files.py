"""A minimal classic NetCDF writer and reader, implemented independently of the library."""

from __future__ import annotations

import io
import math
import struct
from dataclasses import dataclass, field

import numpy as np

TYPES = ["byte", "char", "short", "int", "float", "double"]
DTYPES = dict(zip(TYPES, [">i1", ">u1", ">i2", ">i4", ">f4", ">f8"]))
PADDING = "".join(map(chr, range(33)))


@dataclass
class Var:
    data_type: str
    dimensions: tuple[str, ...]
    values: object
    attributes: dict = field(default_factory=dict)


@dataclass
class File:
    """An in-memory NetCDF file. Attribute values are strings or (type, list of numbers) pairs."""

    sizes: dict[str, int]
    variables: dict[str, Var]
    attributes: dict = field(default_factory=dict)
    record: str | None = None
    version: int = 1

    def without(self, *names: str) -> File:
        self.variables = {
            name: v for name, v in self.variables.items() if name not in names
        }
        return self

    def having(self, **variables: Var | object) -> File:
        """Set each variable given as a `Var`; otherwise replace only its values."""
        for name, value in variables.items():
            if isinstance(value, Var):
                self.variables[name] = value
            else:
                self.variables[name].values = value
        return self


def write(file: File) -> bytes:
    arrays = {
        name: _broadcast_values(variable, file.sizes)
        for name, variable in file.variables.items()
    }
    record_vars = [
        n for n, v in file.variables.items() if v.dimensions[:1] == (file.record,)
    ]
    slab_sizes = {
        n: a.itemsize * math.prod(a.shape[n in record_vars :])
        for n, a in arrays.items()
    }
    storage_order = [name for name in arrays if name not in record_vars] + record_vars

    def encode_header(offset: int) -> bytes:
        offsets = {}
        for name in storage_order:
            offsets[name], offset = (
                offset,
                offset + slab_sizes[name] + -slab_sizes[name] % 4,
            )
        dimensions = [
            _name(n) + _pack_ints(0 if n == file.record else s)
            for n, s in file.sizes.items()
        ]
        variables = [
            _name(name)
            + _pack_ints(
                len(v.dimensions), *(list(file.sizes).index(d) for d in v.dimensions)
            )
            + _attributes(v.attributes)
            + _pack_ints(
                TYPES.index(v.data_type) + 1, slab_sizes[name] + -slab_sizes[name] % 4
            )
            + offsets[name].to_bytes(4 * file.version, "big")
            for name, v in file.variables.items()
        ]
        sections = (
            _list(10, dimensions) + _attributes(file.attributes) + _list(11, variables)
        )
        return (
            b"CDF"
            + bytes([file.version])
            + _pack_ints(file.sizes.get(file.record, 0))
            + sections
        )

    body = b"".join(
        _pad(arrays[name].tobytes())
        for name in storage_order
        if name not in record_vars
    )
    for record in range(file.sizes.get(file.record, 0)):
        for name in record_vars:
            slab = arrays[name][record : record + 1].tobytes()
            body += slab if len(record_vars) == 1 else _pad(slab)
    return encode_header(len(encode_header(0))) + body


def read(content: bytes | None) -> File | None:
    """Parse NetCDF bytes into a `File` with values as nested lists; return None if unreadable."""
    try:
        return _read(content or b"")
    except (EOFError, IndexError, ValueError):
        return None


def _read(content: bytes) -> File:
    stream = io.BytesIO(content)

    def read_bytes(count: int, padded: bool = True) -> bytes:
        data = stream.read(count)
        if len(data) != count:
            raise EOFError
        stream.read(-count % 4 if padded else 0)
        return data

    def read_int(width: int = 4) -> int:
        return int.from_bytes(read_bytes(width), "big")

    def read_list(expected_tag: int, read_item) -> dict:
        tag, count = read_int(), read_int()
        if (tag, count) != (0, 0) and tag != expected_tag:
            raise ValueError
        return dict(
            (read_bytes(read_int()).decode(), read_item()) for _ in range(count)
        )

    def read_attribute():
        data_type = TYPES[read_int() - 1]
        raw = read_bytes(read_int() * np.dtype(DTYPES[data_type]).itemsize)
        if data_type == "char":
            return raw.decode("latin-1")
        return data_type, np.frombuffer(raw, DTYPES[data_type]).tolist()

    def read_var_header():
        dimensions = tuple(list(declared_sizes)[read_int()] for _ in range(read_int()))
        return (
            dimensions,
            read_list(12, read_attribute),
            TYPES[read_int() - 1],
            read_int(),
            read_int(4 * version),
        )

    version = [b"CDF\x01", b"CDF\x02"].index(read_bytes(4)) + 1
    n_records = read_int()
    declared_sizes = read_list(10, read_int)
    record = next((name for name, size in declared_sizes.items() if size == 0), None)
    sizes = {name: size or n_records for name, size in declared_sizes.items()}
    attributes = read_list(12, read_attribute)
    var_headers = read_list(11, read_var_header)
    strides = [
        stride
        for dims, _, _, stride, _ in var_headers.values()
        if dims[:1] == (record,)
    ]

    variables = {}
    for name, (dimensions, var_attributes, data_type, _, offset) in var_headers.items():
        shape = [sizes[d] for d in dimensions]
        item_size = np.dtype(DTYPES[data_type]).itemsize
        is_record_var = dimensions[:1] == (record,)
        slab_size, raw = item_size * math.prod(shape[is_record_var:]), b""
        for record_index in range(n_records if is_record_var else 1):
            stream.seek(
                offset
                + record_index * (slab_size if len(strides) == 1 else sum(strides))
            )
            raw += read_bytes(slab_size, padded=False)
        values = np.frombuffer(raw, DTYPES[data_type]).reshape(shape).tolist()
        if data_type == "char":
            values = _decode_characters(values, len(shape), _is_text(dimensions))
        variables[name] = Var(data_type, dimensions, values, var_attributes)
    return File(sizes, variables, attributes, record, version)


def _is_text(dimensions: tuple[str, ...]) -> bool:
    return bool(dimensions) and dimensions[-1].startswith(("STRING", "DATE_TIME"))


def _decode_characters(codes, rank: int, is_text: bool):
    if rank == is_text:
        return bytes(codes).decode("latin-1").strip(PADDING) if is_text else chr(codes)
    return [_decode_characters(inner, rank - 1, is_text) for inner in codes]


def _broadcast_values(variable: Var, sizes: dict[str, int]) -> np.ndarray:
    """Broadcast a variable's values to the full shape of its dimensions."""
    shape = [sizes[name] for name in variable.dimensions]
    values = variable.values

    def encode_characters(item):
        if not isinstance(item, str):
            return [encode_characters(inner) for inner in item]
        return list(
            item.ljust(shape[-1] * _is_text(variable.dimensions)).encode("latin-1")
        )

    if 0 in shape:
        return np.zeros(shape, DTYPES[variable.data_type])
    array = np.array(
        encode_characters(values) if variable.data_type == "char" else values
    )
    return np.broadcast_to(array, shape).astype(DTYPES[variable.data_type])


def _pack_ints(*numbers: int) -> bytes:
    return struct.pack(f">{len(numbers)}i", *numbers)


def _pad(data: bytes) -> bytes:
    return data + bytes(-len(data) % 4)


def _name(name: str) -> bytes:
    return _pack_ints(len(name.encode())) + _pad(name.encode())


def _list(tag: int, items: list[bytes]) -> bytes:
    return _pack_ints(tag if items else 0, len(items)) + b"".join(items)


def _attributes(attributes: dict) -> bytes:
    def encode_value(value) -> bytes:
        data_type, numbers = (
            ("char", list(value.encode("latin-1"))) if isinstance(value, str) else value
        )
        data = np.array(numbers, DTYPES[data_type]).tobytes()
        return _pack_ints(TYPES.index(data_type) + 1, len(numbers)) + _pad(data)

    return _list(
        12, [_name(name) + encode_value(value) for name, value in attributes.items()]
    )


def make_profile_file(
    platform: str = "9001",
    cycle: int = 1,
    n_profiles: int = 2,
    n_levels: int = 5,
    record: str | None = "N_HISTORY",
    version: int = 1,
) -> File:
    """Build a complete synthetic profile file in which every profile is distinct."""
    sizes = {
        "N_PROF": n_profiles,
        "N_LEVELS": n_levels,
        "N_PARAM": 3,
        "N_CALIB": 2,
        "N_HISTORY": 3,
    }
    sizes |= {"DATE_TIME": 14, **{f"STRING{n}": n for n in (2, 4, 8, 16, 32, 64, 256)}}
    profile_idx = np.arange(n_profiles)
    level_idx = np.arange(n_levels)
    profile_dims = ("N_PROF",)
    level_dims = ("N_PROF", "N_LEVELS")
    history_dims = ("N_HISTORY", "N_PROF")
    calib_dims = ("N_PROF", "N_CALIB", "N_PARAM")

    def text_var(outer_dims: tuple[str, ...], length: int, values) -> Var:
        return Var(
            "char",
            (*outer_dims, "DATE_TIME" if length == 14 else f"STRING{length}"),
            values,
        )

    variables = {
        "DATE_CREATION": text_var((), 14, "20200101000000"),
        "DATE_UPDATE": text_var((), 14, "20220601000000"),
        "PLATFORM_NUMBER": text_var(profile_dims, 8, platform),
        "PROJECT_NAME": text_var(profile_dims, 64, "  Mar\xe9e haute\x85"),
        "PI_NAME": text_var(profile_dims, 64, ""),
        "PLATFORM_TYPE": text_var(profile_dims, 32, "TYPE A\0\0"),
        "FLOAT_SERIAL_NO": text_var(profile_dims, 32, [f"SN{n}" for n in profile_idx]),
        "DATA_CENTRE": text_var(profile_dims, 2, "VM"),
        "WMO_INST_TYPE": text_var(profile_dims, 4, "611"),
        "STATION_PARAMETERS": text_var(("N_PROF", "N_PARAM"), 16, ["PRES", "TEMP", ""]),
        "DIRECTION": Var("char", profile_dims, ("A " * n_profiles)[:n_profiles]),
        "DATA_MODE": Var("char", profile_dims, ("DRA\0" * n_profiles)[:n_profiles]),
        "CYCLE_NUMBER": Var(
            "int", profile_dims, cycle + profile_idx, {"_FillValue": ("int", [99999])}
        ),
        "CONFIG_MISSION_NUMBER": Var("int", profile_dims, 1 + profile_idx),
        "JULD": Var("double", profile_dims, 26000.5 + cycle + profile_idx),
        "LATITUDE": Var("double", profile_dims, 10.1234 + profile_idx),
        "LONGITUDE": Var("double", profile_dims, -18.032 - profile_idx),
        "HISTORY_ACTION": text_var(history_dims, 4, [["QCP$"], ["QCF$"], [""]]),
        "HISTORY_QCTEST": text_var(history_dims, 16, [["fB7E"], ["40"], ["1"]]),
        "HISTORY_INSTITUTION": text_var(history_dims, 4, "VM"),
        "HISTORY_STEP": text_var(history_dims, 4, [["ARGQ"], [""], ["ARSQ"]]),
        "HISTORY_SOFTWARE": text_var(history_dims, 4, "SOFT"),
        "HISTORY_PARAMETER": text_var(history_dims, 16, "TEMP"),
        "HISTORY_DATE": text_var(history_dims, 14, "20200102000000"),
        "HISTORY_START_PRES": Var("float", history_dims, [[5.1], [99999], [7]]),
        "HISTORY_STOP_PRES": Var("float", history_dims, 100.0 + profile_idx),
        "HISTORY_PREVIOUS_VALUE": Var("float", history_dims, [[math.nan], [1], [2]]),
        "PARAMETER": text_var(
            calib_dims, 16, [["PRES", "TEMP", "PSAL"], ["PRES", "TEMP", ""]]
        ),
        "SCIENTIFIC_CALIB_EQUATION": text_var(
            calib_dims, 256, [["p", "t", ""], ["p2", "t2", "s2"]]
        ),
        "SCIENTIFIC_CALIB_COEFFICIENT": text_var(
            calib_dims, 256, [["1", "2", "3"], ["", "5", "6"]]
        ),
        "SCIENTIFIC_CALIB_COMMENT": text_var(calib_dims, 256, "d\xe9rive"),
        "SCIENTIFIC_CALIB_DATE": text_var(
            calib_dims, 14, [["2020", "2022", ""], ["2020", "2021", ""]]
        ),
    }
    sensors = {
        "PRES": (4.1 + 30 * level_idx, 0, 12000),
        "TEMP": (18.032 - level_idx, -2.5, 40),
        "PSAL": (35.1 + level_idx / 10, 2, 41),
    }
    for name, (values, valid_min, valid_max) in sensors.items():
        limits = {"_FillValue": 99999, "valid_min": valid_min, "valid_max": valid_max}
        attributes = {key: ("float", [limit]) for key, limit in limits.items()}
        values = values + profile_idx[:, None] / 8
        variables[name] = Var("float", level_dims, values, attributes)
        variables[f"{name}_QC"] = Var(
            "char", level_dims, ("1124 " * n_levels)[:n_levels]
        )
        variables[f"{name}_ADJUSTED"] = Var(
            "float", level_dims, values + 0.01, attributes
        )
        variables[f"{name}_ADJUSTED_QC"] = Var(
            "char", level_dims, (" 213\0" * n_levels)[:n_levels]
        )
    attributes = {
        "title": " Cast \0",
        "Conventions": "Cast-3.0",
        "decoder": ("int", [41]),
    }
    return File(sizes, variables, attributes, record, version)
