"""Parse a classic NetCDF file (versions 1 and 2) to locate its variables for the table scans.

The layout follows the published "NetCDF Classic and 64-bit Offset Format" standard.
"""

from __future__ import annotations

import math
import struct
from collections.abc import Callable
from itertools import compress
from operator import add
from typing import NamedTuple

# NetCDF types mapped to big-endian NumPy dtypes, ordered by type code (starting at 1).
DTYPES = {
    "byte": ">i1",
    "char": ">u1",
    "short": ">i2",
    "int": ">i4",
    "float": ">f4",
    "double": ">f8",
}
_TYPE_NAMES = dict(enumerate(DTYPES, 1))
_WIDTHS = {name: int(dtype[-1]) for name, dtype in DTYPES.items()}

# Magic bytes of classic NetCDF and of its HDF5-based successor.
_CLASSIC_SIGNATURES = (b"CDF\x01", b"CDF\x02")
_HDF5_SIGNATURE = b"\x89HDF\r\n\x1a\n"

_HEADER_ERRORS = (ValueError, LookupError, struct.error)
_DIMENSIONS, _VARIABLES, _ATTRIBUTES = 10, 11, 12
_MAX_TEMPLATES, _MAX_MEMORY_BYTES = 16, 16 * 2**20

# Approximate Python memory usage, in bytes, per cache entry, header byte and shape.
_ENTRY_COST = 512
_HEADER_BYTE_COST = 10
_SHAPE_COST = 160


class Attribute(NamedTuple):
    name: str
    data_type: str
    raw: bytes


class Declaration(NamedTuple):
    name: str
    data_type: str
    dimensions: tuple[str, ...]
    attributes: list[Attribute]


class _VariableGeometry(NamedTuple):
    """Each variable's shape, slab size (bytes per outermost index) and extent (bytes spanned)."""

    variables: tuple[Declaration, ...]
    shapes: list[list[int]]
    slabs: list[int]
    extents: list[int]
    record_size: int


class HeaderCache:
    """A per-task cache of parsed headers, bounded by its estimated size in bytes.

    A replaced entry still counts until the cache is cleared, as others may reference its parts.
    """

    def __init__(self) -> None:
        self._entries, self._bytes = {}, 0

    def get(self, key: tuple) -> list[tuple] | _VariableGeometry | None:
        return self._entries.get(key)

    def keep(
        self, key: tuple, entry: list[tuple] | _VariableGeometry, added_bytes: int
    ) -> None:
        self._entries[key] = entry
        self._bytes += _ENTRY_COST + added_bytes

    def forget_if_full(self) -> None:
        if self._bytes > _MAX_MEMORY_BYTES:
            self._entries, self._bytes = {}, 0


class Dataset:
    """A NetCDF file with a valid header and all of its declared data present.

    Files from one producer repeat the same three header lists with different values. Each task
    stores the parsed lists in `cache`, so most lists cost a single comparison.
    """

    def __init__(self, content: bytes, cache: HeaderCache) -> None:
        if not content.startswith(_CLASSIC_SIGNATURES):
            raise ValueError("not classic NetCDF")
        cache.forget_if_full()
        self._content = content
        self._at = 4
        self._memory = cache
        self.version = content[3]

        n_records = self._number()
        self._names, declared_sizes = self._list(
            _DIMENSIONS, lambda: (self._name(), "i")
        )
        self._attributes = self._list(_ATTRIBUTES, self._attribute)
        context = self.version, self._names
        self.variables, self._offsets = self._list(
            _VARIABLES, self._declaration, context
        )
        self.sizes = {
            name: size or n_records for name, size in zip(self._names, declared_sizes)
        }
        self._record = (
            (self._names[declared_sizes.index(0)],) if 0 in declared_sizes else None
        )

        key = id(self.variables), declared_sizes, n_records
        self._geometry = cache.get(key)
        if self._geometry is None:
            self._geometry = self._measure(declared_sizes, n_records)
            cache.keep(
                key,
                self._geometry,
                _SHAPE_COST * (len(self.variables) + len(self.sizes)),
            )
        extents = self._geometry.extents
        start = min(compress(self._offsets, extents), default=self._at)
        end = max(compress(map(add, self._offsets, extents), extents), default=0)
        if start < self._at:
            raise ValueError("values lie inside the header")
        if end > len(content):
            raise EOFError(
                f"The header declares {end} bytes, but the file has {len(content)}."
            )

    @property
    def attributes(self) -> list[Attribute]:
        """The global attributes."""
        return [Attribute(*metadata, raw) for metadata, raw in zip(*self._attributes)]

    @property
    def shapes(self) -> list[list[int]]:
        """The sizes of each variable's dimensions."""
        return self._geometry.shapes

    def values(
        self, index: int, first_only: bool = False
    ) -> tuple[list[int], bytes] | None:
        """Return a variable's shape and raw bytes.

        With `first_only`, return only its first outermost slice, or None if it has none.
        """
        start = self._offsets[index]
        geometry = self._geometry
        shape = geometry.shapes[index]
        slab = geometry.slabs[index]
        if first_only:
            return (
                (shape[1:], self._content[start : start + slab]) if shape[0] else None
            )
        end = start + geometry.extents[index]
        if self.variables[index].dimensions[:1] != self._record:
            return shape, self._content[start:end]
        record_offsets = range(start, end, geometry.record_size)
        return shape, b"".join(
            [self._content[offset : offset + slab] for offset in record_offsets]
        )

    def _measure(
        self, declared_sizes: tuple[int, ...], n_records: int
    ) -> _VariableGeometry:
        variables = self.variables
        if (
            min(declared_sizes, default=0) < 0
            or declared_sizes.count(0) > 1
            or len(self.sizes) < len(declared_sizes)
            or len({v.name for v in variables}) < len(variables)
            or any(
                (name,) == self._record for v in variables for name in v.dimensions[1:]
            )
        ):
            raise ValueError("conflicting declarations")
        shapes = [[self.sizes[name] for name in v.dimensions] for v in variables]
        slabs = [
            math.prod(s[1:], start=_WIDTHS[v.data_type])
            for v, s in zip(variables, shapes)
        ]
        extents = [
            math.prod(shape[:1], start=slab) for shape, slab in zip(shapes, slabs)
        ]
        rec_vars = [
            i for i, v in enumerate(variables) if v.dimensions[:1] == self._record
        ]
        # Slabs within a record are padded, unless there is only one record variable.
        record_size = sum(
            slabs[i] + (-slabs[i] % 4 if len(rec_vars) > 1 else 0) for i in rec_vars
        )
        for i in rec_vars:
            extents[i] = (n_records - 1) * record_size + slabs[i] if n_records else 0
        return _VariableGeometry(variables, shapes, slabs, extents, record_size)

    def _list(
        self, tag: int, read_entry: Callable, context: tuple = ()
    ) -> tuple[tuple, tuple]:
        """Parse a header list, splitting each entry into a cacheable prefix and a trailing value.

        `read_entry` parses one prefix and returns it with the struct format of the value.
        """
        actual_tag, count = self._number(), self._number()
        if actual_tag != tag and (actual_tag or count):
            raise ValueError("unexpected list tag")
        start, key = self._at, (tag, count, context)
        templates = self._memory.get(key) or []
        for layout, prefixes, entries in templates:
            if start + layout.size <= len(self._content):
                fields = layout.unpack_from(self._content, start)
                if fields[0::2] == prefixes:
                    self._at += layout.size
                    return entries, fields[1::2]

        parsed, formats = [], [">"]
        for _ in range(count):
            entry_start = self._at
            entry, value_format = read_entry()
            parsed.append(entry)
            formats.append(f"{self._at - entry_start}s{value_format}")
            self._at += struct.calcsize(f">{value_format}")
        entries = tuple(parsed)
        layout = struct.Struct("".join(formats))
        fields = layout.unpack_from(self._content, start)
        templates = [(layout, fields[0::2], entries), *templates][:_MAX_TEMPLATES]
        self._memory.keep(key, templates, _HEADER_BYTE_COST * layout.size)
        return entries, fields[1::2]

    def _declaration(self) -> tuple[Declaration, str]:
        name = self._name()
        dimensions = tuple(self._names[self._number()] for _ in range(self._number()))
        attribute_entries = zip(*self._list(_ATTRIBUTES, self._attribute))
        attributes = [Attribute(*metadata, raw) for metadata, raw in attribute_entries]
        declaration = Declaration(
            name, _TYPE_NAMES[self._number()], dimensions, attributes
        )
        return declaration, "4xI" if self.version == 1 else "4xQ"

    def _attribute(self) -> tuple[tuple[str, str], str]:
        name = self._name()
        data_type = _TYPE_NAMES[self._number()]
        length = self._number() * _WIDTHS[data_type]
        return (name, data_type), f"{length}s{-length % 4}x"

    def _name(self) -> str:
        length, start = self._number(), self._at
        self._at += length + -length % 4
        return self._content[start : start + length].decode()

    def _number(self) -> int:
        (value,) = struct.unpack_from(">i", self._content, self._at)
        if value < 0:
            raise ValueError("negative count")
        self._at += 4
        return value


def try_open(content: bytes | None, cache: HeaderCache) -> Dataset | None:
    """Open `content` as a dataset, or return None if it is missing, truncated or invalid."""
    try:
        return Dataset(content, cache) if content else None
    except (*_HEADER_ERRORS, EOFError):
        return None


def diagnose_open_failure(content: bytes) -> tuple[str, str] | None:
    """Return an error code and message if `content` cannot be opened, otherwise None."""
    if not content:
        return "empty", "The file has no bytes."
    if content.startswith(_HDF5_SIGNATURE):
        return "hdf5", "The file is in the HDF5-based format."
    if not content.startswith(_CLASSIC_SIGNATURES):
        return (
            "foreign",
            f"The file starts with {content[:8]!r}, unlike classic NetCDF.",
        )
    try:
        Dataset(content, HeaderCache())
    except _HEADER_ERRORS as error:
        return "bad_header", f"The header is cut short or malformed: {error}"
    except EOFError as error:
        return "cut_data", str(error)
    return None
