"""Pure-Python reference implementation of a dataset's index entries, files and profile rows."""

from __future__ import annotations

from datetime import datetime, timedelta
from functools import cache, cached_property
from typing import NamedTuple

from tests.support import netcdf_files, tables
from tests.support.netcdf_files import PADDING, File

INITIAL_CHECKPOINT = "0" * 14
PROFILE_VARIABLES = (
    "JULD CYCLE_NUMBER FLOAT_SERIAL_NO PRES TEMP PSAL LONGITUDE LATITUDE "
    "CONFIG_MISSION_NUMBER PLATFORM_TYPE PROJECT_NAME PLATFORM_NUMBER"
).split()

_DOCUMENTED_VARIABLES = netcdf_files.make_profile_file().variables


class IndexEntry(NamedTuple):
    index_url: str
    place: int
    path: str
    date_update: str
    fields: list[str]


def values(file: File | None, name: str):
    """Return a variable's values if it has the documented type and dimensions, else None."""
    variable = file and file.variables.get(name)
    expected = _DOCUMENTED_VARIABLES[name]
    if variable and (variable.data_type, variable.dimensions) == (
        expected.data_type,
        expected.dimensions,
    ):
        return variable.values
    return None


def get_value_at(file: File, name: str, *indices: int):
    """Return an element or slice of a variable, or None if the variable is missing or malformed."""
    value = values(file, name)
    for index in indices if value is not None else ():
        value = value[index]
    return value


def has_variables(file: File | None, *names: str) -> bool:
    return all(values(file, name) is not None for name in names)


def get_profile_indices(file: File) -> range:
    return range(file.sizes.get("N_PROF", 0))


def is_complete(file: File | None) -> bool:
    return has_variables(file, *PROFILE_VARIABLES) and file.sizes["N_PROF"] > 0


def juld_to_datetime(juld: float) -> datetime | None:
    valid = 0 <= juld < 999999
    return (
        datetime(1950, 1, 1) + timedelta(seconds=round(juld * 86400)) if valid else None
    )


def parse_index(url: str, numbered_lines) -> list[IndexEntry]:
    numbered_lines = list(numbered_lines)
    comments = [
        t for _, t in numbered_lines if t.startswith("#") and "# FTP root number 1" in t
    ]
    root = comments[0].partition(": ")[2].strip(PADDING) if comments else ""
    records = [
        (position, t.split(",")) for position, t in numbered_lines if t and t[0] != "#"
    ][1:]
    return [
        IndexEntry(url, position, f"{root}/{fields[0]}", fields[-1], fields)
        for position, fields in records
        if root and len(fields) == 8 and fields[0]
        if len(fields[-1]) == 14 and set(fields[-1]) <= set("0123456789")
    ]


def compute_batch_cutoffs(
    dates: list[str], checkpoint: str, batch_size: int
) -> list[str]:
    cutoffs = []
    while pending := sorted(date for date in dates if date > checkpoint):
        checkpoint = pending[min(batch_size, len(pending) - 1)]
        cutoffs.append(checkpoint)
    return cutoffs


class ReferenceDataset:
    def __init__(self, path: str) -> None:
        self.path = path

    def rows(self, table: str) -> list[dict]:
        return tables.read_rows(self.path, table)

    @cached_property
    def contents(self) -> dict[str, bytes | None]:
        return {row["path"]: row["content"] for row in self.rows("archive_files")}

    @cached_property
    def readable(self) -> dict[str, File]:
        parsed = {
            path: netcdf_files.read(content) for path, content in self.contents.items()
        }
        return {path: file for path, file in parsed.items() if file}

    @cached_property
    def checkpoint(self) -> str:
        checkpoints = [
            (row["seq"], row["progress"]) for row in self.rows("progress_log")
        ]
        return max(checkpoints)[1] if checkpoints else INITIAL_CHECKPOINT

    @cached_property
    def entries(self) -> list[IndexEntry]:
        indexes = {}
        for row in self.rows("global_index"):
            indexes.setdefault(row["index_url"], []).append(
                (row["byte_offset"], row["line"])
            )
        return [
            e for url, lines in indexes.items() for e in parse_index(url, sorted(lines))
        ]

    @cached_property
    def pending(self) -> list[IndexEntry]:
        return [entry for entry in self.entries if entry.date_update > self.checkpoint]

    @cached_property
    def snapshots(self) -> dict[tuple[str, str], list[IndexEntry]]:
        def enumerate_lines(content):
            return enumerate(
                text.removesuffix("\r") for text in (content or "").split("\n")
            )

        return {
            (row["index_url"], row["modified"]): parse_index(
                row["index_url"], enumerate_lines(row["content"])
            )
            for row in self.rows("weekly_indexes")
        }

    @cached_property
    def changes(self) -> list[tuple[str, str]]:
        """Return the (index_url, modified) snapshot key for each change detected by polling."""
        polls = {
            row["poll_id"]: row
            for row in self.rows("index_polls")
            if row["modified"] is not None
        }
        last_modified, snapshot_keys = {}, []
        for poll in sorted(
            polls.values(), key=lambda row: (row["polled_at"], row["poll_id"])
        ):
            if last_modified.get(poll["index_url"]) != poll["modified"]:
                snapshot_keys.append((poll["index_url"], poll["modified"]))
            last_modified[poll["index_url"]] = poll["modified"]
        return snapshot_keys

    @cached_property
    def listed(self) -> list[tuple[str, str]]:
        lines = [
            (row["list_name"], (row["line"] or "").strip(PADDING))
            for row in self.rows("path_lists")
        ]
        return [(name, path) for name, path in lines if path in self.readable]

    def converted(self, entries: list[IndexEntry]) -> list[tuple[IndexEntry, dict]]:
        """Return an (entry, standard profile row) pair for each entry with a complete file."""
        return [
            (
                entry,
                {
                    name.lower(): get_value_at(file, name, 0)
                    for name in PROFILE_VARIABLES
                }
                | {"date_update": entry.date_update},
            )
            for entry in entries
            if is_complete(file := self.readable.get(entry.path))
        ]


folder = cache(ReferenceDataset)
