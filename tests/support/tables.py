"""Small test tables of edge-case rows. All servers, floats and files in them are synthetic."""

from __future__ import annotations

import math
import random
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from tests.support.netcdf_files import File, Var, make_profile_file, write

NAN, INF = math.nan, math.inf
FTP_ROOT = "ftp://one.example/dac"
INDEX_COLUMNS = (
    "file,date,latitude,longitude,ocean,profiler_type,institution,date_update"
)
INDEX_HEADER = [
    "# Title : test",
    f"# FTP root number 1 : {FTP_ROOT} ",
    "# FTP root number 2 : ftp://b",
    INDEX_COLUMNS,
]
CHECKPOINT = "20220101000000"

_TEXT = pa.string()
_TIME = pa.timestamp("us", "UTC")
_LEVELS = pa.list_(pa.float64())
SCHEMAS = {
    "global_index": {"index_url": _TEXT, "byte_offset": pa.int64(), "line": _TEXT},
    "weekly_indexes": {"index_url": _TEXT, "modified": _TEXT, "content": _TEXT},
    "index_polls": {
        "poll_id": pa.int64(),
        "index_url": _TEXT,
        "polled_at": _TIME,
        "modified": _TEXT,
    },
    "archive_files": {"path": _TEXT, "arrived_at": _TIME, "content": pa.binary()},
    "path_lists": {"list_name": _TEXT, "line": _TEXT},
    "progress_log": {"seq": pa.int64(), "progress": _TEXT},
    "stored_profiles": {
        "record_id": pa.int64(),
        "juld": pa.float64(),
        "cycle_number": pa.int32(),
        "float_serial_no": _TEXT,
        "pres": _LEVELS,
        "temp": _LEVELS,
        "psal": _LEVELS,
        "longitude": pa.float64(),
        "latitude": pa.float64(),
        "config_mission_number": pa.int32(),
        "platform_type": _TEXT,
        "project_name": _TEXT,
        "platform_number": _TEXT,
        "date_update": _TEXT,
    },
}


def add_rows(folder: Path | str, **tables: list) -> str:
    """Append a Parquet file of tuples or dicts to each named table. Other tables start empty."""
    for name, columns in SCHEMAS.items():
        table_path = Path(folder, f"{name}.parquet")
        if name in tables or not table_path.exists():
            table_path.mkdir(parents=True, exist_ok=True)
            rows = [
                r if isinstance(r, dict) else dict(zip(columns, r))
                for r in tables.get(name, [])
            ]
            part_path = table_path / f"part-{len(list(table_path.iterdir()))}.parquet"
            pq.write_table(pa.Table.from_pylist(rows, pa.schema(columns)), part_path)
    return str(folder)


def read_rows(folder: Path | str, name: str) -> list[dict]:
    return pq.read_table(Path(folder, f"{name}.parquet")).to_pylist()


def line(file: str, updated: str = "20220601000000", **fields: str) -> str:
    defaults = {
        "date": "20210310120000",
        "latitude": "10.123",
        "longitude": "-18.032",
        "ocean": "A",
    }
    defaults |= {"profiler_type": "611", "institution": "VM"}
    return ",".join([file, *(defaults | fields).values(), updated])


def make_index_rows(url: str, lines: list[str]) -> list[tuple]:
    rows, offset = [], 0
    for text in lines:
        rows.append((url, offset, text))
        offset += len(text.encode()) + 1
    return rows


def record(platform: str, cycle: int, **values) -> dict:
    defaults = {
        "juld": 25600.25 + 10 * (cycle % 1000),
        "cycle_number": cycle,
        "float_serial_no": "SN1",
        "pres": [5.0, 15.0, 120.0, 600.0, 2000.0],
        "temp": [20.0, 19.9, 15.0, 8.0, 3.0],
        "psal": [35.5, 35.4, 35.2, 34.8, 34.9],
        "longitude": 100.0,
        "latitude": 10.0,
        "config_mission_number": 1,
        "platform_type": "TYPE A",
        "project_name": "Alpha",
        "platform_number": platform,
        "date_update": "20210601000000",
    }
    return defaults | values


def add_record_ids(records: list[dict]) -> list[dict]:
    return [{"record_id": record_id, **row} for record_id, row in enumerate(records, 1)]


def write_edge_case_tables(folder: Path) -> str:
    """Write every table with its rows in random order, split across two files."""
    files = _make_netcdf_files()
    arrival_time = datetime(2022, 6, 1, tzinfo=UTC)
    delays = [0, -3600, -3600.000001, 86400, 86400.000001]
    paths = [f"{FTP_ROOT}/{name}" for name in files]
    tables = {
        "global_index": _make_global_index(list(files)),
        "weekly_indexes": _make_snapshots(list(files)),
        "index_polls": _make_polls(),
        "archive_files": [
            (path, arrival_time + timedelta(seconds=delays[n % 5]), content)
            for n, (path, content) in enumerate(zip(paths, files.values()))
        ],
        "path_lists": [("all", path) for path in paths]
        + [
            ("odd", t)
            for t in (
                None,
                "",
                " ",
                f"\t{paths[0]} \0",
                paths[0],
                paths[1].upper(),
                "x",
            )
        ],
        "stored_profiles": add_record_ids(
            _make_edge_case_records() + _make_drifting_float_records()
        ),
        "progress_log": [(2, "20220701000000"), (3, CHECKPOINT), (1, "20200101000000")],
    }
    for rows in tables.values():
        random.Random(5).shuffle(rows)
    for part in (0, 1):
        add_rows(folder, **{name: rows[part::2] for name, rows in tables.items()})
    return str(folder)


def _make_netcdf_files() -> dict[str, bytes | None]:
    """Build valid NetCDF files with varied layouts, plus deliberately corrupted ones."""
    valid_content = write(make_profile_file())
    reordered = make_profile_file(cycle=6, version=2)
    reordered.sizes = dict(reversed(reordered.sizes.items()))
    reordered.variables = dict(reversed(reordered.variables.items()))
    no_history = make_profile_file(cycle=7)
    no_history.sizes["N_HISTORY"] = 0
    malformed_limits = {
        "valid_min": ("float", [NAN]),
        "valid_max": ("short", [1, 2]),
        "_FillValue": "x",
    }
    variants = {
        "D9001_002": make_profile_file(cycle=2, version=2, n_levels=1),
        "R9001_003D": make_profile_file(cycle=3, n_profiles=1, record=None),
        "D9001_004": _with_profile_record_dimension(
            make_profile_file(cycle=4, n_profiles=4, n_levels=3)
        ),
        "D9001_005": make_profile_file(cycle=5).having(
            JULD=[999999, NAN],
            LATITUDE=[99999, INF],
            LONGITUDE=[NAN, 1e-7],
            PRES=[-1, 0, 12000, 99999, NAN],
            TEMP=[NAN, 40, 40.001, -2.5, INF],
            PLATFORM_TYPE="\0 ",
            HISTORY_QCTEST=[["FFFFFFFFFFFFFFFF", "0"], ["0x1", ""], ["", ""]],
            HISTORY_INSTITUTION=["", "vm"],
        ),
        "D9001_006": reordered,
        "D9001_007": no_history,
        "D9002_001": make_profile_file("9002").without("PSAL", "JULD"),
        "D9002_002": make_profile_file("9002", 2).without(
            "PSAL", "PSAL_QC", "PSAL_ADJUSTED"
        ),
        "D9002_003": make_profile_file("9002", 3).having(
            CYCLE_NUMBER=Var("double", ("N_PROF",), 3.0)
        ),
        "D9002_004": make_profile_file("9002", 4).having(
            PLATFORM_NUMBER=Var("char", ("N_PROF", "STRING16"), "9002"),
            TEMP=Var("float", ("N_LEVELS",), 4.0),
        ),
        "D9002_005": _with_profile_record_dimension(
            make_profile_file("9002", 5, n_profiles=0)
        ),
        "R9002_006": make_profile_file("9002", 6).without(
            "DATA_CENTRE",
            "DATA_MODE",
            "DATE_UPDATE",
            "HISTORY_QCTEST",
            "HISTORY_STEP",
            "PARAMETER",
        ),
        "R9002_007": make_profile_file("9002", 7).having(
            DOXY=Var(
                "short", ("N_PROF", "N_LEVELS"), [-3, 0, 1, 2, 300], malformed_limits
            ),
            scalar=Var("byte", (), -5, {"valid_min": ("double", [0])}),
            Temp=Var("int", ("N_HISTORY",), [1, 2, 3]),
        ),
        "R9003_001": File(
            {"N_PROF": 3}, {"DIRECTION": Var("char", ("N_PROF",), "ADA")}, {}, "N_PROF"
        ),
        "R9003_002": File({}, {}),
        "R9003_003": File({"N_PROF": 2}, {}),
    }
    return {
        "vm/9001/profiles/R9001_001.nc": valid_content,
        **{
            f"vm/{name[1:5]}/profiles/{name}.nc": write(file)
            for name, file in variants.items()
        },
        "ot/9001/profiles/D9001_001.nc": write(
            make_profile_file().having(LATITUDE=[-5.0, -6.0])
        ),
        "vm/9004/profiles/R9004_001.nc": valid_content[:-1],
        "vm/9004/profiles/R9004_002.nc": valid_content[:300],
        "vm/9004/profiles/R9004_003.nc": b"",
        "vm/9004/profiles/R9004_004.nc": None,
        "vm/9004/profiles/R9004_005.nc": b"\x89HDF\r\n\x1a\n" + valid_content,
        "vm/9004/profiles/R9004_006.nc": b"CDF\x05" + valid_content[4:],
        "stray/copy \t+%41é\n.nc": valid_content,
        "stray/part.nc.tmp": valid_content,
        "stray/empty.NC": b"",
        "stray/failed.nc": None,
        "stray/9001_prof.nc": write(make_profile_file(n_profiles=98)),
    }


def _with_profile_record_dimension(file: File) -> File:
    file.record = "N_PROF"
    return file.without(
        *(name for name in file.variables if name.startswith("HISTORY_"))
    )


def _make_malformed_lines(file: str) -> list[str]:
    """Build deliberately malformed and edge-case index lines."""
    invalid_timestamps = [
        "20221301000000",
        "20230229000000",
        "20220101240000",
        "20220101000060",
        "00000101000000",
    ]
    return [
        *(
            line(file, timestamp)
            for timestamp in [
                *invalid_timestamps,
                "0" * 14,
                "9" * 14,
                CHECKPOINT,
                "15821010000000",
            ]
        ),
        *(
            line(file, timestamp)
            for timestamp in ("", "2022", "2" * 15, "٢" * 14, f"{CHECKPOINT} ")
        ),
        *(
            line(file, date=date)
            for date in (
                "",
                "x",
                "20230101000000",
                "20240229000000",
                invalid_timestamps[0],
            )
        ),
        *(
            line(file, latitude=text)
            for text in ("", "90", "90.001", "+1", "1.", "1e1", "NaN", " 1")
        ),
        *(
            line(file, institution=text)
            for text in ("", "vm", "VM ", '"VM', "\U0001f30a", "Ｖ")
        ),
        line(file, date="20230101000000", institution="LATE"),
        line(file, latitude="", longitude=""),
        line(file, longitude="-180.5"),
        *map(
            line,
            ("", "loose.nc", "/a//D1_1.nc", "vm/", "R1_1234567890.nc", "vm/1/r1_1.nc"),
        ),
        *(
            "",
            " ",
            " # no comment",
            "# a comment",
            INDEX_COLUMNS,
            ",,,,,,,",
            "a,b",
            line(file) + ",x",
        ),
        "# FTP root number 1 : ftp://too.late",
    ]


def _make_global_index(files: list[str]) -> list[tuple]:
    indexed_files = [name for name in files if not name.startswith("stray")]
    main_index_lines = [
        *INDEX_HEADER,
        *(
            line(name, f"2022060{1 + n % 5}000000")
            for n, name in enumerate(indexed_files)
        ),
        *(
            line(name, "20210601000000")
            for name in indexed_files[:6] + indexed_files[:2]
        ),
        line(indexed_files[4], date="", latitude="", longitude=""),
        line("vm/9009/profiles/R9009_001.nc"),
        *_make_malformed_lines(indexed_files[0]),
    ]
    return [
        *make_index_rows("ftp://one.example/full.txt", main_index_lines),
        # The column header looks like an entry, and the FTP root comes last, after an extra colon.
        *make_index_rows(
            "odd", ["", line("a"), line("b"), "# x: y # FTP root number 1 : z\0"]
        ),
        *make_index_rows("no root", [INDEX_COLUMNS, line("a"), "a,b"]),
        *make_index_rows(
            "empty root", ["# FTP root number 1 :  ", *INDEX_HEADER, line("a")]
        ),
        *make_index_rows(
            "no colon", ["# FTP root number 1", "file,institution,file", "a,b,c", ",,"]
        ),
        *make_index_rows("comments", INDEX_HEADER[:2]),
    ]


def _make_snapshots(files: list[str]) -> list[tuple]:
    def render_index(*lines: str, newline: str = "\n") -> str:
        return newline.join([*INDEX_HEADER, *lines, ""])

    lines = [
        line(name, f"2022070{1 + n % 3}000000") for n, name in enumerate(files[:20])
    ]
    on_time_lines = [line(name) for name in files[:6]]
    swapped_columns = render_index(*lines[8:]).replace(
        "profiler_type,institution", "institution,profiler_type"
    )
    week_a_contents = [
        render_index(*lines[:8], lines[0], line(files[0], "20210601000000")),
        render_index(
            *lines[4:12],
            *on_time_lines,
            line(files[1], "20190101000000"),
            newline="\r\n",
        )[:-1],
        None,
        swapped_columns,
        render_index(*lines[:3])[:-6],
        "",
        render_index(),
    ]
    week_b_contents = [
        render_index(*_make_malformed_lines(files[0]), lines[0] + "\r\r"),
        "\n".join([INDEX_COLUMNS, *lines]),
        render_index(*lines),
    ]
    return [
        *(
            ("week a", f"2022080{n}000000", content)
            for n, content in enumerate(week_a_contents, 1)
        ),
        *(
            ("week b", f"202208010{n}0000", content)
            for n, content in enumerate(week_b_contents, 1)
        ),
    ]


def _make_polls() -> list[tuple]:
    start = datetime(2022, 8, 1, tzinfo=UTC)
    days = [None, 1, 1, None, 1, 2, 1, 1, 2, 2, 3, 4, 9, 4, 5]
    responses = [("week a", day and f"2022080{day}000000") for day in days]
    responses += [("week b", f"202208010{hour}0000") for hour in (3, 2, 3, 3)] + [
        ("week c", None)
    ]
    polls = [
        (n, url, start + timedelta(days=n // 2), modified)
        for n, (url, modified) in enumerate(responses)
    ]
    return polls + polls[4:8]


def _make_edge_case_records() -> list[dict]:
    level_cases = [
        {"pres": [], "temp": [], "psal": []},
        {"pres": [10.0], "temp": [-2.5], "psal": [41.0]},
        {
            "pres": [20.0, 0.0, 20.0, 10.0, 10.0, -0.0],
            "temp": [1.0, 2.0, 9.0, NAN, 5.0, 6.0],
        },
        {
            "pres": [None, 5.0, NAN, 99999.0, 12000.0, 12000.5],
            "temp": [1.0, None, INF, 4.0, 5.0],
        },
        {
            "pres": [5.0, 15.0],
            "temp": [10.0, 13.0, 10.0, 99999.0, 7.9, 10.0],
            "psal": [35.0, 1.0, 35.0],
        },
        {"temp": [20.0, 20.0, 20.2, 19.8, 20.0], "psal": [99999.0] * 5},
        {"pres": [5.0, 15.0, 30.0, 30.0, 40.0], "temp": [-0.1, -0.1, -0.1, 9.0, 1.0]},
    ]
    positions = [
        (90.0, 180.0),
        (89.9, -10.0),
        (-90.0, 0.0),
        (0.0, 179.9),
        (0.0, -179.9),
        (-0.0, -180.0),
    ]
    positions += [
        (90.001, 0.0),
        (NAN, 0.0),
        (0.0, 99999.0),
        (-60.0, -120.0),
        (30.0, 60.0),
        (0.0, 0.1),
    ]
    julian_days = [
        0.0,
        -0.001,
        999998.999999999,
        999999.0,
        NAN,
        INF,
        25383.0,
        25382.999999,
        26297.999999,
    ]
    return [
        *(record("levels", n, **case) for n, case in enumerate(level_cases)),
        *(
            record("places", n, latitude=lat, longitude=lon)
            for n, (lat, lon) in enumerate(positions)
        ),
        *(
            record("mirror", n + 1, latitude=lat, longitude=lon - 0.05)
            for n, (lat, lon) in enumerate(positions)
        ),
        *(record("times", n, juld=juld) for n, juld in enumerate(julian_days)),
        *(
            record("gaps", n, juld=25000.0)
            for n in (-3, 0, 2, 3, 7, 99998, 99999, 200000, 2**31 - 1)
        ),
        *(
            record("quiet", n, juld=j)
            for n, j in ((1, 100.0), (2, 130.0), (99999, 160.00002))
        ),
        *(
            record("missions", n, config_mission_number=m)
            for n, m in enumerate([1, None, 1, 2, 99999, 1])
        ),
        *(
            record(name, 1, project_name=name, platform_type=None)
            for name in ("", " ", "\U0001f30a", "Ｖ")
        ),
        *(
            record("jumpy", n, latitude=lat)
            for n, lat in enumerate([40.0, -40.1, 40.2, 70.0, 70.1])
        ),
        record(
            "lost", 1, latitude=99999.0, project_name=None, float_serial_no='a"b,\\\né'
        ),
        record("9001", 1),
        record("9001", 1, latitude=-0.0, temp=[NAN, 0.0, None]),
        record("9001", 1, latitude=0.0, temp=[NAN, -0.0], date_update="20210701000000"),
        record("9001", 1, latitude=NAN, psal=[1.0] * 7, date_update="20210801000000"),
        record("9001", 1, latitude=NAN, date_update="20210901000000"),
        record("9001", 2, date_update="20220602000000"),
        record("9001", 3, date_update="20230101000000"),
        record("9001", 4, date_update="20200101000000"),
        *(
            record("stamps", 1, date_update=timestamp)
            for timestamp in ("", "x", "19491231235959", "20210230000000")
        ),
    ]


def _make_drifting_float_records() -> list[dict]:
    """Simulate six floats on random walks near the date line, with occasional encounters."""
    rng, records = random.Random(1), []
    for float_id in range(6):
        lat = rng.uniform(2, 4)
        lon = 179 + rng.uniform(-1, 1)
        for cycle in range(45):
            lat = lat + rng.gauss(0, 0.2)
            lon = lon + rng.gauss(0.03, 0.2)
            row = record(
                f"drift{float_id}",
                cycle,
                latitude=lat,
                longitude=(lon + 180) % 360 - 180,
            )
            row["juld"] += 300 + rng.uniform(0, 3)
            for name in ("temp", "psal"):
                row[name] = [value + rng.gauss(0, 0.5) for value in row[name]]
            records.append(row)
    return records
