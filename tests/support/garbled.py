"""Fuzzed tables generated from edge-case values. All data is synthetic and deliberately corrupted."""

from __future__ import annotations

import random
from pathlib import Path

from tests.support import tables
from tests.support.tables import INDEX_COLUMNS, INF, NAN, line, record

TIMESTAMPS = [f"2022010{day}0{hour}0000" for day in range(1, 5) for hour in range(3)]
# The last three are line breaks or zero-width in Unicode, but ordinary characters in an index.
NOISE_FRAGMENTS = ["", ": ", *' #,"/Dé0\r\0', *map(chr, (0x85, 0x2028, 0xFEFF))]
EDGE_CASE_NUMBERS = [
    None,
    NAN,
    INF,
    -INF,
    99999.0,
    -0.0,
    -2.5,
    2.0,
    10.0,
    40.0,
    41.0,
    500.0,
    12000.0,
    -1.0,
]


def write_fuzzed_tables(folder: Path, seed: int) -> str:
    rng = random.Random(seed)
    lines_by_url = {f"full {n}": _random_index_lines(rng) for n in range(8)}
    snapshots = [
        (
            url,
            timestamp,
            "".join(
                text + rng.choice(["\n", "\r\n"]) for text in _random_index_lines(rng)
            )[:-1],
        )
        for url in "abc"
        for timestamp in rng.sample(TIMESTAMPS, 6)
    ]
    files = [
        (
            f"{tables.FTP_ROOT}/{name}",
            1641000000 * 10**6,
            rng.choice([None, b"", b"a", b"b"]),
        )
        for name in sorted({_random_file_path(rng) for _ in range(80)})
    ]
    return tables.add_rows(
        folder,
        global_index=[
            row
            for item in lines_by_url.items()
            for row in tables.make_index_rows(*item)
        ],
        weekly_indexes=snapshots,
        index_polls=[
            (
                n,
                rng.choice("ab"),
                rng.randrange(20),
                rng.choice([None, "", *TIMESTAMPS[:2]]),
            )
            for n in range(60)
        ],
        archive_files=files,
        stored_profiles=tables.add_record_ids([_record(rng) for _ in range(600)]),
        progress_log=list(enumerate(rng.sample(TIMESTAMPS[:6], 3))),
    )


def _corrupt_text(rng: random.Random, text: str) -> str:
    while rng.random() < 0.3:
        pos = rng.choice([0, len(text), rng.randrange(len(text) + 1)])
        text = text[:pos] + rng.choice(NOISE_FRAGMENTS) + text[pos + rng.randrange(2) :]
    return text


def _random_file_path(rng: random.Random) -> str:
    name = f"{rng.choice('RD')}1_{rng.randrange(9)}.nc"
    return _corrupt_text(rng, f"c/{rng.randrange(3)}/{name}")


def _random_index_lines(rng: random.Random) -> list[str]:
    entries = [
        line(
            _random_file_path(rng), rng.choice(TIMESTAMPS), date=rng.choice(TIMESTAMPS)
        )
        for _ in range(rng.randrange(40))
    ]
    shuffled_columns = ",".join(rng.sample(INDEX_COLUMNS.split(","), 8))
    lines = [
        rng.choice(NOISE_FRAGMENTS),
        *tables.INDEX_HEADER[:2],
        rng.choice([INDEX_COLUMNS, shuffled_columns]),
        *entries,
    ]
    if rng.random() < 0.3:
        rng.shuffle(lines)
    return [_corrupt_text(rng, text) for text in lines[rng.randrange(2) :]]


def _record(rng: random.Random) -> dict:
    def random_value(low: float, high: float, edge_cases: list) -> float | None:
        return rng.choice(edge_cases) if rng.random() < 0.2 else rng.uniform(low, high)

    def random_values(low: float, high: float) -> list:
        return [
            random_value(low, high, EDGE_CASE_NUMBERS) for _ in range(rng.randrange(12))
        ]

    return record(
        rng.choice(["1", "2", "10", "", "a", "A", "é"]),
        rng.choice([*range(-1, 60), 99999]),
        juld=random_value(25380, 25500, [NAN, -1.0, 0.0, 25400.0, 25410.0, 999999.0]),
        latitude=random_value(-1, 1, [NAN, 89.99, -89.0, 0.0, 5.0, 91.0]),
        longitude=random_value(178, 180, [NAN, -179.99, 60.0, -120.0, 181.0]),
        pres=random_values(0, rng.choice([30, 2500])),
        temp=random_values(0, 8),
        psal=random_values(34, 36),
        config_mission_number=rng.choice([None, 1, 1, 2, 99999]),
        project_name=rng.choice([None, "", "a", "a "]),
        date_update=_corrupt_text(rng, rng.choice(TIMESTAMPS)),
    )
