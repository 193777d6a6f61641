"""Small tables of edge-case values, with the same schemas as the sample tables.

All data is synthetic, including the deliberately malformed files.
"""

from __future__ import annotations

import math
import random
import struct
from datetime import date, datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from tests.support import csv_line

LONG_MIN, LONG_MAX = -(2**63), 2**63 - 1
# Start of the hour skipped by the Central European daylight saving transition.
DST_GAP_HOUR = datetime(2024, 3, 31, 2)

_TEXT_FRAGMENTS = [
    "a",
    "B",
    ",",
    '"',
    "\n",
    "\r",
    "\r\n",
    "\\",
    "\\N",
    " ",
    "\t",
    "\0",
    "#",
    "|",
    "'",
]
_TEXT_FRAGMENTS += [
    "\N{BOM}",
    "\N{LINE SEPARATOR}",
    "\x85",
    "e\N{COMBINING ACUTE ACCENT}",
]
_TEXT_FRAGMENTS += ["漢", "😀", "NULL", "007", "1,x,y\n"]
_EDGE_CASE_KEYS = [
    LONG_MIN,
    -(10**18),
    -250_001,
    -10_000,
    -1,
    0,
    1,
    1_249_999,
    1_250_000,
    8_749_994,
]
_EDGE_CASE_KEYS += [10_000_000, 10_000_001, 2**53 + 1, 10**18 - 1, LONG_MAX - 1]


def dirty_text(rng: random.Random) -> str | None:
    return (
        None
        if rng.random() < 0.1
        else "".join(rng.choices(_TEXT_FRAGMENTS, k=rng.randint(0, 4)))
    )


def dirty_records(seed: int, count: int) -> list[tuple]:
    """(id, name, value) rows with null, repeated and extreme ids."""
    rng = random.Random(seed)
    ids = [None, LONG_MAX, *_EDGE_CASE_KEYS, *range(20)]
    return [(rng.choice(ids), dirty_text(rng), dirty_text(rng)) for _ in range(count)]


def write_empty_tables(sample_dir: Path, folder: Path) -> None:
    for path in sample_dir.glob("*.parquet"):
        pq.write_table(pq.read_schema(path).empty_table(), folder / path.name)


def write_edge_case_tables(sample_dir: Path, folder: Path, seed: int = 1) -> None:
    rng = random.Random(seed)
    master_rows = [
        (key, dirty_text(rng), dirty_text(rng))
        for key in {LONG_MAX, *_EDGE_CASE_KEYS, *range(40)}
    ]
    rows_by_table = {
        "source_records": dirty_records(seed, 200)
        + [(None,) * 3, (5, "x" * 70_000, "")] * 3,
        "master_records": master_rows,
        "record_feed": _generate_feed_rows(rng),
        "landed_files": _generate_landed_files(rng, master_rows),
        "export_settings": _generate_settings_rows(),
        "master_history": _history(random.Random(seed)),
    }
    for path in sorted(sample_dir.glob("*.parquet")):
        schema = pq.read_schema(path)
        rows = rows_by_table.get(path.stem) or _generate_keyed_rows(rng, schema)
        records = [dict(zip(schema.names, row)) for row in rows]
        pq.write_table(
            pa.Table.from_pylist(records, schema), folder / path.name, row_group_size=50
        )


def _generate_keyed_rows(rng: random.Random, schema: pa.Schema) -> list[tuple]:
    """Generate rows with a unique first column and random nulls elsewhere, except `stored_at`."""
    keys = (
        {LONG_MAX, *_EDGE_CASE_KEYS, *range(120)}
        if schema.types[0] == pa.int64()
        else range(3)
    )

    def generate_value(field: pa.Field):
        is_null = field.name != "stored_at" and rng.random() < 0.15
        return None if is_null else _random_value(rng, field.type)

    return [(key, *map(generate_value, list(schema)[1:])) for key in keys]


def _random_value(rng: random.Random, data_type: pa.DataType):
    if pa.types.is_string(data_type):
        return dirty_text(rng)
    if data_type == pa.int64():
        return rng.choice([7] * 8 + _EDGE_CASE_KEYS)
    if pa.types.is_integer(data_type):
        return rng.choice(
            [
                0,
                -1,
                2 ** (data_type.bit_width - 1) - 1,
                -(2 ** (data_type.bit_width - 1)),
            ]
        )
    if pa.types.is_floating(data_type):
        format_code = "d" if data_type == pa.float64() else "f"
        random_float = struct.unpack(format_code, rng.randbytes(data_type.byte_width))[
            0
        ]
        edge_cases = [0.0, -0.0, 0.001, 0.00099, 1e7, 9999999.0, 2e23, 33554448.0]
        return rng.choice(
            [random_float] * 6 + edge_cases + [math.nan, math.inf, -math.inf]
        )
    if pa.types.is_decimal(data_type):
        limit = 10**data_type.precision - 1
        whole_numbers = [
            n * 10**data_type.scale
            for n in (12, LONG_MIN, LONG_MIN - 1, LONG_MAX, LONG_MAX + 1)
        ]
        unscaled = rng.choice(
            [0, 1, -1, limit, -limit, *(n for n in whole_numbers if abs(n) <= limit)]
        )
        return Decimal(f"{unscaled}E-{data_type.scale}")
    if pa.types.is_boolean(data_type):
        return rng.random() < 0.5
    if pa.types.is_date(data_type):
        return rng.choice(
            [date(1, 1, 1), date(1900, 1, 1), date(2024, 2, 29), date(9999, 12, 31)]
        )
    if pa.types.is_timestamp(data_type):
        return rng.choice(
            [_random_timestamp(rng)] * 12
            + [datetime.min, datetime(1900, 1, 1), datetime.max]
        )
    if pa.types.is_binary(data_type):
        return rng.randbytes(rng.randint(0, 3))
    if pa.types.is_list(data_type):
        return [
            _random_value(rng, data_type.value_type) for _ in range(rng.randint(0, 3))
        ]
    return {
        field.name: rng.choice([None, _random_value(rng, field.type)])
        for field in data_type
    }


def _random_timestamp(rng: random.Random) -> datetime:
    """Return a time within a microsecond of a five-minute boundary, near midnight or the DST gap."""
    start = rng.choice(
        [DST_GAP_HOUR] * 4 + [datetime(1970, 1, 1), datetime(2024, 4, 1)]
    )
    boundary = start + timedelta(minutes=5 * rng.randint(-3, 13))
    return boundary + timedelta(microseconds=rng.choice([-1, 0, 0, 1]))


def _generate_feed_rows(rng: random.Random) -> list[tuple]:
    origins = ["core"] * 5 + ["Core", "", "a/b=c", "x" * 300]
    messages = [
        (
            message_id,
            rng.choice(origins),
            _random_timestamp(rng),
            rng.choice([None, DST_GAP_HOUR, _random_timestamp(rng)]),
            rng.choice([None, 3, 3, 3, 99, 2**40, *_EDGE_CASE_KEYS[::2]]),
            dirty_text(rng),
            rng.choice([dirty_text(rng), "y" * rng.randint(0, 1500)]),
        )
        for message_id in (LONG_MIN, *range(-20, 130), LONG_MAX)
    ]
    rows = messages + rng.choices(messages, k=20) + [messages[7]] * 80
    rng.shuffle(rows)
    return rows


def _history(rng: random.Random) -> list[tuple]:
    """Generate changes that often cancel out, with sequence numbers out of timestamp order."""
    ids = [3] * 9 + [8, 500, *_EDGE_CASE_KEYS]
    texts = [None, "", "a", "A", 'b,"\n']
    return [
        (
            sequence_number,
            _random_timestamp(rng),
            rng.choice(ids),
            rng.random() < 0.4,
            *rng.choices(texts, k=2),
        )
        for sequence_number in rng.sample(range(-500, 500), 150)
    ]


def _generate_landed_files(rng: random.Random, master_rows: list[tuple]) -> list[tuple]:
    folders = ["2024-03-29--20/", "2024-03-29/20/", "9999-99-99/99/"]
    folders += ["", "a.inprogress./", "2024-03-29/2/"]
    name_templates = ["{}.csv"] * 6
    name_templates += [
        ".{}.csv",
        "{}.CSV",
        "{}.csv\n",
        ".{}.inprogress.1",
        "{}.inprogress.csv",
    ]
    malformed_lines = [
        "id,name,value",
        "1,a",
        "1,a,b,c",
        '1,"a"b,c',
        '1,a"b"c,d',
        "+1,a,b",
        " 1,a,b",
        "\r",
    ]
    edge_case_lines = [
        "1234567890123456789,a,b",
        "-0,a,b\r",
        '007,"",""',
        '3,"plain",',
        "٣,a,b",
        '3,"',
    ]

    def generate_record() -> str:
        changed_row = (rng.choice([3, 500]), dirty_text(rng), dirty_text(rng))
        unchanged_line = csv_line(rng.choice(master_rows))
        return rng.choice(
            [
                unchanged_line,
                csv_line(changed_row),
                rng.choice(malformed_lines + edge_case_lines),
            ]
        )

    files = []
    for file_index in range(80):
        text = "".join(
            generate_record() + "\n" * rng.randint(1, 3)
            for _ in range(rng.randint(0, 6))
        )
        text = text[: rng.randint(0, len(text))] if rng.random() < 0.2 else text
        path = rng.choice(folders) + rng.choice(name_templates).format(
            rng.choice("a￮😀") + str(file_index)
        )
        files.append((path, DST_GAP_HOUR + timedelta(seconds=rng.randint(0, 1)), text))
    long_record = csv_line((8, 'a"\n' * 40_000, "b" * 100_000))
    return [*files, ("long.csv", DST_GAP_HOUR, long_record + "\n")]


def _generate_settings_rows() -> list[tuple]:
    table = ("table", "source_records")
    jobs = {
        "escapes": [
            table,
            ("path", "../../outside"),
            ("prefix", "../x"),
            ("suffix", "/y"),
        ],
        "absolute": [table, ("path", "file:///"), ("prefix", ""), ("suffix", "")],
        "long": [table, ("path", "漢" * 300), ("prefix", "p" * 300)],
        "shares": [table, ("path", "same")],
        "shares too": [("table", "MASTER_records"), ("path", "same/"), ("key", "Id")],
        "widest": [
            table,
            ("path", "w"),
            ("key_min", LONG_MIN),
            ("key_max", LONG_MAX - 1),
        ],
        "most": [
            table,
            ("path", "m"),
            ("splits", "2147483647"),
            ("writers", "2147483647"),
        ],
        "zeros": [
            table,
            ("path", " "),
            ("splits", "+" + "0" * 30 + "3"),
            ("key_min", "-0"),
        ],
        "too many": [table, ("path", "t"), ("splits", "2147483648")],
        "too low": [table, ("path", "t"), ("key_min", f"{LONG_MIN - 1}")],
        "line end": [table, ("path", "t"), ("writers", "4\n")],
        "other digits": [table, ("path", "t"), ("key_max", "٣")],
        "int key": [("table", "ledger_entries"), ("key", "amount")],
        "nothing known": [("owner", "nobody")],
    }
    lines = [(job, name, str(value)) for job in jobs for name, value in jobs[job]]
    return [(line_no, *line) for line_no, line in enumerate(lines)]
