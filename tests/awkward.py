"""Generate buckets with the sample tables' schemas and synthetic rows that cover edge cases."""

import random
from datetime import datetime, timedelta
from decimal import Decimal
from math import inf, nan
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from rollkeep.queries.telemetry import CPU_ROLLUPS, RAW_MEASUREMENTS

TABLES = (*RAW_MEASUREMENTS, CPU_ROLLUPS, "write_log", "bucket_catalog")

HOSTS = ["clone"] * 8 + [
    "a",
    "a",
    "A",
    "a ",
    "",
    "x, y=z",
    "lab\\7",
    "two\nlines\r",
    "試験",
    "\uffee",
    "🔥",
    None,
]
TEXTS = ["one", "one", "one", "One", "", 'q"uo\\te, a=b', "tab\tand\nbreak", None]
BUCKETS = ["lab", "lab", "Lab", "", "a/b"]
SEVERITIES = ["Error", " critical ", "WARNING", "warning\t", "Information", "", None]
# Cutoffs, load and day boundaries, the epoch, and a DST gap in the session time zone.
BASE_TIMESTAMPS = [
    datetime(1970, 1, 1),
    datetime(2023, 12, 31, 0, 5),
    datetime(2024, 1, 2),
    datetime(2024, 1, 2, 0, 5),
    datetime(2024, 1, 8),
    datetime(2024, 1, 15),
    datetime(2024, 1, 16, 9, 7, 15),
    datetime(2024, 1, 20),
    datetime(2024, 1, 29, 0, 5),
    datetime(2024, 1, 31),
    datetime(2024, 3, 10, 2, 30),
]
# Synthetic field values and lines covering valid and invalid boundary cases of the line-protocol grammar.
FIELD_VALUES = (
    r"2 -1.5 3.1e-4 1E+3 007 -0 7i -9223372036854775808i 18446744073709551615u 000000000000000000000003u t FALSE tRuE"
    r' "" "a,b=c" "q\"\\" "c:\dir" 1. .5 +1 1e 1e999 9223372036854775808i 18446744073709551616u -1u 1.5i yes "open ٣'
).split()
EDGE_CASE_LINES = [
    None,
    "",
    "cpu",
    "cpu ",
    " cpu a=1",
    "cpu  a=1",
    "cpu a=1 ",
    "cpu a=1\n",
    "cpu\n,host=a\na=1\n5",
    "cpu a=1\r",
    "cpu a=1,",
    "cpu, a=1",
    "cpu,host= a=1",
    "cpu,host=a=b a=1",
    "cpu,a=1 a=1",
    "cpu a=1,a=2",
    r"cpu a\x=1,a\\x=2",
    "cpu a=1 -5",
    "cpu a=1 9223372036854775807",
    "cpu a=1 9223372036854775808",
    'cpu,host=a note="1 2 3"',
    'cpu,host="a "b"=1,c="x\\" y=2" 12',
    r"cpu\ a=1",
    r"cpu\\ a=1",
    r"cpu\\\ x,k\=\,=v\ \\ f\ 1=1 5",
    "#cpu,b=1,a!=2,a=3,🔥=4,\uffee=5 v=1",
    "a\u2028b,host=a v=1\u0085",
    "a\u2028b,host=a v=1",
    "../..,host=a v=1",
    "m" * 400 + ",host=a v=1",
    'syslog,host=a message="' + 'long \\"text\\\\ ' * 5000 + '"',
]


def _random_timestamp(rng: random.Random) -> datetime:
    minutes = rng.choice(
        [0, 0, 0, -1, 1, 4, 5, -10, 10, 11, 20, 30, 50, -60, 60, 110, 180]
    )
    seconds = rng.choice([0, 0, 0, 15, 30, 30, 59.999999, -0.000001, 0.000001])
    return rng.choice(BASE_TIMESTAMPS) + timedelta(minutes=minutes, seconds=seconds)


def _value(rng: random.Random, field: pa.Field):
    if field.name == "time":
        return _random_timestamp(rng)
    if pa.types.is_string(field.type):
        return rng.choice(
            {"host": HOSTS, "severity": SEVERITIES}.get(field.name, TEXTS)
        )
    if pa.types.is_boolean(field.type):
        return rng.choice([True, False, None])
    if pa.types.is_decimal(field.type):
        return rng.choice(
            [
                None,
                Decimal(0),
                Decimal(-3),
                Decimal(2**64 - 1),
                Decimal(rng.randrange(2**64)),
            ]
        )
    if pa.types.is_integer(field.type):
        return rng.choice(
            [None, 0, 64, -7, 2**40, rng.randrange(200), rng.randrange(200)]
        )
    edge_values = [
        None,
        None,
        nan,
        nan,
        inf,
        -inf,
        0.0,
        100.0,
        50.0,
        50.0,
        -1.0,
        212.0,
        1e-7,
        1e8,
    ]
    return (
        rng.choice(edge_values) if rng.random() < 0.3 else rng.randrange(10_000) / 100
    )


def _rows(rng: random.Random, schema: pa.Schema, count: int = 1500) -> list[dict]:
    rows = [{field.name: _value(rng, field) for field in schema} for _ in range(count)]
    return rows + rng.choices(rows, k=count // 10)


def _random_rollups(rng: random.Random, schema: pa.Schema) -> list[dict]:
    rows_by_key = {}
    for row in _rows(rng, schema):
        bin_start = row["time"].replace(
            minute=row["time"].minute // 10 * 10, second=0, microsecond=0
        )
        rows_by_key[row["host"], bin_start] = {**row, "time": bin_start}
    return [row for row in rows_by_key.values() if row["host"] is not None]


def _random_line(rng: random.Random, received_at: datetime) -> str:
    measurement = rng.choice(
        ["cpu"] * 6
        + ["CPU", "cpu2", r"App\ Stats", "win_proc", "a_downsampled", "温度"]
    )
    tags = [
        f"host={rng.choice(['a', 'a', 'A', '試験'])}",
        f"cpu={rng.choice('01')}",
        r"rack\=row=4\,\ 2",
    ]
    tags = rng.sample(tags, rng.choice([0, 2, 3, 3, 3]))
    names = rng.sample(["usage_user", "usage_system", "cpu2"], rng.choice([1, 2, 3]))
    values = [
        rng.choice(FIELD_VALUES) if rng.random() < 0.25 else rng.randrange(999) / 10
        for _ in names
    ]
    arrival_lag = rng.choice(
        [
            timedelta(0),
            timedelta(minutes=10),
            timedelta(days=29),
            received_at - _random_timestamp(rng),
        ]
    )
    timestamp_ns = (received_at - arrival_lag - BASE_TIMESTAMPS[0]) // timedelta(
        microseconds=1
    ) * 1000 + rng.choice([0, 0, 1, -1])
    fields = ",".join(f"{name}={value}" for name, value in zip(names, values))
    return f"{','.join([measurement, *tags])} {fields}" + (
        "" if rng.random() < 0.1 else f" {timestamp_ns}"
    )


def _random_writes(rng: random.Random) -> list[dict]:
    arrival_times = [_random_timestamp(rng) for _ in range(1500)]
    lines = EDGE_CASE_LINES + [
        _random_line(rng, received_at)
        for received_at in arrival_times[len(EDGE_CASE_LINES) :]
    ]
    write_ids = rng.sample(range(-2000, 2000), len(lines))
    writes = [
        {
            "write_id": write_id,
            "received_at": received_at,
            "bucket_name": rng.choice(BUCKETS),
            "line": line,
        }
        for write_id, received_at, line in zip(write_ids, arrival_times, lines)
    ]
    return writes + rng.choices(writes, k=300)


def write_edge_case_bucket(template_dir: Path, output_dir: Path, seed: int = 1) -> str:
    rng = random.Random(seed)
    for name in TABLES:
        schema = pq.read_schema(template_dir / f"{name}.parquet")
        if name == "bucket_catalog":
            rows = pq.read_table(template_dir / f"{name}.parquet").to_pylist()
        elif name == "write_log":
            rows = _random_writes(rng)
        else:
            rows = (
                _random_rollups(rng, schema)
                if name == CPU_ROLLUPS
                else _rows(rng, schema)
            )
        pq.write_table(
            pa.Table.from_pylist(rows, schema), output_dir / f"{name}.parquet"
        )
    return str(output_dir)


def write_empty_bucket(template_dir: Path, output_dir: Path) -> str:
    for name in TABLES:
        table = pq.read_table(template_dir / f"{name}.parquet")
        pq.write_table(
            table if name == "bucket_catalog" else table.slice(0, 0),
            output_dir / f"{name}.parquet",
        )
    return str(output_dir)
