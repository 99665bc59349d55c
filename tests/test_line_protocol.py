"""Tests for line protocol parsing and serialization. All lines are synthetic, and many are deliberately malformed."""

import random
from decimal import Decimal
from math import inf, nan

import pytest
from pyspark.sql.functions import expr

from rollkeep.plans.ingest import downsample_log, ingest
from rollkeep.sinks.export import to_points, write_lines
from rollkeep.sinks.point_store import PointStore
from rollkeep.sources.write_log import tag_pairs
from tests.awkward import FIELD_VALUES, EDGE_CASE_LINES
from tests.brute_force import parsed_line
from tests.helpers import NOW, assert_same_rows, at, data_files, make_df, collect_rows

NANOS = 1_704_844_800_000_000_000
LOG_SCHEMA = (
    "write_id bigint, received_at timestamp_ntz, bucket_name string, line string"
)
ALL_TYPES_SCHEMA = "time timestamp_ntz, host string, f double, i bigint, u decimal(20,0), b boolean, `s t` string"


@pytest.fixture
def store(spark, tmp_path):
    return PointStore(spark, str(tmp_path / "points"))


def make_log_df(spark, lines):
    return make_df(
        spark,
        LOG_SCHEMA,
        [(write_id, at(), "lab", line) for write_id, line in enumerate(lines)],
    )


def test_export_serializes_each_type_and_omits_missing_values(spark, tmp_path):
    rows = [
        (at(), "x, y=\\z", 1e7, -3, Decimal(2**64 - 1), True, 'say "hi"\\\n'),
        (at(), "", nan, None, None, False, ""),
        (at(), "é\r", 0.5, None, None, None, None),
        (at(), "silent", inf, None, None, None, None),
    ]
    export = write_lines(
        to_points(make_df(spark, ALL_TYPES_SCHEMA, rows), "my cpu"), str(tmp_path)
    )
    assert sorted(
        line
        for file in data_files(tmp_path)
        for line in file.read_text("utf-8").splitlines()
    ) == [
        rf'my\ cpu b=false,s\ t="" {NANOS}',
        rf'my\ cpu,host=x\,\ y\=\\z b=true,f=1.0E7,i=-3i,s\ t="say \"hi\"\\\n",u=18446744073709551615u {NANOS}',
        rf"my\ cpu,host=é\r f=0.5 {NANOS}",
    ]
    assert export.rows == 3


def test_export_and_ingest_round_trip_preserves_values(spark, store):
    rng = random.Random(3)

    def random_text():
        return "".join(rng.choices('ab\\\\, ="\té🔥', k=rng.randint(1, 8)))

    rows = [
        (
            at(),
            random_text(),
            rng.gauss() * 10.0 ** rng.randint(-300, 300),
            rng.randrange(-(2**63), 2**63),
        )
        + (Decimal(rng.randrange(2**64)), rng.random() < 0.5, random_text())
        for _ in range(300)
    ]
    ingest(
        make_log_df(
            spark,
            [
                row[-1]
                for row in collect_rows(
                    to_points(make_df(spark, ALL_TYPES_SCHEMA, rows), "m")
                )
            ],
        ),
        store,
        "log",
    )
    value_columns = {
        "f": "float_value",
        "i": "whole_value",
        "u": "whole_value",
        "b": "bool_value",
        "s t": "text_value",
    }
    agg_exprs = [
        expr(f"max({column}) FILTER (WHERE field = '{field}')")
        for field, column in value_columns.items()
    ]
    parsed_df = (
        store.points().groupBy("write_id", "tags.host").agg(*agg_exprs).drop("write_id")
    )
    assert sorted(collect_rows(parsed_df)) == sorted(row[1:] for row in rows)


def test_parser_matches_reference_on_fuzzed_input(spark, store):
    rng = random.Random(5)
    lines = [
        *EDGE_CASE_LINES,
        *(
            f"m,t=1 a={value},b={rng.choice(FIELD_VALUES)} 12"
            for value in FIELD_VALUES * 5
        ),
    ]
    for _ in range(20_000):
        chars = list(
            rng.choice(
                [
                    r'm\ 1,a=b\,,c="d e=1i,f="x,\" y=\\",g=-1.5e3 17',
                    "m,a=b c=1,d=t,e=2u 5",
                ]
            )
        )
        for _ in range(rng.randint(1, 3)):
            position = rng.randrange(len(chars))
            chars[position : position + rng.randint(0, 1)] = rng.choice(
                [*'\\, ="aceiu1-.\n', "", "9" * 19]
            )
        lines.append("".join(chars))
    points = dict(enumerate(map(parsed_line, lines)))
    expected = []
    for write_id, point in points.items():
        if point:
            measurement, tags, fields, timestamp = point
            pairs, time_ns = [f"{name}={tags[name]}" for name in sorted(tags)], (
                NANOS if timestamp is None else timestamp
            )
            expected += [
                (write_id, "lab", measurement, pairs, time_ns, *field)
                for field in fields
            ]
    ingest(make_log_df(spark, lines), store, "log")
    assert len(expected) > 5000
    assert_same_rows(
        store.points().drop("received_at", "position").withColumn("tags", tag_pairs()),
        expected,
    )
    malformed = [
        (write_id, lines[write_id]) for write_id, point in points.items() if not point
    ]
    assert_same_rows(store.quarantine().select("write_id", "line"), malformed)


def test_parses_very_long_line_without_truncation(spark, store):
    fields = ",".join(f"f\\ {i}={i}i" for i in range(20_000))
    ingest(
        make_log_df(spark, [f'm {fields},s="' + r"\"\\" * 250_000 + '"']), store, "log"
    )
    assert collect_rows(
        store.points().selectExpr("count(*)", "max(length(text_value))")
    ) == [(20_001, 500_000)]


def test_ingest_partitions_by_any_measurement_name_and_is_idempotent(spark, store):
    names = ["cpu", "CPU", "../..", "温度", "湿度", "m" * 400]
    for _ in range(2):
        ingest(make_log_df(spark, [f"{name} v=1" for name in names]), store, "log")
    assert len({file.parent for file in data_files(store.path)}) == len(names)
    for name in names:
        assert collect_rows(store.points("lab", name).select("measurement")) == [
            (name,)
        ]


def test_same_measurement_is_downsampled_separately_per_bucket(spark, tmp_path):
    log = make_df(
        spark,
        LOG_SCHEMA,
        [
            (1, at(), "east", "cpu,host=a v=1"),
            (2, at(), "west", 'cpu,host=a v=3i,s="x"'),
        ],
    )
    means = downsample_log(log, str(tmp_path), NOW).select(
        "bucket_name", "field", "mean"
    )
    assert_same_rows(means, [("east", "v", 1.0), ("west", "v", 3.0)])
    assert [
        str(file.parent.relative_to(tmp_path)) for file in data_files(tmp_path)
    ] == [
        f"bucket_folder={bucket}/table_folder=cpu_mean_downsampled/stored_period=2024-01-04"
        for bucket in ("east", "west")
    ]
