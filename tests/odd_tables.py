"""Generate small test tables with edge-case rows. All data, including corruption, is synthetic."""

from __future__ import annotations

import csv
import io
import json
import random
from itertools import pairwise
from math import inf, nan
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from featureworks.runtime.limits import (
    BROADCAST_BYTES,
    HOT_KEY_ROWS,
    RECORD_SPLIT_BYTES,
)
from tests import plain_records

# These thresholds prevent most broadcasts and treat a key with a few dozen rows as a hot key.
LOW_THRESHOLD_CONF = {BROADCAST_BYTES: 1000, HOT_KEY_ROWS: 40, RECORD_SPLIT_BYTES: 700}

LONG = pa.int64()
INT = pa.int32()
DOUBLE = pa.float64()
FLOAT = pa.float32()
TEXT = pa.string()
NUMERIC_COLUMNS = ("spend_sum", "hours_sum", "transactions", "risk_summary", "flat")
USER_IDS = [2**24, 2**24 + 1, 2**53 + 1, 2**63 - 1, -5, 0, *range(1, 25)]
MOVIE_IDS = [4127, 2**40, -1, *range(100, 117)]
WORDS = [
    "a",
    "A",
    " a",
    "a ",
    "é",
    "e\u0301",
    "\U0001d55c",
    "ｚ",
    "NA",
    "null",
    "007",
    "",
    None,
]
REFERRERS = [
    'x,"y"',
    "back\\slash",
    "two\nlines",
    "long" * 900,
    *(f"site{i}" for i in range(60)),
]

_LINE_COLUMNS = {"file_name": TEXT, "line_no": LONG, "line": TEXT}
_RATING_COLUMNS = {
    "user_id": LONG,
    "movie_id": LONG,
    "rating": DOUBLE,
    "rated_at": LONG,
    "delivery": INT,
}
_EXAMPLE_COLUMNS = {
    "id": LONG,
    "y": DOUBLE,
    **dict.fromkeys(("x1", "channel", "referrer"), TEXT),
    "is_member": pa.bool_(),
    **dict.fromkeys(NUMERIC_COLUMNS, DOUBLE),
}

EDGE_CASE_RATING_LINES = [
    "",
    "   ",
    "\t",
    "1,2,3.5",
    "1,2,3.5,4,5",
    '1,"2,3.5,4',
    '1,2"x,3.5,4',
    '"1","2","3.5",""',
    " 17.75 ,-2.9, 3e0 ,+4",
    "1e3,16777217,-1,",
    "9223372036854775807,2,3,4",
    "9223372036854775808,2,3,4",
    ",2,3,4",
    '1,2,"",4',
    "1,2,NaN,4",
    "1,2,1e39,4",
    "1,2,.5,4",
    '1,2,"3,5",4',
    "1,2, ,4",
    "userId,movieId,rating,timestamp",
]
EDGE_CASE_INSTANCE_LINES = [
    "",
    "null",
    '[{"id": 1}]',
    '{"id": 1, "x1": "cut',
    '{"id": 1} trailing',
    '{"id": 1},{"id": 2}',
    '{"x1": "a"}',
    '{"id": 1.0}',
    '{"id": "1"}',
    '{"id": 9223372036854775808}',
    '{"id": 1, "x1": 7}',
    '{"id": 1, "flat": "7"}',
    '{"id": 1, "is_member": "true"}',
    '{"id": 9223372036854775807}',
    ' { "flat" : 7 , "id" : 2 , "x1" : "\\u00e9", "y": "anything", "more": [1, {}] } ',
    '{"id": 2, "x1": "never seen", "spend_sum": 1e6, "transactions": 0}',
]


def write_edge_case_tables(output_dir: Path) -> str:
    """Write all tables to ``output_dir`` as Parquet and return its path."""
    for name, table in _make_tables(random.Random(7)).items():
        pq.write_table(table, output_dir / f"{name}.parquet")
    return str(output_dir)


def write_empty_tables(output_dir: Path) -> str:
    """Like :func:`write_edge_case_tables`, but only the export tables have rows."""
    for name, table in _make_tables(random.Random(7)).items():
        output_table = table if name.startswith("export") else table.slice(0, 0)
        pq.write_table(output_table, output_dir / f"{name}.parquet")
    return str(output_dir)


def _make_table(columns: dict[str, pa.DataType], rows: list[tuple]) -> pa.Table:
    return pa.Table.from_pylist(
        [dict(zip(columns, row)) for row in rows], pa.schema(columns)
    )


def _sample_skewed(rng: random.Random, values: list):
    return values[0] if rng.random() < 1 / 3 else rng.choice(values)


def _maybe_corrupt(rng: random.Random, value, invalid_values=(None, nan, inf, -inf)):
    return rng.choice(invalid_values) if rng.random() < 0.1 else value


def _random_vector(rng: random.Random, length: int) -> list[float]:
    return [rng.randint(-8, 8) / 8 for _ in range(length)]


def _make_tables(rng: random.Random) -> dict[str, pa.Table]:
    examples = [_make_example(rng, key) for key in [2**62, -3, *range(228)]]
    tables = {
        "examples": _make_table(_EXAMPLE_COLUMNS, examples),
        **_make_rating_tables(rng),
        **_make_archive_tables(rng, examples),
        **_exports(rng),
        **_make_business_tables(rng),
    }
    return tables | _make_arrival_tables(rng, tables["instance_lines"])


def _make_arrival_tables(rng: random.Random, lines: pa.Table) -> dict[str, pa.Table]:
    """Build arrival tables with missing and duplicate lines, timed around export completion."""
    line_keys = [
        *zip(lines["file_name"].to_pylist(), lines["line_no"].to_pylist()),
        ("lost", 1),
    ]
    arrival_times = [5, 19, 20, 35, 40, 99]
    instance_rows = [
        (*line_key, rng.choice(arrival_times))
        for line_key in rng.choices(line_keys, k=200)
    ]
    instance_columns = {"file_name": TEXT, "line_no": LONG, "arrived_at": LONG}
    export_rows = [
        ("20240101_000000", 10, 20, 15),
        ("29990101_000000", 40, 30, 35),
        ("20250101_000000", 21, 22, 23),
        ("30000101_000000", 50, None, 50),
    ]
    timestamp_columns = dict.fromkeys(("stats_at", "vocab_at", "layers_at"), LONG)
    return {
        "instance_arrivals": _make_table(instance_columns, instance_rows),
        "export_arrivals": _make_table(
            {"export_name": TEXT, **timestamp_columns}, export_rows
        ),
    }


def _make_example(rng: random.Random, key: int) -> tuple:
    numeric_values = (
        rng.uniform(-5, 90),
        rng.uniform(0, 9),
        float(rng.randint(0, 5)),
        rng.gauss(),
        7.0,
    )
    return (
        key,
        _maybe_corrupt(rng, rng.gauss(30, 5)),
        rng.choice(WORDS),
        rng.choice(["web", "app", "a", "", None]),
        _sample_skewed(rng, REFERRERS),
        rng.choice([True, False, None]),
        *(_maybe_corrupt(rng, value) for value in numeric_values),
    )


def _make_rating_tables(rng: random.Random) -> dict[str, pa.Table]:
    ratings = [
        (
            _maybe_corrupt(rng, _sample_skewed(rng, USER_IDS), [None]),
            _maybe_corrupt(rng, _sample_skewed(rng, MOVIE_IDS), [None]),
            _maybe_corrupt(rng, rng.randint(-1, 11) / 2),
            _maybe_corrupt(rng, rng.choice([-1, 0, 86_399, 86_400, 200_000]), [None]),
            rng.choice([1, 2, 4]),
        )
        for _ in range(500)
    ]
    rating_lists = [
        (1, None, [1.0]),
        (1, [1], None),
        (2, [1, 2], [1.0]),
        (3, [None], [1.0]),
        (99, [], []),
    ]
    for _ in range(60):
        movies = [_sample_skewed(rng, MOVIE_IDS) for _ in range(rng.randint(0, 9))]
        rating_lists.append(
            (
                _sample_skewed(rng, USER_IDS),
                movies,
                [_maybe_corrupt(rng, rng.random()) for _ in movies],
            )
        )

    def make_factor_table(id_column: str, ids: list[int]) -> pa.Table:
        duplicate_vector = _random_vector(rng, 16)
        vectors = [
            duplicate_vector,
            duplicate_vector,
            [0.0] * 16,
            *(_random_vector(rng, 16) for _ in ids),
        ]
        return _make_table(
            {id_column: LONG, "features": pa.list_(FLOAT)}, list(zip(ids, vectors))
        )

    return {
        "ratings": _make_table(
            _RATING_COLUMNS, ratings + [(USER_IDS[0], MOVIE_IDS[0], 4.0, 0, 2)] * 1100
        ),
        "rating_lists": _make_table(
            {"user_id": LONG, "indices": pa.list_(LONG), "vals": pa.list_(FLOAT)},
            rating_lists + rating_lists[-5:],
        ),
        "user_factors": make_factor_table("user_id", [*USER_IDS[:-3], 777]),
        "movie_factors": make_factor_table("movie_id", [*MOVIE_IDS[:-3], 888]),
    }


def _make_archive_tables(
    rng: random.Random, examples: list[tuple]
) -> dict[str, pa.Table]:
    def make_line_table(files: dict[str, list[str]]) -> pa.Table:
        rows = [
            (name, *line)
            for name, lines in files.items()
            for line in enumerate(lines, 1)
        ]
        return _make_table(_LINE_COLUMNS, rng.sample(rows, len(rows)))

    def to_csv_line(row: tuple) -> str:
        buffer = io.StringIO()
        csv.writer(buffer, lineterminator="").writerow(row)
        return buffer.getvalue().replace("\n", " ")

    def to_json_line(row: tuple) -> str:
        valid_fields = {
            n: v
            for n, v in zip(_EXAMPLE_COLUMNS, row)
            if str(v) not in ("nan", "inf", "-inf")
        }
        return json.dumps(valid_fields, ensure_ascii=rng.random() < 0.5)

    def encode_shard(rows: list[tuple]) -> bytes:
        records = (
            dict(zip(_EXAMPLE_COLUMNS, row)) | {"is_member": "true", "extra": 1}
            for row in rows
        )
        return b"".join(
            plain_records.framed(plain_records.encode(record)) for record in records
        )

    rating_lines = [
        f"{_sample_skewed(rng, USER_IDS)},{_sample_skewed(rng, MOVIE_IDS)},{i % 10 / 2},{i}"
        for i in range(200)
    ]
    rating_header = EDGE_CASE_RATING_LINES[-1]
    example_header = ",".join(_EXAMPLE_COLUMNS)
    valid_shard = encode_shard(examples[:12])
    shards = {
        "train-0.tfrecords": encode_shard(examples[12:40]),
        "train-empty.tfrecords": b"",
        "train-cut.tfrecords": valid_shard[:-2],
        "train-stub.tfrecords": valid_shard + b"\x01\x02",
        "eval-bad length.tfrecords": valid_shard + b"\xff" * 40,
        "eval-flipped.tfrecords": valid_shard[:-9]
        + b"\x00"
        + valid_shard[-8:]
        + valid_shard,
    }
    return {
        "rating_lines": make_line_table(
            {
                "ratings-0.csv": [
                    rating_header,
                    *rating_lines,
                    *EDGE_CASE_RATING_LINES,
                ],
                "ratings-1 50%+é.csv": [rating_header, *rating_lines[:9]],
                "ratings-bare.csv": [rating_header],
            }
        ),
        "example_lines": make_line_table(
            {
                "train-0.csv": [
                    example_header,
                    "1,2,a,b,c,true,3,4,5,6,7",
                    '2,,"",,,,,,,,',
                    "3,4",
                ],
                "train-1.csv": [
                    example_header,
                    *map(to_csv_line, examples),
                    "4.0,,,,,,,,,,",
                    "",
                ],
                "eval-0.csv": [
                    example_header,
                    *map(to_csv_line, examples[:30]),
                    ",1,,,,,,,,,",
                ],
                "eval-bare.csv": [example_header],
            }
        ),
        "instance_lines": make_line_table(
            {
                "instances-0.json": [
                    *map(to_json_line, examples[:90]),
                    *EDGE_CASE_INSTANCE_LINES,
                ],
                "_more/../instances-1.json": [
                    to_json_line((7, *row[1:])) for row in examples[:50]
                ],
            }
        ),
        "example_shards": _make_table(
            {"file_name": TEXT, "file_bytes": pa.binary()}, [*shards.items()]
        ),
    }


def _exports(rng: random.Random) -> dict[str, pa.Table]:
    stats, vocab, layers = [], [], []
    tokens_by_feature = {
        "x1": WORDS[:8],
        "channel": [],
        "referrer": REFERRERS[:30],
        "is_member": ["true"],
    }
    for name, layer_sizes in {
        "20240101_000000": (12, 1),
        "29990101_000000": (12, 5, 3, 1),
    }.items():
        for feature in NUMERIC_COLUMNS:
            feature_stats = (
                (7.0, 7.0, 7.1, 0.1)
                if feature == "flat"
                else (0.0, 5.0, rng.random(), 2.0)
            )
            stats.append((name, feature, *feature_stats))
        for feature, tokens in tokens_by_feature.items():
            shuffled = rng.sample(tokens, len(tokens))
            vocab += [
                (name, feature, token, i, rng.gauss())
                for i, token in enumerate(shuffled)
            ]
        for layer, (input_dim, units) in enumerate(pairwise(layer_sizes)):
            layers += [
                (name, layer, i, rng.gauss(), _random_vector(rng, input_dim))
                for i in range(units)
            ]
    key_columns = {"export_name": TEXT}
    stats_columns = dict.fromkeys(
        ("min_value", "max_value", "mean_value", "std_value"), DOUBLE
    )
    return {
        "export_stats": _make_table(
            {**key_columns, "feature": TEXT, **stats_columns}, stats
        ),
        "export_vocab": _make_table(
            {
                **key_columns,
                "feature": TEXT,
                "token": TEXT,
                "token_index": LONG,
                "weight": FLOAT,
            },
            vocab,
        ),
        "export_layers": _make_table(
            {
                **key_columns,
                "layer": INT,
                "unit": INT,
                "bias": FLOAT,
                "weights": pa.list_(FLOAT),
            },
            rng.sample(layers, len(layers)),
        ),
    }


def _make_business_tables(rng: random.Random) -> dict[str, pa.Table]:
    def sample_nullable_key(values: range):
        return _maybe_corrupt(rng, _sample_skewed(rng, list(values)), [None])

    return {
        "customer": _make_table(
            {"c_custkey": LONG, "c_acctbal": DOUBLE, "c_mktsegment": TEXT},
            [
                (key, _maybe_corrupt(rng, rng.gauss()), rng.choice(WORDS))
                for key in range(20)
            ],
        ),
        "orders": _make_table(
            {"o_orderkey": LONG, "o_custkey": LONG, "o_totalprice": DOUBLE},
            [
                (
                    key,
                    sample_nullable_key(range(5, 25)),
                    _maybe_corrupt(rng, key * 1.01),
                )
                for key in range(50)
            ],
        ),
        "lineitem": _make_table(
            {"l_orderkey": LONG, "l_partkey": LONG, "l_quantity": DOUBLE},
            [
                (
                    i % 55,
                    sample_nullable_key(range(9)),
                    _maybe_corrupt(rng, float(i % 4)),
                )
                for i in range(250)
            ],
        ),
        "events": _make_table(
            {"event_id": LONG, "user_id": LONG, "event_type": TEXT, "value": DOUBLE},
            [
                (
                    i % 9,
                    sample_nullable_key(range(3)),
                    rng.choice(WORDS),
                    _maybe_corrupt(rng, 1.5),
                )
                for i in range(30)
            ],
        ),
    }
