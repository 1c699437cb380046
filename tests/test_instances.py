"""Tests for reading and writing JSON instances."""

from math import inf, nan

from pyspark.sql.types import StructType

from featureworks.sources.instances import (
    decode_instances,
    read_instances,
    write_instances,
)
from tests.compare import assert_rows_equal

INSTANCES_SCHEMA = "id long NOT NULL, name string, member boolean, score double"

# Synthetic lines with one defect each, mapped to the expected rejection reason.
REJECTED_LINES = {
    " ": "json",
    "null": "json",
    "7": "json",
    '[{"id": 1}]': "json",
    '{"id": 1': "json",
    '{"id": 1} x': "json",
    '{"id": 1},{"id": 2}': "json",
    '{"id": 1}]}': "json",
    '{"id":2}],"z":[1': "json",
    '{"id":2}],"objects":[{"id":3}': "json",
    '{"id":1}],"end_of_line":true} junk': "json",
    "{'id': 1}": "json",
    '{"id": 01}': "json",
    '{"id": 1, "score": NaN}': "json",
    '{"id": 1, "other": [1,]}': "json",
    '{"id": 1.0}': "type",
    '{"id": 1e2}': "type",
    '{"id": "1"}': "type",
    '{"id": true}': "type",
    '{"id": 9223372036854775808}': "type",
    '{"id": 1, "name": 7}': "type",
    '{"id": 1, "name": true}': "type",
    '{"id": 1, "name": ["a"]}': "type",
    '{"id": 1, "name": {}}': "type",
    '{"id": 1, "member": 1}': "type",
    '{"id": 1, "member": "true"}': "type",
    '{"id": 1, "score": "1.5"}': "type",
    '{"id": 1, "score": "NaN"}': "type",
    '{"id": 1, "score": ""}': "type",
    '{"id": 1, "score": [1]}': "type",
    '{"id": 1, "score": false}': "type",
    "{}": "gap",
    '{"id": null}': "gap",
    '{"ID": 1}': "gap",
}
ACCEPTED_LINES = {
    '{"id": 6, "name": "],", "z": [[1], {}]}': (6, "],", None, None),
    '{"id": -9223372036854775808}': (-(2**63), None, None, None),
    '{"id": 1, "name": null, "member": null, "score": null}': (1, None, None, None),
    '\t{"score": 3, "name": "", "id": 2, "member": false} ': (2, "", False, 3.0),
    '{"id": 3, "name": "\\ud835\\udd5c \\"é\\"\\n", "score": -5e-1}': (
        3,
        '𝕜 "é"\n',
        None,
        -0.5,
    ),
    '{"id": 4, "name": "null", "y": "text", "corrupt": {"id": "x"}}': (
        4,
        "null",
        None,
        None,
    ),
    '{"id": 5, "score": 123456789012345678901234567890}': (
        5,
        None,
        None,
        1.2345678901234568e29,
    ),
}


def test_accepts_only_single_json_objects_matching_schema(make):
    lines_df = make("line string", *zip([*REJECTED_LINES, *ACCEPTED_LINES, ""]))
    decoded = decode_instances(lines_df, StructType.fromDDL(INSTANCES_SCHEMA))
    assert_rows_equal(decoded.rows(), ACCEPTED_LINES.values(), tolerance=0)
    assert dict(decoded.rejected().collect()) == REJECTED_LINES


def test_round_trip_converts_non_finite_numbers_to_null(spark, make, tmp_path):
    rows = [
        (1, 'a\n"b"', True, 0.1, 9.0),
        (2, None, None, nan, 9.0),
        (3, "", False, inf, 9.0),
    ]
    schema = StructType.fromDDL(INSTANCES_SCHEMA)
    path = str(tmp_path / "instances")
    write_instances(make(f"{INSTANCES_SCHEMA}, y double", *rows), schema, path)
    assert_rows_equal(
        read_instances(spark, path, schema).rows(strict=True),
        [(1, 'a\n"b"', True, 0.1), (2, None, None, None), (3, "", False, None)],
    )
