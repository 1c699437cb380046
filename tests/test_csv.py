"""Tests for CSV parsing, file reading and schema inference.

The malformed lines are synthetic test data.
"""

import bz2
import gzip
import random
import re
import zlib
from decimal import Decimal
from functools import partial

import pyarrow as pa
import pytest
from pyspark.sql.functions import col, lit, when
from pyspark.sql.types import DateType, DoubleType, LongType, StringType, StructType

from featureworks.sources.archives import archived_name, restore_lines
from featureworks.sources.csv import (
    CODECS,
    Dialect,
    decode_csv,
    read_csv,
    read_data_lines,
    split_raw_lines,
)
from featureworks.sources.csv_schema import validate_files, infer_schema, read_header
from tests.compare import assert_rows_equal, collect_sorted_rows

SCHEMA = (
    StructType()
    .add("id", LongType(), False)
    .add("name", StringType())
    .add("score", DoubleType())
)

# Synthetic field values, both valid and malformed.
FIELD_VALUES = [
    *(
        "",
        '""',
        "7",
        "-7",
        "+7",
        "007",
        " 7 ",
        '"7"',
        "7.9",
        "-0.5",
        "7.",
        ".7",
        "1e3",
        "15E-1",
    ),
    *(
        "0.99999999999999999999999",
        "9223372036854775807.9",
        "9223372036854775808",
        "0e999999",
    ),
    *(
        "-9223372036854775808",
        "1e-999999",
        "3.4e38",
        "3.5e38",
        "NaN",
        "1d",
        "0x1",
        "\t7",
        "٧",
        " ",
    ),
    *("NA", "a b", '"a,b"', '"a""b"', '"', 'a"b', '"a" ', '"""', "\\", "é\u2028"),
]


def reference_split(line):
    fields, remaining = [], line + ","
    while remaining:
        match = re.match(r'"((?:[^"]|"")*)",|([^",]*),', remaining)
        if not match:
            return None
        fields.append(match[2] if match[1] is None else match[1].replace('""', '"'))
        remaining = remaining[match.end() :]
    return fields


def reference_decode(line, dialect):
    fields = reference_split(line)
    if fields is None or len(fields) != 3:
        return None, "fields"
    key, name, score = (
        None if field in ("", dialect.missing) else field for field in fields
    )
    number_re = r" *[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)? *"
    if key is not None:
        if not re.fullmatch(
            number_re if dialect.cut_fractions else r" *[+-]?[0-9]+ *", key
        ):
            return None, "number"
        key = int(Decimal(key))
        if not -(2**63) <= key < 2**63:
            return None, "number"
    if score is not None and not (
        re.fullmatch(number_re, score) and abs(float(score)) < 3.4028236e38
    ):
        return None, "number"
    if key is None:
        return None, "gap"
    return {"id": key, "name": name, "score": score and float(score)}, None


@pytest.mark.parametrize(
    "dialect", [Dialect(), Dialect(cut_fractions=True, missing="NA")]
)
def test_decode_csv_matches_reference_on_random_lines(make, dialect):
    rng = random.Random(1)
    lines = {
        ",".join(rng.choices(FIELD_VALUES, k=rng.choice([2, 3, 3, 3, 4])))
        for _ in range(4000)
    }
    lines |= {
        text
        for field in FIELD_VALUES
        for text in (f"{field},a,1", f"1,{field},1", f"1,a,{field}")
    }
    decoded_df = decode_csv(make("line string", *zip(lines)), SCHEMA, dialect).table
    valid_record = when(col("reason").isNull(), col("record"))
    expected = [(line, *reference_decode(line, dialect)) for line in lines]
    assert_rows_equal(
        decoded_df.select("line", valid_record, "reason"), expected, tolerance=0
    )


def test_long_quoted_fields_are_not_truncated(make):
    text = 'a,"' * 100_000
    line = '1,"' + text.replace('"', '""') + '",2'
    assert_rows_equal(
        decode_csv(make("line string", [line]), SCHEMA).rows(), [(1, text, 2.0)]
    )


def test_raw_splitting_ignores_quotes(make):
    fields_df = split_raw_lines(
        make("line string", ['1,"x,y"'], ["1,"], ["1,2,3,4,5"]), list("abcd")
    )
    assert_rows_equal(
        fields_df,
        [("1", '"x', 'y"', None), ("1", "", None, None), ("1", "2", "3", "4")],
    )


def test_read_csv_skips_headers_and_counts_data_lines(spark, tmp_path):
    (tmp_path / "a 1%.csv").write_text(
        "id,name,score\r\n1,x,2\r\n\r\nid,name,score\r\n"
    )
    (tmp_path / "b.csv").write_text("id,name,score\n2,#y,\n3")
    stored = read_csv(spark, f"{tmp_path}/*.csv", SCHEMA).store(
        str(tmp_path / "stored")
    )
    assert_rows_equal(
        stored.accepted(), [("a 1%.csv", 1, "x", 2.0), ("b.csv", 2, "#y", None)]
    )
    expected_rejected = [
        ("a 1%.csv", "id,name,score", "number"),
        ("b.csv", "3", "fields"),
    ]
    assert_rows_equal(stored.rejected(), expected_rejected)
    assert stored.counts == {"accepted": 2, "rejected": 2}
    assert stored.keyed("id").columns == ["file_name", "key_id", "record"]
    assert stored.keyed(None).columns == ["file_name", "record"]


def test_strict_mode_error_includes_malformed_line(make):
    lines_df = make("line string", ["1,a,2"], ["1,a,oops"])
    with pytest.raises(Exception, match="malformed line.*oops"):
        decode_csv(lines_df, SCHEMA).rows(strict=True).count()


def test_read_csv_with_custom_dialect_and_column_subset(spark, tmp_path):
    (tmp_path / "part.csv.gz").write_bytes(
        gzip.compress(b"1|'a|''b'|1e300\n2|?|?\n3| \"c\" |\n")
    )
    dialect = Dialect(
        "|", "'", header=False, missing="?", compression="gzip", float_range=False
    )
    df = read_csv(spark, str(tmp_path), SCHEMA, dialect, ["score", "name"]).rows(
        strict=True
    )
    assert df.columns == ["score", "name"]
    assert_rows_equal(df, [(1e300, "a|'b"), (None, None), (None, ' "c" ')])
    assert read_header(spark, str(tmp_path), dialect) == ["c0", "c1", "c2"]


def test_quotes_are_literal_when_quoting_is_disabled(make):
    df = decode_csv(make("line string", ['1,"a,2']), SCHEMA, Dialect(quote=None)).rows()
    assert_rows_equal(df, [(1, '"a', 2.0)])


@pytest.mark.parametrize("named", [True, False], ids=["with suffix", "without suffix"])
@pytest.mark.parametrize("codec", CODECS)
def test_reads_compressed_files_with_or_without_extension(
    spark, tmp_path, codec, named
):
    zstd = partial(pa.compress, codec="zstd", asbytes=True)
    compressors = {
        "gzip": gzip.compress,
        "zlib": zlib.compress,
        "bzip2": bz2.compress,
        "zstd": zstd,
    }
    file_name = "part" + CODECS[codec][0] * named
    (tmp_path / file_name).write_bytes(
        compressors[codec]("head\r\n é \r\n\nlast".encode())
    )
    lines_df = read_data_lines(spark, str(tmp_path), Dialect(compression=codec))
    assert_rows_equal(lines_df, [(file_name, " é "), (file_name, "last")])


def test_rejects_invalid_arguments(make):
    with pytest.raises(ValueError, match="compression"):
        Dialect(compression="rar")
    with pytest.raises(ValueError, match="single characters"):
        Dialect(delimiter="::")
    with pytest.raises(ValueError, match="'nope'"):
        decode_csv(make("line string"), SCHEMA, columns=["nope"])
    with pytest.raises(TypeError, match="day"):
        decode_csv(make("line string"), StructType().add("day", DateType()))


def test_infers_schema_from_all_files(spark, tmp_path):
    (tmp_path / "a[1].csv").write_text(
        "n,x,flag,blank,dirty\n" + "1,2,true,,3.5\n" * 30
    )
    (tmp_path / "b.csv").write_text(
        "other,names,are,not,used\n2,2.5,false,,NA\nshort,line\n"
    )
    inferred = infer_schema(spark, str(tmp_path))
    assert inferred.toDDL() == "n BIGINT,x DOUBLE,flag STRING,blank DOUBLE,dirty STRING"
    overridden = infer_schema(
        spark, str(tmp_path), Dialect(missing="NA"), {"n": StringType()}
    )
    assert (overridden["n"].dataType, overridden["dirty"].dataType) == (
        StringType(),
        DoubleType(),
    )


def test_no_data_lines_are_lost_across_input_splits(spark, tmp_path):
    malformed = ["   ", "\t", "id,name,size"]
    for name, repeats in (("long.csv", 300), ("a.csv", 1), ("b.csv", 1)):
        (tmp_path / name).write_text(
            "\n".join(["id,name,size", *["1,a,2", "", *malformed] * repeats])
        )
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "1000")
    session.conf.set("spark.sql.files.openCostInBytes", "0")
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "7")
    decoded = read_csv(session, str(tmp_path), SCHEMA)
    assert decoded.rows().count() == 302
    assert dict(decoded.rejected().groupBy("line").count().collect()) == dict.fromkeys(
        malformed, 302
    )


def test_validation_infers_schema_only_from_head_of_first_training_file(make):
    contents = {
        "train-1": ["a,b", "bad", "1,x", "2,y", "word,z"],
        "train-2": ["a,b", "word,1"],
    }
    rows = [
        (name, *line)
        for name, lines in contents.items()
        for line in enumerate(lines, 1)
    ]
    lines_df = make("file_name string, line_no long, line string", *rows)
    assert_rows_equal(
        validate_files(lines_df, lit(True), head_lines=2),
        [
            ("train-1", "a", "number", 3, 0, 1),
            ("train-1", "b", "string", 3, 0, 0),
            ("train-2", "a", "number", 1, 0, 1),
            ("train-2", "b", "string", 1, 0, 0),
        ],
    )


def test_long_archived_files_are_restored_in_parts_with_headers(spark, make, tmp_path):
    rows = [
        (name, i, f"line {i}")
        for name in ("../up.csv", "_hidden")
        for i in range(1, 12)
    ]
    archive_df = make("file_name string, line_no long, line string", *rows)
    restored = restore_lines(
        archive_df, str(tmp_path / "files"), header=True, part_lines=4
    )
    lines_df = read_data_lines(spark, restored.paths())
    actual_df = lines_df.select(archived_name(col("file_name")), "line")
    assert collect_sorted_rows(actual_df) == sorted(
        (name, line) for name, line_no, line in rows if line_no > 1
    )
    assert len(list(tmp_path.glob("files/[0-9]/%*"))) == 6
    assert [path.name for path in tmp_path.iterdir()] == ["files"]
