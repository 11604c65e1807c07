"""Tests for reading and writing files."""

import csv
import random

import pytest

from clicksieve.errors import EmptyInputError, MissingInputError
from clicksieve.session import session_settings
from clicksieve.sources.files import read_files, write_files
from tests.build import make_df
from tests.compare import assert_rows

FORMATS = ["csv", "json", "orc", "parquet"]
SCHEMA = "a string, b string"
SPECIAL_CHAR_TEXTS = ["a,b", '"', 'a""b', "\\", '\\"', "a\nb", "a\r\nb", "\r", "#"]


@pytest.mark.parametrize("file_format", FORMATS)
def test_round_trip_preserves_strings(spark, folder, file_format):
    values = [
        *SPECIAL_CHAR_TEXTS,
        "",
        " x ",
        "\t",
        "007",
        "é文",
        "a",
        "b",
        "x" * 100_000,
        None,
    ]
    rows = [(a, b) for a in values for b in values]
    write_files(make_df(spark, SCHEMA, rows).repartition(3), folder, file_format)
    if file_format == "csv":
        rows = [(a or None, b or None) for a, b in rows]
    assert_rows(read_files(spark, folder, file_format), rows)


def test_csv_uses_header_names_and_reads_columns_as_strings(spark, tmp_path):
    (tmp_path / "one.csv").write_bytes(b'price,id\r\n1.50,"007"\r\n,""\r\n')
    df = read_files(spark, f"{tmp_path}/*.csv", "csv")
    assert df.dtypes == [("price", "string"), ("id", "string")]
    assert_rows(df, [("1.50", "007"), (None, None)])


def test_csv_header_supports_quoted_names_and_byte_order_mark(spark, tmp_path):
    (tmp_path / "one.csv").write_bytes(
        '\ufeff"price, net","5"" disk"\r\n1,2\r\n'.encode()
    )
    df = read_files(spark, str(tmp_path), "csv")
    assert df.columns == ["price, net", '5" disk']
    assert_rows(df, [("1", "2")])


def test_csv_with_only_headers_and_blank_lines_is_empty_input(spark, tmp_path):
    (tmp_path / "one.csv").write_bytes(b"a,b\r\n\r\n\r\n\r\n")
    (tmp_path / "two.csv").write_bytes(b"a,b\n")
    with pytest.raises(EmptyInputError):
        read_files(spark, str(tmp_path), "csv")
    (tmp_path / "three.csv").write_bytes(b"a,b\n\n1,2")
    assert_rows(read_files(spark, str(tmp_path), "csv"), [("1", "2")])


def test_csv_with_crlf_preserves_quoted_line_breaks_and_unescaped_quotes(
    spark, tmp_path
):
    (tmp_path / "one.csv").write_bytes(b'a,b\r\n"x\r\ny",5" disk\r\n\r\n1,"z\n"\r\n')
    (tmp_path / "two.csv").write_bytes(b'a,b\n2,"\r"')
    expected = [("x\r\ny", '5" disk'), ("1", "z\n"), ("2", "\r")]
    assert_rows(read_files(spark, str(tmp_path), "csv"), expected)


def test_multiline_csv_is_read_correctly_across_split_boundaries(spark, tmp_path):
    rng = random.Random(5)
    rows = [
        (str(n), "".join(rng.choices('ab,"\n\r', k=1 + n % 30))) for n in range(400)
    ]
    rows[200] = ("long", "several splits\n" * 200)
    with open(tmp_path / "large.csv", "w", newline="") as file:
        csv.writer(file).writerows([("a", "b"), *rows])
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": "700"}):
        df = read_files(spark, str(tmp_path), "csv")
    assert df.rdd.getNumPartitions() > 15
    assert_rows(df, rows)


def test_csv_files_with_mismatched_headers_raise_error(spark, tmp_path):
    (tmp_path / "one.csv").write_text("a,b\n1,2\n")
    (tmp_path / "two.csv").write_text("b,a\n2,1\n")
    with pytest.raises(Exception, match="header does not conform"):
        read_files(spark, str(tmp_path), "csv").collect()


@pytest.mark.parametrize("file_format", FORMATS)
def test_missing_and_empty_inputs_raise_distinct_errors(spark, folder, file_format):
    with pytest.raises(MissingInputError):
        read_files(spark, f"{folder}/nowhere", file_format)
    with pytest.raises(EmptyInputError):
        read_files(spark, folder, file_format)
    write_files(make_df(spark, SCHEMA, []), folder, file_format)
    with pytest.raises(EmptyInputError):
        read_files(spark, folder, file_format)
