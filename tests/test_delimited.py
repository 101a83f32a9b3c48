"""Tests for reading delimited extract files from disk. Names and malformed lines are synthetic."""

import csv
import io
import random
from datetime import date, datetime
from decimal import Decimal

import pytest
from pyspark.sql.types import StructType

from starsmelt.sources.archive import (
    archive_files,
    find_malformed_lines,
    restore_extracts,
)
from starsmelt.sources.delimited import Dialect, ingest_csv, ingest_tsv, read_extract
from tests.helpers import as_multiset, settings


@pytest.fixture
def layout():
    return StructType.fromDDL("id int, name string, day date, price decimal(10,2)")


def write(folder, text, name="extract.csv"):
    (folder / name).write_bytes(text.encode())
    return str(folder / name)


def test_malformed_lines_are_loaded_and_flagged(spark, tmp_path, layout):
    day = date(2024, 2, 29)
    expected_by_line = {
        "1, Ann ,2024-02-29,2.5": (1, " Ann ", day, Decimal("2.50"), False),
        '"2","Lee, ""Jo""",0000-00-00,"-3"\r': (
            2,
            'Lee, "Jo"',
            None,
            Decimal(-3),
            False,
        ),
        "3,in\rner,,": (3, "in\rner", None, None, False),
        ',"",,': (None, None, None, None, False),
        "4,short": (4, "short", None, None, True),
        "5,long,2024-02-29,1,extra": (5, "long", day, Decimal(1), True),
        " 6,padded,2024-02-29,1": (None, "padded", day, Decimal(1), True),
        "2147483648,large,2023-02-29,1.005": (None, "large", None, None, True),
        '7,"unclosed,,': (7, '"unclosed', None, None, False),
        "id,name,day,price": (None, "name", None, None, True),
    }
    path = write(tmp_path, "id,name,day,price\n\r\n" + "\n\n".join(expected_by_line))
    assert as_multiset(read_extract(spark, path, layout)) == as_multiset(
        list(expected_by_line.values())
    )


def test_tsv_dates_are_parsed_month_first(spark, tmp_path):
    path = write(tmp_path, 'name\tstart\n"a\tb"\t7/1/2021\nc, d\t2021-07-01\n')
    df = ingest_tsv(spark, path, StructType.fromDDL("name string, start timestamp_ntz"))
    assert as_multiset(df) == as_multiset(
        [("a\tb", datetime(2021, 7, 1)), ("c, d", None)]
    )


@pytest.mark.parametrize("separator", [",", "\t", "|"])
def test_csv_writer_output_round_trips(spark, tmp_path, separator):
    rng = random.Random(6)
    values = [
        "".join(rng.choices('a é𝒜,\t|"\r\\$#', k=rng.randrange(5))) for _ in range(900)
    ]
    records = [("k", *values[start : start + 3]) for start in range(0, 900, 3)] + [
        ("k", '"' * 5000, ",x" * 5000, "")
    ]
    buffer = io.StringIO()
    csv.writer(buffer, delimiter=separator).writerows([("k", "a", "b", "c"), *records])
    schema = StructType.fromDDL("k string, a string, b string, c string")
    df = read_extract(
        spark, write(tmp_path, buffer.getvalue()), schema, Dialect(separator)
    )
    assert as_multiset(df) == as_multiset(
        [(*(field or None for field in record), False) for record in records]
    )


def test_split_files_skip_only_the_header_and_preserve_line_numbers(
    spark, tmp_path, layout
):
    lines = [
        "id,name,day,price",
        *(
            f"{'oops' if line_no == 777 else line_no},name,,"
            for line_no in range(2, 1001)
        ),
    ]
    for name in ("a.csv", "b.csv"):
        write(tmp_path, "\n".join(lines), name)
    pattern = f"{tmp_path}/*.csv"
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "2000"}):
        loaded = as_multiset(ingest_csv(spark, pattern, layout))
        archive = archive_files(spark, {"people": pattern})
    assert loaded.total() == 2 * 999
    assert as_multiset(archive.select("line_no", "line_text")) == as_multiset(
        list(enumerate(lines, start=1)) * 2
    )
    malformed = find_malformed_lines(archive, {"people": layout}).select(
        "line_no", "reason", "column_name"
    )
    assert as_multiset(malformed) == {(777, "bad_value", "id"): 2}

    folders = restore_extracts(
        archive, ["people", "absent"], str(tmp_path / "restored"), part_lines=300
    )
    restored = ingest_csv(spark, folders["people"], layout)
    assert as_multiset(restored) == loaded and len(restored.inputFiles()) == 2 * 4
    assert ingest_csv(spark, folders["absent"], layout).isEmpty()


def test_skips_only_first_line_of_each_file_in_a_single_partition(spark, tmp_path):
    file_contents = [
        "a\tb\n  \n\t\nx\ty\na\tb\n",
        "\nfirst\trow\n",
        "only a header",
        "",
    ]
    for index, text in enumerate(file_contents):
        write(tmp_path, text, f"{index}.tsv")
    schema = StructType.fromDDL("a string, b string")
    expected = [("  ", None), (None, None), ("x", "y"), ("a", "b")]
    with settings(
        spark,
        {
            "spark.sql.files.openCostInBytes": "0",
            "spark.sql.files.minPartitionNum": "1",
        },
    ):
        df = ingest_tsv(spark, str(tmp_path), schema)
        assert df.rdd.getNumPartitions() == 1
        assert as_multiset(df) == as_multiset([*expected, ("first", "row")])
    assert ingest_tsv(spark, str(tmp_path), schema, header=False).count() == 7
