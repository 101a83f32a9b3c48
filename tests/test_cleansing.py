"""Edge case tests for the cleansing rules. All malformed values are synthetic."""

from calendar import monthrange
from datetime import date, datetime
from decimal import Decimal

import pytest
from pyspark.sql.functions import col
from pyspark.sql.types import IntegerType

from starsmelt import schemas
from starsmelt.functions.dates import age_in_years, date_from_text
from starsmelt.operators import cleansing, rows
from starsmelt.plans import silver
from tests.helpers import as_multiset, get_query_plan, settings, make_source_df, table

AS_OF = date(2025, 1, 1)

RULE_CASES = {
    "trim": (
        lambda df: cleansing.trim_columns(df, ["v"]),
        "string",
        {" a b ": "a b", "a \r": "a \r", "\ta": "\ta"},
    ),
    "scrub": (
        lambda df: cleansing.scrub_text(df, ["v"]),
        "string",
        {
            " Ann \r": "Ann",
            "a\nb": "ab",
            "\ta\xa0": "\ta\xa0",
            " \r\n ": "",
            None: None,
        },
    ),
    "codes": (
        lambda df: cleansing.decode_codes(df, "v", silver.MARITAL_STATUSES),
        "string",
        {
            " m ": "Married",
            "S": "Single",
            "X": "n/a",
            "": "n/a",
            "M\r": "n/a",
            "ſ": "n/a",
            None: "n/a",
        },
    ),
    "synonyms": (
        lambda df: cleansing.decode_synonyms(df, "v", silver.GENDER_ALIASES, "N/A"),
        "string",
        {" female": "Female", "m": "Male", "fem": "N/A", "Male\r": "N/A", None: "N/A"},
    ),
    "prefixes": (
        lambda df: cleansing.decode_prefixes(df, "v", silver.GENDERS),
        "string",
        {"fem": "Female", "\r Male": "Male", "missing": "Male", "": "n/a", None: "n/a"},
    ),
    "aliases": (
        lambda df: cleansing.standardize_values(df, "v", silver.COUNTRIES),
        "string",
        {
            "de": "Germany",
            " USA": "United States",
            " ": "n/a",
            None: "n/a",
            " France ": "France",
            "U.S.": "U.S.",
        },
    ),
    "prefix": (
        lambda df: cleansing.strip_prefix(df, "v", "NAS"),
        "string",
        {"NASCU01": "CU01", "nasNAS1": "NAS1", "XNAS1": "XNAS1", "NAS": "", None: None},
    ),
    "separators": (
        lambda df: cleansing.remove_separators(df, "v"),
        "string",
        {"CU-0-1": "CU01", "CU–1": "CU–1"},
    ),
    "defaults": (
        lambda df: cleansing.fill_defaults(df, {"v": 0}),
        "int",
        {None: 0, -1: -1},
    ),
    "integer dates": (
        lambda df: cleansing.parse_int_dates(df, ["v"]),
        "int",
        {
            20240229: date(2024, 2, 29),
            10000101: date(1000, 1, 1),
            99991231: date(9999, 12, 31),
        }
        | dict.fromkeys(
            [
                0,
                5489,
                9990101,
                202301011,
                -2023011,
                20230229,
                20231301,
                20230100,
                -(2**31),
                None,
            ]
        ),
    ),
    "text dates": (
        lambda df: cleansing.null_zero_dates(df, ["v"]),
        "string",
        {"2024-02-29": date(2024, 2, 29), "0001-01-01": date(1, 1, 1)}
        | dict.fromkeys(
            [
                "0000-00-00",
                "0000-01-01",
                "2025-02-29",
                "2025-1-1",
                "2025-01-01\n",
                "",
                None,
            ]
        ),
    ),
    "future dates": (
        lambda df: cleansing.null_future_dates(df, "v", AS_OF),
        "date",
        {AS_OF: AS_OF, date(2025, 1, 2): None, date(1910, 1, 1): date(1910, 1, 1)},
    ),
    "time of day": (
        lambda df: cleansing.truncate_to_date(df, ["v"]),
        "timestamp_ntz",
        {datetime(2024, 5, 1, 23, 59): date(2024, 5, 1), None: None},
    ),
    "retyping": (
        lambda df: rows.cast_columns(df, {"v": IntegerType()}),
        "decimal(10,2)",
        {Decimal("2.50"): 3, Decimal("-2.50"): -3, Decimal("2.49"): 2, None: None},
    ),
}


@pytest.mark.parametrize("ansi", ["true", "false"])
@pytest.mark.parametrize("rule", RULE_CASES)
def test_cleansing_rule(rule, ansi, spark):
    transform, data_type, expected = RULE_CASES[rule]
    with settings(
        spark,
        {
            "spark.sql.ansi.enabled": ansi,
            "spark.sql.session.timeZone": "Pacific/Auckland",
        },
    ):
        df = table(
            f"raw {data_type}, v {data_type}", [(value, value) for value in expected]
        )
        assert dict(transform(df).collect()) == expected


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_parse_int_dates_matches_calendar_for_every_month_and_day(spark, ansi):
    years = [1000, 1582, 1900, 2000, 2023, 2024, 2100, 9999]
    expected = {
        year * 10000 + month * 100 + day: date(year, month, day)
        for year in years
        for month in range(1, 13)
        for day in range(1, monthrange(year, month)[1] + 1)
    }
    df = table("year int", [(year,) for year in years])
    df = df.selectExpr("explode(sequence(year * 10000, year * 10000 + 9999)) AS raw")
    with settings(spark, {"spark.sql.ansi.enabled": ansi}):
        parsed = cleansing.parse_int_dates(df.withColumn("v", col("raw")), ["v"])
        assert dict(parsed.dropna().collect()) == expected


# Maps source (amount, quantity, price) to the expected repaired (amount, price).
REPAIR_CASES = {
    (50, 2, 25): (50, 25),
    (None, 2, 25): (50, 25),
    (-50, 2, 25): (50, 25),
    (70, 2, 25): (50, 25),
    (50, 2, None): (50, 25),
    (50, 2, -25): (50, 25),
    (70, 2, -25): (50, 35),
    (50, 2, 0): (0, 25),
    (None, 2, -25): (50, None),
    (None, 2, None): (None, None),
    (-5, 2, None): (None, -3),
    (50, 0, None): (50, None),
    (50, None, 25): (50, 25),
    (5, 2, None): (5, 3),
    (1, 2**31 - 1, 99_999_999): ((2**31 - 1) * 99_999_999, 99_999_999),
}


@pytest.mark.parametrize("money", ["int", "decimal(10,2)"])
def test_amount_and_price_repairs_use_original_values(money):
    lines = table(f"a {money}, q int, p {money}", REPAIR_CASES).selectExpr(
        "*", "a AS amount", "p AS price"
    )
    repaired = cleansing.repair_amount_and_price(lines, "amount", "q", "price")
    assert {row[:3]: row[3:] for row in repaired.collect()} == REPAIR_CASES


def test_split_key_derives_each_part_from_original_key():
    keys = table("prd_key string", [("AB-CD-X-1",), ("AB",), (None,)])
    parts = cleansing.split_key(keys, "prd_key", silver.PRODUCT_KEY_PARTS)
    assert as_multiset(parts.select("cat_id", "prd_key")) == as_multiset(
        [("AB_CD", "X-1"), ("AB", ""), (None, None)]
    )


def test_coalesce_sources_prefers_master_unless_unknown():
    cases = [
        ("Male", "Female", "Male"),
        ("n/a", "Female", "Female"),
        (None, "Female", "Female"),
        ("n/a", None, "n/a"),
    ]
    assert as_multiset(
        cleansing.coalesce_sources(
            table("crm string, erp string", cases), "out", "crm", "erp"
        )
    ) == as_multiset(cases)


def test_load_time_ignores_the_session_time_zone(spark):
    with settings(spark, {"spark.sql.session.timeZone": "America/Sao_Paulo"}):
        stamped = cleansing.stamp_load_time(spark.range(1), datetime(2025, 1, 1))
        assert stamped.first()[schemas.LOAD_TIME] == datetime(2025, 1, 1)


def test_age_counts_completed_years():
    ages = {
        date(2000, 2, 28): 25,
        date(2000, 2, 29): 24,
        date(2025, 2, 28): 0,
        None: None,
    }
    birth_dates = table("born date", [(birth_date,) for birth_date in ages])
    assert (
        dict(
            birth_dates.withColumn(
                "age", age_in_years(col("born"), date(2025, 2, 28))
            ).collect()
        )
        == ages
    )


def test_unsupported_date_format_raises():
    with pytest.raises(ValueError, match="MMM"):
        date_from_text(col("v"), "d MMM yyyy")


def test_null_predicate_neither_deletes_nor_updates():
    df = table("n int, label string", [(1, "a"), (2, "b"), (None, "c")])
    is_one = col("n") == 1
    assert as_multiset(rows.delete_where(df, is_one)) == as_multiset(
        [(2, "b"), (None, "c")]
    )
    assert as_multiset(
        rows.update_where(df, is_one, {"n": 9, "label": "z"})
    ) == as_multiset([(9, "z"), (2, "b"), (None, "c")])


def test_keep_valid_dates_drops_zero_and_null_dates():
    df = table("day string", [("2024-01-31",), ("0000-00-00",), (None,)])
    assert as_multiset(rows.keep_valid_dates(df, "day")) == as_multiset(
        [(date(2024, 1, 31),)]
    )


def test_sorting_by_position_puts_nulls_first():
    pairs = table("a int, b int", [(1, 2), (2, None), (3, 1)])
    assert [row.a for row in rows.sort_rows(pairs, [2]).collect()] == [2, 3, 1]
    assert [row.a for row in rows.preview(pairs, 2, order_by=["b"]).collect()] == [2, 3]


def test_silver_sales_does_not_shuffle(spark, odd_folder):
    assert "Exchange" not in get_query_plan(
        silver.silver_sales(spark.read.parquet(f"{odd_folder}/{schemas.SALES}.parquet"))
    )


def test_silver_sales_accepts_already_parsed_dates():
    cleansed = silver.silver_sales(
        make_source_df(schemas.SALES, (" SO1\r", "P", 1, 20240101, 0, None, 50, 2, 25))
    )
    assert as_multiset(silver.silver_sales(cleansed)) == as_multiset(
        [("SO1", "P", 1, date(2024, 1, 1), None, None, 50, 2, 25)]
    )
