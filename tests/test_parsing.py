"""Tests for field splitting, type parsing and the date function against plain Python references."""

import re
from datetime import datetime
from decimal import Decimal
from itertools import product

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import col

from tests.support import to_tuples, get_physical_plan
from tillworks.functions.dates import to_year_month, register_date_function
from tillworks.functions.fields import field_count, has_fields, parse_as
from tillworks.functions.money import round_to_tenths
from tillworks.operators.parsing import split_lines_lenient, parse_lines, validate_lines
from tillworks.schemas import (
    AMOUNT,
    DATETIME,
    EXPORT_SCHEMAS,
    INTEGER,
    ORDER_RECORD_SCHEMA,
)
from tillworks.session import settings
from tillworks.sources.memory import table_from_list

# Synthetic number and timestamp strings, mostly malformed.
NUMBER_STRINGS = [
    "".join(parts)
    for parts in product(
        ["", "-", "+", " ", "--"],
        ["", "0", "007", "９", "9" * 16, "9" * 17, "9" * 18, "9" * 19, "1e2", "1,5"],
        ["", ".", ".5", ".50", ".505"],
        ["", " ", "\x85", " ", "L"],
    )
]
DATETIME_STRINGS = [
    "".join(parts)
    for parts in product(
        ["0999", "1000", "1900", "2000", "2023", "2024", "9999", " 2024", "２024"],
        [
            "-00-01",
            "-02-29",
            "-02-30",
            "-04-31",
            "-09-08",
            "-12-31",
            "-13-01",
            "-1-01",
            "-01-00",
        ],
        [
            " 00:30:00",
            " 23:59:59",
            " 24:00:00",
            " 00:60:00",
            " 23:59:60",
            "T00:00:00",
            " 0:00",
            "",
        ],
        ["", ".0", "+09:00"],
    )
]


def expected_datetime(text):
    if not re.match(r"[1-9]\d{3}-\d\d-\d\d \d\d:\d\d:\d\d", text, re.ASCII):
        return None
    try:
        return datetime(*map(int, re.split("[- :]", text[:19])))
    except ValueError:
        return None


def parse_values(spark, raw_values, data_type):
    parsed_df = table_from_list(spark, raw_values).select(
        "value", parse_as(col("value"), data_type)
    )
    return dict(parsed_df.collect())


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_parses_only_well_formed_values(spark, ansi):
    integer_pattern = re.compile("-?[0-9]{1,18}")
    amount_pattern = re.compile(r"-?[0-9]{1,16}(\.[0-9]{1,2})?")
    with settings(spark, {"spark.sql.ansi.enabled": ansi}):
        assert parse_values(spark, NUMBER_STRINGS, INTEGER) == {
            text: int(text) if integer_pattern.fullmatch(text) else None
            for text in NUMBER_STRINGS
        }
        assert parse_values(spark, NUMBER_STRINGS, AMOUNT) == {
            text: Decimal(text) if amount_pattern.fullmatch(text) else None
            for text in NUMBER_STRINGS
        }
        assert parse_values(spark, DATETIME_STRINGS, DATETIME) == {
            text: expected_datetime(text) for text in DATETIME_STRINGS
        }


def test_date_function_is_callable_from_sql_with_custom_name(spark):
    register_date_function(spark, "just_the_day")
    dates_df = table_from_list(spark, [*DATETIME_STRINGS, None]).selectExpr(
        "value", "just_the_day(value)"
    )
    expected = {
        text: text[:10] if expected_datetime(text) else None
        for text in DATETIME_STRINGS
    }
    assert dict(dates_df.collect()) == {**expected, None: None}
    with pytest.raises(ValueError):
        register_date_function(spark, "x(); --")


def test_year_month_ignores_time_zone(spark):
    raw_df = table_from_list(
        spark, ["2024-09-01 00:00:00", "2024-08-31 23:59:59", "never"]
    )
    parsed_df = raw_df.select(parse_as(col("value"), DATETIME).alias("moment"))
    assert to_tuples(parsed_df.select(to_year_month("moment"))) == [
        ("2024-09",),
        ("2024-08",),
        (None,),
    ]


def test_rounds_half_away_from_zero(spark):
    amounts_df = table_from_list(spark, map(Decimal, ["0.25", "-0.25", "0.24", "0.35"]))
    assert [
        str(row[0]) for row in amounts_df.select(round_to_tenths("value")).collect()
    ] == [
        "0.3",
        "-0.3",
        "0.2",
        "0.4",
    ]


def test_field_count_includes_empty_fields(spark):
    lines = [
        "".join(parts) for size in range(6) for parts in product("|é", repeat=size)
    ]
    counts_df = table_from_list(spark, lines).select(
        field_count("value"), has_fields("value", 4)
    )
    assert to_tuples(counts_df) == [
        (line.count("|") + 1, line.count("|") >= 3) for line in lines
    ]


def test_missing_fields_are_null_and_empty_strings_are_preserved(spark):
    parsed_df = parse_lines(
        table_from_list(spark, ["", "1|d", "1|d|7|", "1|d|7|s|x"]), ORDER_RECORD_SCHEMA
    )
    assert to_tuples(parsed_df) == [
        ("", None, None, None),
        ("1", "d", None, None),
        ("1", "d", "7", ""),
        ("1", "d", "7", "s"),
    ]


@pytest.mark.parametrize(
    "layout, good, bad, column",
    [
        (ORDER_RECORD_SCHEMA, "|||", "1|d|7", "status"),
        (
            EXPORT_SCHEMAS["order_items"],
            "1|2|3|4|5|6|x",
            "1|2|3|4|5,0|6",
            "order_item_subtotal",
        ),
    ],
)
def test_strict_mode_raises_even_if_invalid_field_is_unused(
    spark, layout, good, bad, column
):
    assert parse_lines(table_from_list(spark, [good]), layout, strict=True).count() == 1
    with pytest.raises(PySparkException, match=re.escape(f"{column} in line: {bad}")):
        parse_lines(table_from_list(spark, [good, bad]), layout, strict=True).count()


def test_validation_reports_first_failure_reason(spark):
    expected_reasons = {
        "": "empty_line",
        "x": "field_count",
        "1|2024-01-01 00:00:00|7|s|": "field_count",
        "x|y|z|": "order_id",
        "1|2024-02-30 00:00:00|z|": "order_date",
        "1|2024-01-01 00:00:00|7|": None,
    }
    validated_df = validate_lines(
        table_from_list(spark, expected_reasons), EXPORT_SCHEMAS["orders"]
    )
    assert dict(validated_df.select("value", "reason").collect()) == expected_reasons


def test_filter_does_not_duplicate_parsing_expressions(spark):
    lines_df = spark.range(1).selectExpr("string(id) AS value")
    plan = get_physical_plan(
        validate_lines(lines_df, EXPORT_SCHEMAS["order_items"]).filter("reason IS NULL")
    )
    assert (plan.count("split("), plan.count("RLIKE")) == (1, 6)


def test_lenient_split_repeats_or_skips_to_last_field(spark):
    lines_df = table_from_list(spark, ["", "1|2", "1|2|3|4|5"])
    assert to_tuples(split_lines_lenient(lines_df, "abcd")) == [
        ("",) * 4,
        tuple("1222"),
        tuple("1235"),
    ]
