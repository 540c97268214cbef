"""Tests for column expressions on edge cases and against plain Python on generated strings."""

import csv
import math
import random
import re
from datetime import date
from itertools import product

import pytest
from pyspark.sql import functions as F

from aeromargin.functions import classes, codes, csv_text, geo, numbers, periods
from aeromargin.schemas import DOUBLE, STRING, TIMESTAMP, build_schema
from tests.awkward_rows import INVALID_NUMBERS, EDGE_CASE_NUMBERS
from tests.builders import utc_timestamp, frame


def evaluate(spark, expression, inputs, data_type=STRING) -> list:
    df = frame(spark, build_schema(x=data_type), [{"x": value} for value in inputs])
    return [row[0] for row in df.select(expression).collect()]


def all_texts(alphabet: str, max_length: int) -> list[str]:
    return [
        "".join(chars)
        for length in range(max_length + 1)
        for chars in product(alphabet, repeat=length)
    ]


def test_parse_number_accepts_only_finite_decimals(spark):
    def reference_parse(text):
        match = re.fullmatch(
            r" *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *", text or ""
        )
        return float(text) if match and math.isfinite(float(text)) else None

    extra_cases = [
        "0X1P3",
        "0x.8p1",
        "-inf",
        "+NaN",
        "1_0",
        "1/",
        "7\n",
        "\x007",
        "7\u00a0",
        "1e-400",
    ]
    inputs = (
        INVALID_NUMBERS + EDGE_CASE_NUMBERS + extra_cases + all_texts("1.e-+ \tf", 4)
    )
    assert evaluate(spark, numbers.parse_number("x"), inputs) == [
        reference_parse(text) for text in inputs
    ]


def test_invalid_amounts_default_to_zero(spark):
    inputs = ["bad", "", "NaN", None, "12.00"]
    assert evaluate(spark, numbers.amount("x"), inputs) == [0, 0, 0, 0, 12]


def test_finite_or_null_keeps_only_finite_values(spark):
    finite_values = [0.0, -1.5, 1.7e308, 5e-324]
    inputs = [*finite_values, math.nan, math.inf, -math.inf, None]
    assert evaluate(spark, numbers.finite_or_null("x"), inputs, DOUBLE) == [
        *finite_values,
        *[None] * 4,
    ]


def test_safe_divide_requires_positive_divisor(spark):
    divisors = [2.0, 0.0, -2.0, None]
    assert evaluate(spark, numbers.safe_divide("1", "x"), divisors, DOUBLE) == [
        0.5,
        None,
        None,
        None,
    ]
    assert evaluate(spark, numbers.safe_divide("1", "x", 9.0), divisors, DOUBLE) == [
        0.5,
        9,
        9,
        9,
    ]


def test_weighted_mean_skips_invalid_values_and_weights(spark):
    pairs = [(1, 1), (3, 3), (None, 5), (9, 0), (math.inf, 2), (7, -1), (7, None)]
    df = frame(
        spark, build_schema(v=DOUBLE, w=DOUBLE), [{"v": v, "w": w} for v, w in pairs]
    )
    mean = numbers.weighted_mean("v", "w")
    assert df.agg(mean).first()[0] == 2.5
    assert df.filter("w = 0").agg(mean).first()[0] is None


def test_carrier_codes_are_trimmed_and_uppercased(spark):
    inputs = all_texts("w é\t\u00a0\u3000\n", 4)
    assert evaluate(spark, codes.clean_carrier("x"), inputs) == [
        t.strip().upper() for t in inputs
    ]


def test_stage_bins_include_upper_bound(spark):
    miles = [-1.0, 0.0, 250.0, 250.1, 5000.0, 5000.1, None]
    df = frame(spark, build_schema(x=DOUBLE), [{"x": x} for x in miles]).repartition(1)
    df = df.withColumn("bin_no", classes.stage_bin_no("x"))
    labels = dict(df.select("x", classes.stage_bin_label("bin_no")).collect())
    assert [labels[x] for x in miles] == [
        None,
        "<250",
        "<250",
        "250-500",
        "3000-5000",
        None,
        None,
    ]


def test_confidence_classes_include_upper_bound(spark):
    coverage = [-1.0, 0.25, 0.25 + 1e-12, 0.26, 0.6, 0.61, 5.0]
    actual = evaluate(spark, classes.fare_confidence(F.col("x")), coverage, DOUBLE)
    assert actual == ["low", "low", "low", "medium", "medium", "high", "high"]


def test_month_index_is_continuous_across_years(spark):
    months_df = frame(
        spark, build_schema(month=STRING), [{"month": "2022-12"}, {"month": "2023-03"}]
    )
    result_df = months_df.withColumn("next", periods.month_index() + 1).select(
        periods.month_from_index("next"), periods.quarter_of(), periods.year_of()
    )
    assert result_df.collect() == [("2023-01", 4, 2022), ("2023-04", 1, 2023)]


@pytest.mark.parametrize("month", ["2023-13", "2023-7", "202307", "../2023-07"])
def test_split_month_rejects_malformed_month(month):
    with pytest.raises(ValueError, match="YYYY-MM"):
        periods.split_month(month)


def test_utc_date_ignores_session_time_zone(spark):
    timestamps = [
        utc_timestamp("2023-07-01T23:59:59"),
        utc_timestamp("1969-12-31T23:59:59.5"),
    ]
    actual = evaluate(spark, periods.utc_date("x"), timestamps, TIMESTAMP)
    assert actual == [date(2023, 7, 1), date(1969, 12, 31)]


def test_great_circle_distances(spark):
    def compute_miles(*coordinates):
        return (
            spark.range(1)
            .select(geo.great_circle_miles(*map(str, coordinates)))
            .first()[0]
        )

    assert compute_miles(12.5, 7, 12.5, 7) == 0
    assert compute_miles(0, 0, 0, 180) == pytest.approx(
        math.pi * geo.EARTH_RADIUS_MILES
    )
    assert compute_miles(0, 179, 0, 181) == pytest.approx(compute_miles(1, 30, 3, 30))


def test_csv_writer_output_round_trips(spark, tmp_path):
    rng = random.Random(1)
    cell_values = all_texts('a," é\\', 3)
    rows = [rng.choices(cell_values, k=rng.randint(2, 5)) for _ in range(300)]
    with open(tmp_path / "cells.csv", "w", newline="", encoding="utf-8") as file:
        csv.writer(file).writerows(rows)
    lines = (tmp_path / "cells.csv").read_text(encoding="utf-8").splitlines()
    cells = F.transform(csv_text.split_cells(F.col("x")), csv_text.unquote)
    assert evaluate(spark, cells, lines) == rows


def test_split_cells_returns_null_for_malformed_quoting(spark):
    lines = ['a"b', '"a', '"a"b', ' "a"', '"a" ,b', '"""']
    assert evaluate(spark, csv_text.split_cells(F.col("x")), lines) == [None] * len(
        lines
    )


def test_very_long_lines_do_not_overflow_the_stack(spark):
    lines = ['"' + 'x""' * 200_000 + '",y', '"q",' * 200_000]
    assert evaluate(spark, F.size(csv_text.split_cells(F.col("x"))), lines) == [
        2,
        200_001,
    ]


def test_column_names_are_normalized_to_upper_snake_case(spark):
    names = [" Sdomt Cost ($) ", "Société", "__", ""]
    actual = evaluate(spark, csv_text.normalize_column_name(F.col("x")), names)
    assert actual == ["SDOMT_COST", "SOCI_T", "", ""]
