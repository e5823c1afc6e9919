"""Tests for column expressions against hand-computed values and Python's standard library parsers."""

import csv
import itertools
from datetime import date

import pytest
from pyspark.sql.functions import array, col, lit

from panelkit.functions import delimited, documents, measures, parsing, periods
from tests.builders import table


def evaluate(spark, function, inputs):
    df = table(spark, "text string", [(text,) for text in inputs])
    return dict(df.select("text", function(col("text"))).collect())


# The malformed inputs are synthetic.
CASES = {
    parsing.to_number: {
        **{
            "1.5": 1.5,
            " -2 ": -2.0,
            "+.5e1": 5.0,
            "7.": 7.0,
            "1e-999": 0.0,
            "1.7e308": 1.7e308,
        },
        **dict.fromkeys(
            [
                "..",
                "",
                "NaN",
                "Infinity",
                "1d",
                "1,5",
                "1e999",
                "1\n",
                "\t1",
                "1e",
                None,
            ]
        ),
    },
    parsing.to_integer: {
        " +2 ": 2,
        "-3": -3,
        **dict.fromkeys(["2.0", "2L", "9" * 20, None]),
    },
    parsing.to_day: {
        " 2020-02-29 ": date(2020, 2, 29),
        **dict.fromkeys(
            [
                "2019-02-29",
                "2019-03",
                "04.03.2019",
                "2019-3-4",
                "2019-03-04 10:00",
                None,
            ]
        ),
    },
    periods.normalize_quarter: {
        "2001K4": "2001Q4",
        "2001K5": None,
        "2001Q1": None,
        None: None,
    },
    periods.period_start: {
        "1992": date(1992, 1, 1),
        "1992K3": date(1992, 7, 1),
        "1992Q5": None,
        "x": None,
    },
    periods.period_kind: {
        **dict.fromkeys(["90", " 091 ", "9" * 30], "annual_assumed_from_code"),
        **dict.fromkeys(["89", "+90", "90.0", "", None], "unknown"),
    },
    delimited.detect_separator: {"a;b": ";", "a,b": ",", "a;b,c": ",", "a": ","},
    delimited.text_lines: {
        "\ufeffa\r\n\r\nb\rc\n \n": ["a", "b\rc", " "],
        "\ufeff": [],
        None: None,
    },
}


@pytest.mark.parametrize("function", CASES, ids=lambda function: function.__name__)
def test_string_parsing(spark, function):
    assert evaluate(spark, function, CASES[function]) == CASES[function]


def test_composite_key_is_null_if_any_part_is_null(spark):
    keys = evaluate(
        spark,
        lambda text: parsing.composite_key([lit("a"), text, lit("b")]),
        ["", None],
    )
    assert keys == {"": "a..b", None: None}


def test_contains_any_matches_literals_case_insensitively(spark):
    expected = {
        "SMALL houses": True,
        "KVELSØ": True,
        "a.b": True,
        "axb": False,
        None: None,
    }
    keywords = ["all", "kvelsø", "A.b"]
    assert (
        evaluate(spark, lambda text: parsing.contains_any(text, keywords), expected)
        == expected
    )


def test_split_header_allows_separator_in_series_name(spark):
    parts = evaluate(
        spark,
        lambda text: array(*periods.split_header(text, " ")),
        ["Base 2012 2019K4"],
    )
    assert parts == {"Base 2012 2019K4": ["Base 2012", "2019K4"]}


def test_calendar_arithmetic(spark):
    day = lit(date(1999, 12, 31))
    next_quarter = periods.quarter_number_label(periods.quarter_number(day) + 1)
    row = (
        spark.range(1)
        .select(periods.quarter_label(day), periods.decade(day), next_quarter)
        .first()
    )
    assert tuple(row) == ("1999Q4", 1990, "2000Q1")


@pytest.mark.parametrize("separator", [";", ","])
def test_split_fields_matches_csv_module_for_all_short_lines(spark, separator):
    def reference_split(line):
        records = list(csv.reader([line + "\n", "end\n"], delimiter=separator))
        return records[0] if len(records) == 2 else None

    lines = [
        "".join(chars)
        for length in range(1, 8)
        for chars in itertools.product('a";,', repeat=length)
    ]
    actual = evaluate(
        spark, lambda line: delimited.split_fields(line, lit(separator)), lines
    )
    assert actual == {line: reference_split(line) for line in lines}


def test_split_fields_handles_very_long_lines(spark):
    fields = ['say "hi"; ' * 20_000, *map(str, range(20_000))]
    line = ";".join('"' + field.replace('"', '""') + '"' for field in fields)
    assert evaluate(
        spark, lambda text: delimited.split_fields(text, lit(";")), [line]
    ) == {line: fields}


def test_integer_at_accepts_only_integers_in_valid_json_objects(spark):
    expected = {
        ' {"n": 7} ': 7,
        **dict.fromkeys(
            [
                '{"n": "7"}',
                '{"n": 7.5}',
                '{"n": 7',
                '{"n": 7} x',
                '{"n": 7}]',
                "[7]",
                None,
            ]
        ),
    }

    def extract_integer(text):
        return documents.integer_at(documents.parse_json_object(text), "$.n")

    assert evaluate(spark, extract_integer, expected) == expected


def test_json_parser_keeps_last_duplicate_key_and_rejects_spoofed_sentinel(spark):
    # The malformed documents are synthetic.
    malformed = [
        '{"n": 7},"end of document"] junk',
        '{"n": 7}, 8',
        '{"n": 1, "n": 7} x',
        "{'n': 1, 'n': 7}",
    ]
    expected = {
        '{"note": "a", "note": "b", "n": 7}': 7,
        '{"n": 1, "deep": [{"a": null, "a": "\\u00e5<"}], "n": 9007199254740993}': 9007199254740993,
        **dict.fromkeys(
            [*malformed, '{"n": 1, n: 7}', '{"n": NaN, "n": 7}', '{"n": 7, "n": 7.5}']
        ),
    }

    def extract_integer(text):
        return documents.integer_at(documents.parse_json_object(text), "$.n")

    assert evaluate(spark, extract_integer, expected) == expected


def test_correlation_and_linear_fit_are_null_when_undefined(spark):
    groups = {
        "line": [(1.0, 5.0), (2.0, 3.0), (3.0, 1.0), (9.0, None)],
        "flat x": [(0.1, float(y)) for y in range(30)] + [(5.0, None)],
        "flat y": [(float(x), 0.1) for x in range(30)],
        "single": [(1.0, 1.0)],
    }
    df = table(
        spark,
        "name string, x double, y double",
        [(n, *p) for n in groups for p in groups[n]],
    )
    aggregates = measures.correlation("x", "y"), *measures.linear_fit("x", "y")
    fits_df = df.repartition(7).groupBy("name").agg(*aggregates)
    assert {name: tuple(stats) for name, *stats in fits_df.collect()} == {
        "line": pytest.approx((-1.0, -2.0, 7.0)),
        "flat x": (None, None, None),
        "flat y": pytest.approx((None, 0.0, 0.1)),
        "single": (None, None, None),
    }


def test_period_start_parses_years_without_cast_errors(spark, monkeypatch):
    codes_df = spark.sql("VALUES ('1992'), ('1992K3'), ('1993Q4') AS codes(code)")
    monkeypatch.setattr(type(codes_df.code), "try_cast", type(codes_df.code).cast)
    start_dates = codes_df.select(periods.period_start("code").cast("string")).collect()
    assert [start for (start,) in start_dates] == [
        "1992-01-01",
        "1992-07-01",
        "1993-10-01",
    ]
