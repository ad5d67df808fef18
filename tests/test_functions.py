"""Tests for column expressions against hand-computed values and exact Python arithmetic."""

import csv
import io
import random
from decimal import ROUND_HALF_UP, Decimal

import pytest
from hypothesis import given
from hypothesis import settings as hypothesis_settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from marketlake.functions import csv_text, geo, numbers, object_keys, text, times
from marketlake.session import settings
from marketlake.sources.summaries import create_summary_df
from tests.builders import collect_rows, utc

EXPECTED_TIMESTAMPS = {
    "2020": utc(2020, 1, 1),
    "2020-02": utc(2020, 2, 1),
    "2020-02-29": utc(2020, 2, 29),
    "2020-02-03 04:05:06": utc(2020, 2, 3, 4, 5, 6),
    "2020-02-03T04:05:06": utc(2020, 2, 3, 4, 5, 6),
    " 2020-02-03 04:05:06.25 ": utc(2020, 2, 3, 4, 5, 6, 250_000),
    "2020-02-03         ": utc(2020, 2, 3),
    "2020-02-03T04:05:06.000000-03:00": utc(2020, 2, 3, 7, 5, 6),
    # DST transitions in São Paulo: the first local time is nonexistent, the second ambiguous.
    "2017-10-15 00:30:00": utc(2017, 10, 15, 0, 30),
    "2018-02-17 23:30:00": utc(2018, 2, 17, 23, 30),
}
UNPARSABLE_TIMESTAMPS = [
    None,
    "",
    " ",
    "now",
    "12:30:00",
    "03/02/2020",
    "2019-02-29",
    "0000-00-00 00:00:00",
]


def evaluate(spark, expression, schema, rows):
    return [
        value
        for (value,) in collect_rows(
            create_summary_df(spark, rows, schema).select(expression)
        )
    ]


def apply(spark, expression, data_type, values):
    """Evaluate `expression` over a single column `x` containing `values`."""
    return evaluate(spark, expression, f"x {data_type}", [(value,) for value in values])


@pytest.fixture(params=["UTC", "America/Sao_Paulo", "Asia/Kathmandu"])
def any_time_zone(spark, request):
    with settings(spark, {"spark.sql.session.timeZone": request.param}):
        yield


@pytest.mark.usefixtures("any_time_zone")
class TestTimes:
    def test_iso_strings_default_to_utc(self, spark):
        assert apply(
            spark, times.parse_time("x"), "STRING", EXPECTED_TIMESTAMPS
        ) == list(EXPECTED_TIMESTAMPS.values())

    def test_unparsable_strings_return_null(self, spark):
        assert set(
            apply(spark, times.parse_time("x"), "STRING", UNPARSABLE_TIMESTAMPS)
        ) == {None}

    def test_strict_parsing_requires_exact_format(self, spark):
        inputs = [
            "2020-02-03 04:05:06.5",
            "2020-02-03T04:05:06",
            "2020-02-03 04:05:06\n",
            "2020",
        ]
        parsed = apply(spark, times.parse_strict_time("x"), "STRING", inputs)
        assert parsed == [utc(2020, 2, 3, 4, 5, 6, 500_000), None, None, None]

    def test_formats_timestamp_labels(self, spark):
        labels = F.array(
            times.year_month("x"),
            times.month_label(times.month_number("x") - 1),
            times.minute_label("x"),
            times.iso_label("x"),
        )
        assert apply(spark, labels, "TIMESTAMP", [utc(2018, 1, 1, 0, 6, 7), None]) == [
            ["2018-01", "2017-12", "2018-01-01 00:06 UTC", "2018-01-01T00:06:07Z"],
            [None] * 4,
        ]

    def test_calendar_days_and_elapsed_days_differ(self, spark):
        cases = {
            (utc(2018, 1, 1, 23), utc(2018, 1, 2, 1)): [1, 0],
            (utc(2018, 1, 1, 0), utc(2018, 1, 2, 23)): [1, 1],
            (utc(2018, 1, 3, 0), utc(2018, 1, 1, 12)): [-2, -1],
            (utc(1969, 12, 31, 23), utc(1970, 1, 1, 1)): [1, 0],
            (utc(2018, 1, 1), None): [None, None],
        }
        day_diffs = F.array(times.calendar_days("a", "b"), times.elapsed_days("a", "b"))
        assert evaluate(spark, day_diffs, "a TIMESTAMP, b TIMESTAMP", cases) == list(
            cases.values()
        )


def test_delivery_bucket_bounds_are_inclusive(spark):
    cases = {-1: None, 0: "0-3 days", 3: "0-3 days", 4: "4-7 days", 14: "8-14 days"}
    cases |= {30: "15-30 days", 31: "30+ days", None: None}
    assert apply(spark, times.delivery_bucket("x"), "INT", cases) == list(
        cases.values()
    )


def test_converts_amounts_to_integer_cents(spark):
    cases = {
        0.29: 29,
        1.1: 110,
        0.125: 13,
        -0.125: -13,
        9.999: 1_000,
        1e12: 10**14,
        None: None,
    }
    cases |= {float("nan"): None, float("inf"): None}
    assert apply(spark, numbers.to_cents("x"), "DOUBLE", cases) == list(cases.values())


@pytest.mark.parametrize("places", [1, 2, 3])
def test_rounded_ratio_rounds_exact_quotient_half_up(spark, places):
    rng = random.Random(places)
    denominators = [8, 20, 200, 2_000, 7, 10**15 + 1]
    pairs = [
        (rng.randint(-(10**9), 10**9), rng.choice(denominators)) for _ in range(2_000)
    ]
    step = Decimal(1).scaleb(-places)
    assert evaluate(
        spark, numbers.rounded_ratio("a", "b", places), "a LONG, b LONG", pairs
    ) == [float((Decimal(a) / b).quantize(step, ROUND_HALF_UP)) for a, b in pairs]


def test_ratios_of_large_numbers_do_not_overflow(spark):
    one_third = numbers.rounded_ratio("x", F.col("x") * 3, 2)
    assert apply(spark, one_third, "DOUBLE", [1.0, 1e30]) == [0.33, 0.33]


def test_division_by_zero_returns_null(spark):
    ratios = F.array(
        numbers.ratio("x", F.lit(0)), numbers.rounded_ratio("x", F.lit(0), 2)
    )
    assert apply(spark, ratios, "BIGINT", [1]) == [[None, None]]


def test_to_kilobytes_rounds_half_to_even(spark):
    cases = {0: 0, 256: 0.2, 768: 0.8, 1_100: 1.1}
    assert apply(spark, numbers.to_kilobytes("x"), "BIGINT", cases) == list(
        cases.values()
    )


def test_only_null_empty_and_all_space_strings_are_blank(spark):
    cases = {
        None: "null",
        "": "empty",
        "   ": "spaces",
        "\t": None,
        " a ": None,
        "0": None,
    }
    assert apply(spark, text.blank_reason("x"), "STRING", cases) == list(cases.values())
    expected_not_blank = [reason is None for reason in cases.values()]
    assert apply(spark, text.is_not_blank("x"), "STRING", cases) == expected_not_blank


def test_name_normalization_matches_between_python_and_spark(spark):
    cases = {
        " Order ID ": "order_id",
        "A  B": "a__b",
        "x-Y": "x-y",
        "\tPREÇO\xa0": "preço",
    }
    assert [text.clean_name(name) for name in cases] == list(cases.values())
    assert apply(spark, text.clean_name_of(F.col("x")), "STRING", cases) == list(
        cases.values()
    )


def test_great_circle_distance(spark):
    coordinate_pairs = [
        (10.0, 20.0, 10.0, 20.0),
        (0.0, 0.0, 90.0, 0.0),
        (30.0, 0.0, -30.0, 180.0),
    ]
    schema = "a DOUBLE, b DOUBLE, c DOUBLE, d DOUBLE"
    distances = evaluate(
        spark, geo.great_circle_km("a", "b", "c", "d"), schema, coordinate_pairs
    )
    assert distances == pytest.approx([0, 10_007.543, 20_015.087])


def test_markers_are_not_data_files(spark):
    cases = {
        ("raw/a_b/c.csv", 1): True,
        ("raw/a/c.csv", 0): False,
        ("raw/a/", 1): False,
    }
    cases |= {("raw/_temporary/c.csv", 1): False, (".c.crc", 1): False}
    is_data = object_keys.is_data_file("key", "size")
    assert evaluate(spark, is_data, "key STRING, size LONG", cases) == list(
        cases.values()
    )


FIELDS = st.text(alphabet='ab ,"\\\r\né📦', max_size=6)
FILES = st.lists(st.lists(FIELDS, min_size=1, max_size=4), min_size=1, max_size=5)


@hypothesis_settings(max_examples=10, deadline=None, derandomize=True)
@given(
    files=st.lists(FILES, min_size=20, max_size=20),
    line_end=st.sampled_from(["\n", "\r\n"]),
)
def test_csv_text_round_trips(spark, files, line_end):
    def to_csv(rows):
        buffer = io.StringIO()
        csv.writer(buffer, lineterminator=line_end).writerows(rows)
        return buffer.getvalue()

    records = F.array_prepend(csv_text.data_records("x"), csv_text.header_record("x"))
    fields = F.transform(records, csv_text.fields_of)
    assert apply(spark, fields, "STRING", map(to_csv, files)) == files


def test_record_count_excludes_header_and_empty_lines(spark):
    cases = {
        "": 0,
        "\ufeff": 0,
        "a,b": 0,
        "\ufeff\n\na,b\r\n\r\n1,2": 1,
        'a\n"x\n\ny"\n,\n': 2,
    }
    cases['a\n"' + '""\n' * 100_000 + '"\n'] = 1
    assert apply(spark, csv_text.data_record_count("x"), "STRING", cases) == list(
        cases.values()
    )
