from datetime import date
from itertools import product

from pyspark.sql import functions as F

from skyledger.functions import outcomes, times
from skyledger.operators.curation import with_event_date
from tests.builders import flight, flights
from tests.support import assert_same_rows, parse_timestamp


def python_date(year, month, day):
    try:
        return date(year, month, day)
    except (TypeError, ValueError):
        return None


def test_event_date_matches_python_date(spark):
    years = [None, -(2**31), 0, 1, 1582, 1900, 2000, 2015, 2016, 9999, 10000]
    cases = list(
        product(years, [None, *range(14)], [None, 0, 1, 10, 28, 29, 30, 31, 32])
    )
    df = flights(spark, *(flight(year=y, month=m, day=d) for y, m, d in cases))
    assert_same_rows(
        df.select("year", "month", "day", times.event_date()),
        [(*date_parts, python_date(*date_parts)) for date_parts in cases],
    )


def test_hhmm_2400_is_next_midnight_and_invalid_times_are_null(spark):
    expected = {
        0: parse_timestamp("2015-12-31"),
        5: parse_timestamp("2015-12-31 00:05"),
        2400: parse_timestamp("2016-01-01"),
    }
    expected |= dict.fromkeys([None, -1, 60, 1299, 2401])
    df = flights(
        spark, *(flight("2015-12-31", scheduled_departure=hhmm) for hhmm in expected)
    )
    departures_df = with_event_date(df).withColumn("minute", times.planned_departure())
    result_df = departures_df.select(
        "scheduled_departure", times.to_timestamp("minute")
    )
    assert_same_rows(result_df, expected.items())


def test_only_exact_iso_dates_are_parsed(spark):
    expected = {"2016-02-29": date(2016, 2, 29), "0001-01-01": date.min}
    expected |= dict.fromkeys(
        ["2015-02-29", "2015-1-2", "2015", " 2015-01-02", "2015-01-02\n"]
    )
    df = spark.range(1).select(F.explode(F.lit(list(expected))).alias("text"))
    assert_same_rows(
        df.select("text", times.parse_iso_date(F.col("text"))), expected.items()
    )


def test_total_delay_is_null_on_null_input_or_overflow(spark):
    cases = [(51, 22, 73), (-5, 2, -3), (None, 2, None), (2**31 - 1, 1, None)]
    df = flights(
        spark, *(flight(arrival_delay=a, departure_delay=d) for a, d, _ in cases)
    )
    assert_same_rows(
        df.select("arrival_delay", "departure_delay", outcomes.total_delay()), cases
    )


def test_only_exact_reason_codes_have_a_label(spark):
    expected = outcomes.CANCELLATION_REASONS | dict.fromkeys([None, "", "a", "A ", "E"])
    df = flights(spark, *(flight(cancellation_reason=code) for code in expected))
    assert_same_rows(
        df.select("cancellation_reason", outcomes.cancellation_reason_label()),
        expected.items(),
    )
