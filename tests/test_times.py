"""Tests that timestamp arithmetic is exact, including before 1970 and during DST transitions."""

from datetime import datetime, timedelta

from tallyrail.functions.times import epoch_micros, hour_start, to_micros, period_number
from tests.support import as_dict, sale, make_sales_df

TIMES = [
    datetime(1900, 1, 1, 0, 59, 59, 999_999),
    datetime(1969, 12, 31, 23, 59, 59, 1),
    datetime(2024, 3, 10, 2, 30, 0, 7),
    datetime(2024, 11, 3, 1, 30),
    datetime(9999, 12, 31, 23, 59, 59, 999_999),
]


def test_epoch_micros_period_number_and_hour_start_are_exact(spark):
    hour = timedelta(hours=1)
    micros_col = epoch_micros("event_time")
    actual_df = make_sales_df(spark, (sale(event_time=time) for time in TIMES)).select(
        "event_time",
        micros_col,
        period_number(micros_col, hour),
        hour_start("event_time"),
    )
    expected = {}
    for time in TIMES:
        elapsed = time - datetime(1970, 1, 1)
        expected[time] = (to_micros(elapsed), elapsed // hour, time - elapsed % hour)
    assert as_dict(actual_df) == expected
