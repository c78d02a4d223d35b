"""Opening-hours parsing: weekly minutes and open-at, on made-up hours rows."""

from __future__ import annotations

from dinewise.operators import analytics
from dinewise.sources.tables import SCHEMAS

DAYS = ["monday", "tuesday", "wednesday", "thursday", "friday", "saturday", "sunday"]


def _hours(spark, rows):
    return spark.createDataFrame(rows, SCHEMAS["opening_hours"])


def _restaurants(spark, ids):
    return spark.createDataFrame([(i, f"name {i}", "City") for i in ids], "business_id string, name string, city string")


def test_weekly_minutes_count_past_midnight_and_unknown_days(spark):
    # Made-up rows: a normal week, past-midnight and all-day hours, closed
    # and unknown days, and texts that are not valid times.
    rows = [
        ("a", "9:0-17:0", "9:30-17:0", "", None, "18:0-2:0", "0:0-0:0", "24:0-1:0"),
        ("b", "", "", "", "", "", "", ""),
        ("c", None, None, None, None, None, None, None),
        ("d", "9-17", "9:0-17:60", "17:0-9:0", "12:0-12:0", "None", "7:5-7:10", "23:59-0:0"),
    ]
    got = {r.business_id: r for r in analytics.weekly_open_hours(_hours(spark, rows)).collect()}
    assert (got["a"].open_days, got["a"].unknown_days, got["a"].weekly_open_minutes) == (
        4, 2, 480 + 450 + 480 + 1440)
    assert (got["b"].open_days, got["b"].unknown_days, got["b"].weekly_open_minutes) == (0, 0, 0)
    assert (got["c"].open_days, got["c"].unknown_days, got["c"].weekly_open_minutes) == (0, 7, 0)
    # d: '9-17', '9:0-17:60' and 'None' are unknown; 17:0-9:0 is 960 minutes,
    # 12:0-12:0 a full day, 7:5-7:10 five minutes, 23:59-0:0 one minute.
    assert (got["d"].open_days, got["d"].unknown_days, got["d"].weekly_open_minutes) == (
        4, 3, 960 + 1440 + 5 + 1)


def test_open_at_honours_the_previous_days_late_hours(spark):
    rows = [
        ("late_thu", None, None, None, "18:0-2:0", None, None, None),  # covers Fri 1:00
        ("fri_evening", None, None, None, None, "17:0-23:0", None, None),
        ("fri_allday", None, None, None, None, "0:0-0:0", None, None),
        ("sun_late", None, None, None, None, None, None, "20:0-3:0"),  # covers Mon 2:00
        ("closed", "", "", "", "", "", "", ""),
        ("fri_late", None, None, None, None, "22:0-4:0", None, None),
    ]
    hours = _hours(spark, rows)
    rest = _restaurants(spark, [r[0] for r in rows])

    def at(day, minute):
        return {r.business_id for r in analytics.open_at(rest, hours, day, minute).collect()}

    assert at("friday", 60) == {"late_thu", "fri_allday"}
    assert at("friday", 1410) == {"fri_allday", "fri_late"}
    assert at("friday", 17 * 60) == {"fri_evening", "fri_allday"}
    assert at("saturday", 60) == {"fri_late"}  # all-day Friday does not spill into Saturday
    assert at("monday", 120) == {"sun_late"}
