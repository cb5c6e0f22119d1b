"""Reports over five made-up flights, against answers worked out by hand."""

from __future__ import annotations

from datetime import date, datetime

import pytest

from contrail.operators import cancellations, ontime, quality, taxi
from contrail.schema import RAW_FLIGHTS_SCHEMA

FIRST = {
    "Year": "1995", "Month": "1", "DayofMonth": "2", "DayOfWeek": "1", "CRSDepTime": "2400", "UniqueCarrier": "AA", "FlightNum": "1",
    "Origin": "XXX", "Dest": "YYY", "ArrDelay": "15", "DepDelay": "0", "TaxiOut": "10", "TaxiIn": "4", "Cancelled": "0",
    "source_file": "1995.csv.bz2", "ingested_at": datetime(1995, 1, 8, 23, 59),
}
LATE = FIRST | {
    "FlightNum": "2", "CRSDepTime": "59", "ArrDelay": "16", "TaxiOut": "20", "TaxiIn": "NA",
    "CarrierDelay": "16", "WeatherDelay": "0", "NASDelay": "x", "ingested_at": datetime(1995, 1, 9),
}
BACK = FIRST | {
    "Year": "1996", "Month": "2", "DayofMonth": "4", "DayOfWeek": "7", "CRSDepTime": "1230", "FlightNum": "3",
    "Origin": "YYY", "Dest": "XXX", "ArrDelay": "-3", "DepDelay": "2", "TaxiOut": "6", "TaxiIn": "2",
    "source_file": "1996.csv.bz2", "ingested_at": datetime(1996, 2, 5),
}
CANCELLED = BACK | {
    "UniqueCarrier": "BB", "FlightNum": "4", "Origin": "XXX", "Dest": "ZZZ", "ArrDelay": "NA", "DepDelay": "NA",
    "TaxiOut": "NA", "TaxiIn": "NA", "Cancelled": "1",
}
HEADER = {name: name for name in RAW_FLIGHTS_SCHEMA.fieldNames()} | {"source_file": "1996.csv.bz2", "ingested_at": datetime(1996, 2, 5)}


def table(spark, *rows):
    names = RAW_FLIGHTS_SCHEMA.fieldNames()
    return spark.createDataFrame([tuple(row.get(name) for name in names) for row in rows], RAW_FLIGHTS_SCHEMA)


@pytest.fixture(scope="module")
def flights(spark):
    return table(spark, FIRST, LATE, BACK, CANCELLED, HEADER)


@pytest.fixture(scope="module")
def airports(spark):
    return spark.createDataFrame([("XXX", "TX")], "iata string, state string")


def answer(df, *columns):
    return {tuple(row) for row in df.select(*columns).collect()}


COUNTS = ("n_on_time", "n_flights", "probability")


@pytest.mark.parametrize(
    ("report", "columns", "expected"),
    [
        (ontime.carrier_on_time_by_month, ("year", "month", "carrier", *COUNTS), {(1995, 1, "AA", 1, 2, 0.5), (1996, 2, "AA", 1, 1, 1.0)}),
        (ontime.on_time_by_day_of_week, ("day_of_week", *COUNTS), {(1, 1, 2, 0.5), (7, 1, 1, 1.0)}),
        (ontime.on_time_by_departure_hour, ("hour", *COUNTS), {(0, 1, 2, 0.5), (12, 1, 1, 1.0)}),
        (ontime.route_on_time_probability, ("origin", "dest", *COUNTS), {("XXX", "YYY", 1, 2, 0.5), ("YYY", "XXX", 1, 1, 1.0)}),
        (ontime.carrier_on_time_yoy_change, ("file_year", "carrier", "probability", "prev_probability", "change"), {(1996, "AA", 1.0, 0.5, 0.5)}),
        (taxi.carrier_taxi_time, ("carrier", "total_minutes", "n_obs", "avg_minutes"), {("AA", 42.0, 5, 8.4)}),
        (
            taxi.airport_taxi_by_year,
            ("file_year", "airport", "total_minutes", "n_obs", "avg_minutes"),
            {(1995, "XXX", 30.0, 2, 15.0), (1995, "YYY", 4.0, 1, 4.0), (1996, "YYY", 6.0, 1, 6.0), (1996, "XXX", 2.0, 1, 2.0)},
        ),
        (cancellations.cancellation_rate_by_carrier, ("carrier", "n_flights", "n_cancelled", "rate"), {("AA", 3, 0, 0.0), ("BB", 1, 1, 1.0)}),
        (cancellations.monthly_cancellation_rate, ("year", "month", "n_flights", "n_cancelled", "rate"), {(1995, 1, 2, 0, 0.0), (1996, 2, 2, 1, 0.5)}),
        (quality.carrier_network_size, ("carrier", "n_airports", "n_routes", "n_rows"), {("AA", 2, 2, 3), ("BB", 2, 1, 1)}),
        (
            quality.delay_cause_minutes_by_carrier,
            ("carrier", "carrier_minutes", "weather_minutes", "nas_minutes", "security_minutes", "late_aircraft_minutes", "n_flights"),
            {("AA", 16, 0, 0, 0, 0, 1)},
        ),
    ],
    ids=lambda x: getattr(x, "__name__", ""),
)
def test_report(flights, report, columns, expected):
    assert answer(report(flights), *columns) == expected


def test_state_taxi_time_puts_unlisted_airports_in_the_null_state(flights, airports):
    got = answer(taxi.state_taxi_time(flights, airports), "state", "n_airports", "n_obs", "avg_minutes")
    assert got == {("TX", 1, 3, 32 / 3), (None, 1, 2, 5.0)}


def test_unmatched_codes_count_every_mention(spark, flights, airports):
    carriers = spark.createDataFrame([("AA",)], "code string")
    got = answer(quality.unmatched_codes(flights, carriers, airports), "kind", "code", "n_refs")
    assert got == {("carrier", "BB", 1), ("airport", "YYY", 3), ("airport", "ZZZ", 1)}


def test_rows_are_late_from_the_seventh_whole_day(spark):
    elsewhere = LATE | {"FlightNum": "5", "source_file": "1996.csv.bz2", "ingested_at": datetime(1996, 1, 2, 12)}
    no_date = LATE | {"FlightNum": "6", "Month": "2", "DayofMonth": "30"}
    late = quality.late_flight_rows(table(spark, FIRST, LATE, elsewhere, no_date, HEADER))
    got = answer(late, "FlightNum", "file_year", "flight_date", "lateness_days", "other_file")
    assert got == {("2", 1995, date(1995, 1, 2), 7, False), ("5", 1996, date(1995, 1, 2), 365, True)}


def test_copies_are_equal_in_every_column(spark):
    almost = FIRST | {"TailNum": ""}
    got = quality.duplicate_flight_rows(table(spark, FIRST, FIRST, FIRST, almost, LATE, HEADER, HEADER))
    assert answer(got, "FlightNum", "n_copies") == {("1", 3), ("FlightNum", 2)}


def test_field_profile_tells_missing_from_malformed(flights):
    profile = quality.flight_field_validation(flights)
    columns = ("source_file", "field", "n_rows", "n_null", "n_na", "n_empty", "n_invalid")
    assert answer(profile.where("field IN ('NASDelay', 'TaxiIn')"), *columns) == {
        ("1995.csv.bz2", "NASDelay", 2, 1, 0, 0, 1),
        ("1996.csv.bz2", "NASDelay", 2, 2, 0, 0, 0),
        ("1995.csv.bz2", "TaxiIn", 2, 0, 1, 0, 0),
        ("1996.csv.bz2", "TaxiIn", 2, 0, 1, 0, 0),
    }
