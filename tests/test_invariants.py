"""Relations that must hold between reports, whatever the data."""

from __future__ import annotations

from pyspark.sql import functions as F

from contrail.operators import cancellations, ontime, progressive, taxi
from contrail.operators.records import typed_flights
from contrail.plans import tables
from conftest import normalise


def _flights(spark, data_root):
    return tables.flights(spark, str(data_root / "sf0.01"))


def test_results_do_not_depend_on_partitioning(spark, data_root):
    flights = _flights(spark, data_root)
    shuffled = flights.repartition(13, F.rand(7))
    for report in (ontime.ontime_carrier_ranking, taxi.taxi_airport_ranking, cancellations.cancellation_code_ranking):
        assert normalise(report(flights).collect()) == normalise(report(shuffled).collect())


def test_strict_rule_never_exceeds_inclusive(spark, data_root):
    variants = ontime.on_time_rule_variants(_flights(spark, data_root))
    assert variants.where(F.col("p_strict") > F.col("p_inclusive")).count() == 0


def test_code_counts_total_the_cancelled_rows(spark, data_root):
    flights = _flights(spark, data_root)
    total = cancellations.cancellation_counts(flights).agg(F.sum("n_flights")).first()[0]
    assert total == cancellations.cancelled_flights(flights).count()


def test_legs_total_the_valid_taxi_values(spark, data_root):
    flights = _flights(spark, data_root)
    n_obs = taxi.airport_taxi_average(flights).agg(F.sum("n_obs")).first()[0]
    assert n_obs == taxi.taxi_legs(flights).count()


def test_each_prefix_equals_the_measure_on_its_years(spark, data_root):
    flights = _flights(spark, data_root)
    prefixes = progressive.cumulative_on_time(flights)
    for through in (1990, 2003):
        years = flights.where(F.regexp_extract("source_file", r"([0-9]+)\.csv", 1).cast("int") <= through)
        direct = ontime.carrier_on_time_probability(years)
        sliced = prefixes.where(F.col("through_year") == through).select(*direct.columns)
        assert normalise(sliced.collect()) == normalise(direct.collect())


def test_typed_and_quarantined_rows_cover_every_row_once(spark, data_root):
    from contrail.operators.records import malformed_flights

    flights = _flights(spark, data_root)
    body = flights.where(~F.col("Year").eqNullSafe("Year")).count()
    assert typed_flights(flights).count() + malformed_flights(flights).count() == body
