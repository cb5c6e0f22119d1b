"""Named analyses over a data folder: each function takes (spark, data_dir) and returns a DataFrame.

These are the library's ready-made reports. Each one loads the tables it
reads from ``data_dir`` and hands them to the operators, so the whole report
is one lazy plan that Spark optimises end to end.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from contrail.operators import (
    aircraft,
    approx,
    cancellations,
    certainty,
    comparisons,
    corrections,
    measures,
    metrics,
    model,
    network,
    ontime,
    progressive,
    quality,
    records,
    revisions,
    taxi,
    timetable,
    words,
)
from contrail.plans import clustering, jobs, rollups, tables
from contrail.session import scratch_path, tune_session
from contrail.sources import deliveries, lines
from contrail.sources import metrics as metric_sources
from contrail.sources.flights import stored_years


# On-time probability

def ontime_carrier_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Carriers ranked by on-time probability (both delays at most 15 minutes), highest first."""
    return ontime.ontime_carrier_ranking(tables.flights(spark, data_dir))


def carrier_on_time_extremes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The three carriers most and the three least likely to be on time."""
    return ontime.carrier_on_time_extremes(tables.flights(spark, data_dir))


def flight_on_time_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per flight with known delays: carrier, file year and the on-time flag."""
    return ontime.flight_on_time_flags(tables.flights(spark, data_dir))


def carrier_on_time_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """On-time probability per carrier within each yearly file."""
    return ontime.carrier_on_time_by_year(tables.flights(spark, data_dir))


def carrier_on_time_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """On-time probability per carrier and calendar month of the flight."""
    return ontime.carrier_on_time_by_month(tables.flights(spark, data_dir))


def origin_on_time_probability(spark: SparkSession, data_dir: str) -> DataFrame:
    """On-time probability of departures per origin airport."""
    return ontime.origin_on_time_probability(tables.flights(spark, data_dir))


def dest_on_time_probability(spark: SparkSession, data_dir: str) -> DataFrame:
    """On-time probability of arrivals per destination airport."""
    return ontime.dest_on_time_probability(tables.flights(spark, data_dir))


def route_on_time_probability(spark: SparkSession, data_dir: str) -> DataFrame:
    """On-time probability per directed route (origin, destination)."""
    return ontime.route_on_time_probability(tables.flights(spark, data_dir))


def carrier_airport_on_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """On-time probability per carrier at each origin airport."""
    return ontime.carrier_airport_on_time(tables.flights(spark, data_dir))


def on_time_by_day_of_week(spark: SparkSession, data_dir: str) -> DataFrame:
    """On-time probability per day of the week, as recorded in the file."""
    return ontime.on_time_by_day_of_week(tables.flights(spark, data_dir))


def on_time_by_departure_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """On-time probability per scheduled departure hour."""
    return ontime.on_time_by_departure_hour(tables.flights(spark, data_dir))


def on_time_rule_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per carrier, the on-time share under the inclusive, strict and arrival-only rules."""
    return ontime.on_time_rule_variants(tables.flights(spark, data_dir))


def carrier_on_time_yoy_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Change of each carrier's on-time probability against the previous file year."""
    return ontime.carrier_on_time_yoy_change(tables.flights(spark, data_dir))


# Taxi time

def taxi_airport_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Airports ranked by mean taxi time per leg, pooling taxi-out and taxi-in, longest first."""
    return taxi.taxi_airport_ranking(tables.flights(spark, data_dir))


def taxi_legs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every valid taxi leg: taxi-out at the origin and taxi-in at the destination."""
    return taxi.taxi_legs(tables.flights(spark, data_dir))


def airport_taxi_extremes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The three longest and three shortest airport mean taxi times, nothing excluded."""
    return taxi.airport_taxi_extremes(tables.flights(spark, data_dir))


def airport_taxi_extremes_supported(spark: SparkSession, data_dir: str) -> DataFrame:
    """Longest and shortest mean taxi times among airports with at least 25 legs."""
    return taxi.airport_taxi_extremes(tables.flights(spark, data_dir), min_obs=25)


def airport_taxi_min_support(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean taxi time per airport with at least 25 legs."""
    return taxi.airport_taxi_min_support(tables.flights(spark, data_dir))


def airport_taxi_out_in_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean taxi-out and taxi-in time per airport, kept apart."""
    return taxi.airport_taxi_out_in_split(tables.flights(spark, data_dir))


def airport_taxi_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean pooled taxi time per airport within each yearly file."""
    return taxi.airport_taxi_by_year(tables.flights(spark, data_dir))


def carrier_taxi_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean taxi time per carrier over the taxi-out and taxi-in legs of its flights."""
    return taxi.carrier_taxi_time(tables.flights(spark, data_dir))


def airport_taxi_median_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median taxi leg per airport (rank error below 1%), with exact leg counts."""
    return taxi.airport_taxi_median(tables.flights(spark, data_dir))


def state_taxi_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean taxi time per state, rolling airport legs up through the airport list."""
    return taxi.state_taxi_time(tables.flights(spark, data_dir), tables.airports(spark, data_dir))


def unchanged_taxi_averages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Airports whose cumulative mean taxi time did not move from one file year to the next."""
    return taxi.unchanged_taxi_averages(tables.flights(spark, data_dir))


# Cancellations

def cancellation_code_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cancelled flights per cancellation code, every code kept as found, most first."""
    return cancellations.cancellation_code_ranking(tables.flights(spark, data_dir))


def top_cancellation_reason(spark: SparkSession, data_dir: str) -> DataFrame:
    """The most common of the four recorded cancellation reasons, with its name."""
    return cancellations.top_cancellation_reason(
        tables.flights(spark, data_dir), tables.cancel_reasons(spark, data_dir)
    )


def cancellation_counts_labelled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cancelled flights per code with the reason's readable name."""
    return cancellations.cancellation_counts_labelled(
        tables.flights(spark, data_dir), tables.cancel_reasons(spark, data_dir)
    )


def cancellation_codes_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cancelled flights per code within each yearly file, with the code's share of that year."""
    return cancellations.cancellation_codes_by_year(tables.flights(spark, data_dir))


def cancellation_codes_by_carrier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cancelled flights per carrier and cancellation code."""
    return cancellations.cancellation_codes_by_carrier(tables.flights(spark, data_dir))


def cancellation_rate_by_carrier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of each carrier's flights that were cancelled."""
    return cancellations.cancellation_rate_by_carrier(tables.flights(spark, data_dir))


def monthly_cancellation_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of flights cancelled in each calendar month."""
    return cancellations.monthly_cancellation_rate(tables.flights(spark, data_dir))


# Growing year prefixes

def ontime_progressive_years(spark: SparkSession, data_dir: str) -> DataFrame:
    """Carrier on-time probability over growing year prefixes, ranked within each prefix."""
    return progressive.ontime_progressive_years(tables.flights(spark, data_dir))


def taxi_progressive_years(spark: SparkSession, data_dir: str) -> DataFrame:
    """Airport mean taxi time over growing year prefixes, ranked within each prefix."""
    return progressive.taxi_progressive_years(tables.flights(spark, data_dir))


def cancellation_progressive_years(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cancellations per code over growing year prefixes, ranked within each prefix."""
    return progressive.cancellation_progressive_years(tables.flights(spark, data_dir))


def progressive_carrier_extremes(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every year prefix, the three carriers most and least likely to be on time."""
    return progressive.progressive_carrier_extremes(tables.flights(spark, data_dir))


def progressive_airport_taxi_extremes(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every year prefix, the longest and shortest taxi means among airports with 25+ legs."""
    return progressive.progressive_airport_taxi_extremes(tables.flights(spark, data_dir))


# Named lookups

def carrier_on_time_named(spark: SparkSession, data_dir: str) -> DataFrame:
    """On-time probability per carrier with the carrier's name."""
    return ontime.carrier_on_time_named(tables.flights(spark, data_dir), tables.carriers(spark, data_dir))


def airport_taxi_named(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean taxi time per airport with the airport's name, city and state."""
    return taxi.airport_taxi_named(tables.flights(spark, data_dir), tables.airports(spark, data_dir))


def unmatched_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Carrier and airport codes used by flights but missing from the lookup lists."""
    return quality.unmatched_codes(
        tables.flights(spark, data_dir), tables.carriers(spark, data_dir), tables.airports(spark, data_dir)
    )


# Delivery quality

def flights_without_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    """The flight rows with embedded header lines removed."""
    return quality.flights_without_headers(tables.flights(spark, data_dir))


def deduplicated_flights(spark: SparkSession, data_dir: str) -> DataFrame:
    """One copy of each distinct flight row (all columns equal, nulls equal)."""
    return quality.deduplicated_flights(tables.flights(spark, data_dir))


def duplicate_flight_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flight rows delivered more than once, with their number of copies."""
    return quality.duplicate_flight_rows(tables.flights(spark, data_dir))


def flights_year_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flight rows of the yearly files 1995 to 2000 (the file decides, not the Year field)."""
    return quality.flights_year_range(stored_years(tables.flights(spark, data_dir), 1995, 2000), 1995, 2000)


def late_flight_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows stored a week or more after the flight, and whether they landed in another year's file."""
    return quality.late_flight_rows(tables.flights(spark, data_dir))


def flight_field_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per yearly file and field: rows, nulls, 'NA's, empties and malformed values."""
    tune_session(spark)
    return quality.flight_field_validation(tables.flights(spark, data_dir))


def field_coverage_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per yearly file: flights, valid taxi values, cancellations and coded cancellations."""
    return quality.field_coverage_by_year(tables.flights(spark, data_dir))


def carrier_year_span(spark: SparkSession, data_dir: str) -> DataFrame:
    """First and last yearly file of each carrier and the number of years it flies."""
    return quality.carrier_year_span(tables.flights(spark, data_dir))


def carrier_network_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct airports and routes served by each carrier, and its row count."""
    return quality.carrier_network_size(tables.flights(spark, data_dir))


def delay_cause_minutes_by_carrier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total delay minutes per recorded cause for each carrier."""
    return quality.delay_cause_minutes_by_carrier(tables.flights(spark, data_dir))


# Typing, quarantine and stored tables

def typed_flights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flight rows with every numeric field typed ('NA' as null); malformed rows left out."""
    tune_session(spark)
    return records.typed_flights(tables.flights(spark, data_dir))


def malformed_flight_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flight rows that cannot be typed, with the first malformed field."""
    tune_session(spark)
    return records.malformed_flights(tables.flights(spark, data_dir))


def flights_year_partitioned_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Writes the typed, year-partitioned store under the shared scratch folder and reads it back."""
    tune_session(spark)
    path = scratch_path(spark, "flights_by_year")
    jobs.write_year_partitioned(tables.flights(spark, data_dir), path, scratch_path(spark, "flights_by_year_quarantine"))
    return jobs.read_year_partitioned(spark, path)


def flights_clustered_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Writes the flights so that filters on date, origin or destination skip files, under the shared scratch folder, and reads them back."""
    tune_session(spark)
    path = scratch_path(spark, "flights_clustered")
    clustering.write_clustered(tables.flights(spark, data_dir), path, 64)
    return clustering.read_clustered(spark, path)


def flight_corrections_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """One current record per flight: the latest delivery wins, then the larger delays."""
    tune_session(spark)
    return corrections.flight_corrections_upsert(tables.flights(spark, data_dir))


# Raw lines

def flight_lines_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw yearly-file lines parsed into typed records; headers, blanks and malformed lines left out."""
    tune_session(spark)
    return lines.parse_flight_lines(tables.flight_lines(spark, data_dir))


def raw_lines_on_time_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Carriers ranked by on-time probability straight from raw yearly-file lines."""
    return lines.raw_lines_on_time_ranking(tables.flight_lines(spark, data_dir))


# Metric files

def metric_lines_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid key<TAB>number metric lines as typed (key, value)."""
    return metric_sources.parse_metric_lines(tables.metric_lines(spark, data_dir))


def metric_tsv_render(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid metric lines rendered back with single-precision numbers."""
    return metric_sources.render_metric_lines(tables.metric_lines(spark, data_dir))


def metric_file_sort(spark: SparkSession, data_dir: str) -> DataFrame:
    """Metric lines ranked within their output folder, largest value first."""
    return metrics.metric_file_sort(tables.metric_lines(spark, data_dir))


def metric_file_extremes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The three largest and three smallest entries of each metric output folder."""
    return metrics.metric_file_extremes(tables.metric_lines(spark, data_dir))


# Text

def document_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document as numbered lines (LF, CR or CRLF end a line)."""
    return words.document_lines(tables.documents(spark, data_dir))


def word_count_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Occurrences of every word over all documents."""
    return words.word_count(tables.documents(spark, data_dir))


def ranked_word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Word counts ranked by frequency, ties by word, ranks without gaps."""
    return words.ranked_word_count(tables.documents(spark, data_dir))


def word_count_by_language(spark: SparkSession, data_dir: str) -> DataFrame:
    """Word counts per document language."""
    return words.word_count_by_language(tables.documents(spark, data_dir))


def top_words_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every word holding at least 0.5% of all tokens, with its count."""
    return words.top_words(tables.documents(spark, data_dir))


# Approximate statistics

def carrier_delay_quantiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate 50th, 90th and 99th percentile departure delay per carrier."""
    return approx.carrier_delay_quantiles(tables.flights(spark, data_dir))


def distinct_tails_per_carrier_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate number of distinct aircraft (tail numbers) per carrier."""
    return approx.distinct_tails_per_carrier(tables.flights(spark, data_dir))


# Any measure by name

def ranked_metric_by_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every named measure, ranked largest first: flight measures over the flight table, words over the documents.

    One row per (measure, key); the measures are those of ``contrail.plans.jobs.MEASURES``. All flight
    measures come from a single scan of the flights.
    """
    tune_session(spark)
    flight_names = [name for name, spec in jobs.MEASURES.items() if spec[3] == "flights"]
    flight_part = measures.flight_measures(tables.flights(spark, data_dir), flight_names)
    docs = tables.documents(spark, data_dir)
    text_parts = [
        jobs.ranked_measure(docs, name).select(F.lit(name).alias("measure"), "rank", "key", "value")
        for name, spec in jobs.MEASURES.items()
        if spec[3] == "text"
    ]
    out = flight_part
    for part in text_parts:
        out = out.unionByName(part)
    return out


# Prediction

def on_time_likelihood_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fits the on-time model on most flights and scores every flight with known delays."""
    tune_session(spark)
    return model.on_time_likelihood(tables.flights(spark, data_dir))


# Further reports

def airport_hourly_taxi_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean taxi-out per origin airport and scheduled departure hour."""
    return taxi.airport_hourly_taxi_profile(tables.flights(spark, data_dir))


def carrier_delay_cause_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each carrier's delay-cause minutes, as minutes and as a share of its total."""
    return quality.carrier_delay_cause_share(tables.flights(spark, data_dir))


# Comparisons, the network and revisions

def carrier_on_time_like_for_like(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each carrier's on-time share beside that of the others at the same airports in the same months."""
    return comparisons.carrier_on_time_like_for_like(tables.flights(spark, data_dir))


def on_time_without_padding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Yearly on-time share as scheduled, and as if routes had kept their first year's scheduled times."""
    return comparisons.on_time_without_padding(tables.flights(spark, data_dir))


def airport_daily_disruption(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of cancelled or late departures per airport and day, beside that of the four weeks before."""
    return comparisons.airport_daily_disruption(tables.flights(spark, data_dir))


def carrier_route_delay_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """How each carrier's arrival-delay minutes spread over its routes, busiest first."""
    return comparisons.carrier_route_delay_share(tables.flights(spark, data_dir))


def airport_network_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much the flight network depends on each airport."""
    return network.airport_network_importance(tables.flights(spark, data_dir))


def broken_connections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Connections offered and broken per airport and carrier."""
    tune_session(spark)
    return network.broken_connections(tables.flights(spark, data_dir))


def flight_revision_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Writes every version of each flight's delays with its period under the shared scratch folder and reads it back."""
    history = revisions.flight_revision_history(tables.flights(spark, data_dir))
    path = scratch_path(spark, "flight-revisions")
    history.write.parquet(path)
    return spark.read.schema(history.schema).parquet(path)


def chosen_years_report(spark: SparkSession, data_dir: str, first: int = 2003, last: int = 2007) -> DataFrame:
    """Punctual carriers, taxi times and cancellation reasons of some years, from a store partitioned by year."""
    store = scratch_path(spark, "raw-years")
    jobs.store_raw_years(tables.flights(spark, data_dir), store)
    return jobs.report_on_years(spark, store, first, last, scratch_path(spark, "years-report"))


# Aircraft, journeys, certainty and redeliveries

def aircraft_delay_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every late flight traced to where its aircraft's lateness began that day."""
    return aircraft.aircraft_delay_chains(tables.flights(spark, data_dir))


def airport_taxi_queues(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean taxi-out time per airport by the number of aircraft already taxiing."""
    return aircraft.airport_taxi_queues(tables.flights(spark, data_dir))


def earliest_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """How early each airport could be reached from the busiest one, for every day of the timetable."""
    tune_session(spark)
    return timetable.earliest_arrivals(tables.flights(spark, data_dir))


def carrier_rank_certainty(spark: SparkSession, data_dir: str) -> DataFrame:
    """How certain it is that a carrier belongs to the three most or least punctual."""
    return certainty.carrier_rank_certainty(tables.flights(spark, data_dir))


def on_time_change_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each carrier's periods of steady punctuality."""
    return certainty.on_time_change_points(tables.flights(spark, data_dir))


def delivery_differences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flight lines that redelivered files add, drop or repeat."""
    return deliveries.delivery_differences(tables.flight_lines(spark, data_dir))


def incremental_year_rollups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stores yearly totals under the shared scratch folder and answers the goal questions for every span of years."""
    store = scratch_path(spark, "yearly-totals")
    rollups.store_yearly_totals(tables.flights(spark, data_dir), store)
    return rollups.answers_by_span(spark, store)
