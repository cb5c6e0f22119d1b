"""Delivery quality of the flight store: headers, copies, late rows, field health and lookups.

These reports look at the rows as delivered. Each is a scan plus at most one
aggregate; wide per-file profiles are computed as one aggregate with many
counters (not by unpivoting every field of every row), and reference lists are
joined only after the flight rows are reduced to one row per code.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from contrail.functions.fields import (
    cancellation_code,
    cancelled_flag,
    field_is_valid,
    file_year,
    flight_date,
    not_header,
    parse_decimal,
    parse_int,
)
from contrail.functions.sqltext import (
    CANCELLED,
    FILE_YEAR,
    NOT_HEADER,
    date_of,
    decimal_of,
    int_of,
)
from contrail.schema import DELAY_CAUSES, FLIGHT_FIELDS, RAW_FLIGHTS_SCHEMA, REASON_CODES, STRING_FIELDS

ALL_COLUMNS = RAW_FLIGHTS_SCHEMA.fieldNames()


def flights_without_headers(flights: DataFrame) -> DataFrame:
    return flights.where(not_header()).select(*ALL_COLUMNS)


def _copies_together(flights: DataFrame) -> DataFrame:
    """All columns, with equal rows in the same partition.

    Most rows have no copy, so looking for copies before the shuffle would
    only hold every whole row that a task reads in its memory.
    """
    return flights.select(*ALL_COLUMNS).repartition(*ALL_COLUMNS)


def deduplicated_flights(flights: DataFrame) -> DataFrame:
    """One row per distinct non-header row, nulls equal to nulls."""
    return _copies_together(flights.where(not_header())).distinct()


def duplicate_flight_rows(flights: DataFrame) -> DataFrame:
    """Distinct rows (headers included) delivered at least twice, with their number of copies."""
    return (
        _copies_together(flights)
        .groupBy(*ALL_COLUMNS)
        .agg(F.count(F.lit(1)).alias("n_copies"))
        .where(F.col("n_copies") >= 2)
    )


def flights_year_range(flights: DataFrame, first: int = 1995, last: int = 2000) -> DataFrame:
    """Non-header rows of the yearly files ``first``..``last``; the file decides, not the Year field."""
    return flights.where(not_header() & file_year().between(first, last)).select(*ALL_COLUMNS)


def late_flight_rows(flights: DataFrame, min_days: int = 7) -> DataFrame:
    """Rows stored at least ``min_days`` whole days after midnight of the flight date.

    Whole days from midnight of the flight date to the storing time, rounded
    down, are exactly the days between the two calendar dates.
    """
    dated = flights.where(not_header()).withColumn("flight_date", flight_date())
    lateness = F.datediff(F.to_date(F.col("ingested_at")), F.col("flight_date"))
    fy = file_year()
    return (
        dated.where(F.col("flight_date").isNotNull())
        .withColumn("lateness_days", lateness)
        .where(F.col("lateness_days") >= min_days)
        .select(
            "source_file",
            fy.alias("file_year"),
            "flight_date",
            "UniqueCarrier",
            "FlightNum",
            "Origin",
            "ingested_at",
            "lateness_days",
            (fy != F.year("flight_date")).alias("other_file"),
        )
    )


def flight_field_validation(flights: DataFrame) -> DataFrame:
    """Per (source_file, field): rows, nulls, 'NA's, empties and other malformed values.

    One aggregate per file computes every counter of every field (29 x 4); the
    small result is then unpivoted to one row per field.
    """
    aggs = [F.count(F.lit(1)).alias("n_rows")]
    for f in FLIGHT_FIELDS:
        c = F.col(f)
        aggs += [
            F.count_if(c.isNull()).alias(f"{f}__null"),
            F.count_if(c == "NA").alias(f"{f}__na"),
            F.count_if(c == "").alias(f"{f}__empty"),
        ]
        if f in STRING_FIELDS:
            aggs.append(F.lit(0).cast("long").alias(f"{f}__invalid"))
        else:
            aggs.append(
                F.count_if(c.isNotNull() & (c != "NA") & (c != "") & ~field_is_valid(f)).alias(f"{f}__invalid")
            )
    per_file = flights.where(not_header()).groupBy("source_file").agg(*aggs)
    stacked = F.inline(
        F.array(
            *[
                F.struct(
                    F.lit(f).alias("field"),
                    F.col(f"{f}__null").alias("n_null"),
                    F.col(f"{f}__na").alias("n_na"),
                    F.col(f"{f}__empty").alias("n_empty"),
                    F.col(f"{f}__invalid").alias("n_invalid"),
                )
                for f in FLIGHT_FIELDS
            ]
        )
    )
    return per_file.select("source_file", "n_rows", stacked).select(
        "source_file", "field", "n_rows", "n_null", "n_na", "n_empty", "n_invalid"
    )


def field_coverage_by_year(flights: DataFrame) -> DataFrame:
    """Per file year: flights, valid taxi values, cancellations and coded cancellations."""
    cancelled = cancelled_flag() == 1
    return (
        flights.where(not_header())
        .groupBy(file_year().alias("file_year"))
        .agg(
            F.count(F.lit(1)).alias("n_flights"),
            (F.count(parse_decimal("TaxiIn")) + F.count(parse_decimal("TaxiOut"))).alias("n_taxi_legs"),
            F.count_if(F.coalesce(cancelled, F.lit(False))).alias("n_cancelled"),
            F.count_if(F.coalesce(cancelled & cancellation_code().isin(list(REASON_CODES)), F.lit(False))).alias(
                "n_coded"
            ),
        )
    )


def carrier_year_span(flights: DataFrame) -> DataFrame:
    """First and last file year of each carrier and the number of years it flies.

    Rows are reduced to (carrier, year) counts first, so the distinct-year count
    works on at most carriers x years rows.
    """
    per_year = (
        flights.where(not_header() & F.col("UniqueCarrier").isNotNull())
        .groupBy(F.col("UniqueCarrier").alias("carrier"), file_year().alias("fy"))
        .agg(F.count(F.lit(1)).alias("n"))
    )
    return per_year.groupBy("carrier").agg(
        F.min("fy").alias("first_year"),
        F.max("fy").alias("last_year"),
        F.count("fy").alias("n_years"),
        F.sum("n").alias("n_rows"),
    )


def carrier_network_size(flights: DataFrame) -> DataFrame:
    """Distinct airports and routes served by each carrier, and its row count.

    One scan reduces the flights to (carrier, origin, dest, rows): a table no
    larger than the route network, built with a two-phase aggregate, so a
    carrier flying a large share of all flights is reduced inside every task
    first. Each route then becomes its two airports, carrying its row count
    and route flag on the origin side only, so a second small aggregate per
    (carrier, airport) and a last one per carrier give all three numbers
    without reading the flights again.
    """
    routes = (
        flights.where(not_header() & F.col("UniqueCarrier").isNotNull())
        .groupBy(F.col("UniqueCarrier").alias("carrier"), "Origin", "Dest")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    is_route = (F.col("Origin").isNotNull() & F.col("Dest").isNotNull()).cast("long")
    ends = F.array(
        F.struct(F.col("Origin").alias("airport"), F.col("n").alias("rows"), is_route.alias("route")),
        F.struct(F.col("Dest").alias("airport"), F.lit(0).cast("long").alias("rows"), F.lit(0).cast("long").alias("route")),
    )
    per_airport = (
        routes.select("carrier", F.inline(ends))
        .groupBy("carrier", "airport")
        .agg(F.sum("rows").alias("rows"), F.sum("route").alias("routes"))
    )
    return per_airport.groupBy("carrier").agg(
        F.count("airport").alias("n_airports"),
        F.sum("routes").alias("n_routes"),
        F.sum("rows").alias("n_rows"),
    )


def delay_cause_minutes_by_carrier(flights: DataFrame) -> DataFrame:
    """Total minutes per delay cause for each carrier with at least one valid cause value."""
    parsed = [parse_int(f).alias(name) for f, name in DELAY_CAUSES]
    src = flights.where(not_header() & F.col("UniqueCarrier").isNotNull()).select(
        F.col("UniqueCarrier").alias("carrier"), *parsed
    )
    any_valid = F.lit(False)
    for _, name in DELAY_CAUSES:
        any_valid = any_valid | F.col(name).isNotNull()
    return (
        src.where(any_valid)
        .groupBy("carrier")
        .agg(
            *[F.coalesce(F.sum(name), F.lit(0)).cast("long").alias(name) for _, name in DELAY_CAUSES],
            F.count(F.lit(1)).alias("n_flights"),
        )
    )


def unmatched_codes(flights: DataFrame, carriers: DataFrame, airports: DataFrame) -> DataFrame:
    """Carrier and airport codes used by flights but missing from the lookup lists.

    One scan turns each flight into its (kind, code) references and counts
    them per code; only those per-code counts meet the lookup lists.
    """
    refs = F.array(
        F.struct(F.lit("carrier").alias("kind"), F.col("UniqueCarrier").alias("code")),
        F.struct(F.lit("airport").alias("kind"), F.col("Origin").alias("code")),
        F.struct(F.lit("airport").alias("kind"), F.col("Dest").alias("code")),
    )
    counts = (
        flights.where(not_header())
        .select(F.inline(refs))
        .where(F.col("code").isNotNull())
        .groupBy("kind", "code")
        .agg(F.count(F.lit(1)).alias("n_refs"))
    )
    known = carriers.select(F.lit("carrier").alias("kind"), "code").unionByName(
        airports.select(F.lit("airport").alias("kind"), F.col("iata").alias("code"))
    )
    return counts.join(known, ["kind", "code"], "left_anti").select("kind", "code", "n_refs")


_COLS_SQL = ", ".join(ALL_COLUMNS)

FLIGHTS_WITHOUT_HEADERS_SQL = f"SELECT {_COLS_SQL} FROM flights WHERE {NOT_HEADER}"
DEDUPLICATED_FLIGHTS_SQL = f"SELECT DISTINCT {_COLS_SQL} FROM flights WHERE {NOT_HEADER}"
DUPLICATE_FLIGHT_ROWS_SQL = f"SELECT {_COLS_SQL}, count(*) AS n_copies FROM flights GROUP BY ALL HAVING count(*) >= 2"
FLIGHTS_YEAR_RANGE_SQL = f"SELECT {_COLS_SQL} FROM flights WHERE {NOT_HEADER} AND {FILE_YEAR} BETWEEN 1995 AND 2000"

LATE_FLIGHT_ROWS_SQL = f"""
SELECT source_file, {FILE_YEAR} AS file_year, fd AS flight_date, UniqueCarrier, FlightNum, Origin, ingested_at,
       CAST(floor(epoch_us(ingested_at - CAST(fd AS TIMESTAMP)) / 86400000000) AS INTEGER) AS lateness_days,
       {FILE_YEAR} <> year(fd) AS other_file
FROM (SELECT *, {date_of('Year', 'Month', 'DayofMonth')} AS fd FROM flights WHERE {NOT_HEADER})
WHERE fd IS NOT NULL AND floor(epoch_us(ingested_at - CAST(fd AS TIMESTAMP)) / 86400000000) >= 7"""


def _invalid_sql(f: str) -> str:
    if f in STRING_FIELDS:
        return "CAST(0 AS BIGINT)"
    parsed = decimal_of(f) if f in ("TaxiIn", "TaxiOut") else int_of(f)
    return f"count_if({f} IS NOT NULL AND {f} <> 'NA' AND {f} <> '' AND ({parsed}) IS NULL)"


FLIGHT_FIELD_VALIDATION_SQL = " UNION ALL ".join(
    f"SELECT source_file, '{f}' AS field, count(*) AS n_rows, count_if({f} IS NULL) AS n_null, "
    f"count_if({f} = 'NA') AS n_na, count_if({f} = '') AS n_empty, {_invalid_sql(f)} AS n_invalid "
    f"FROM flights WHERE {NOT_HEADER} GROUP BY source_file"
    for f in FLIGHT_FIELDS
)

FIELD_COVERAGE_BY_YEAR_SQL = f"""
SELECT {FILE_YEAR} AS file_year, count(*) AS n_flights,
       count({decimal_of('TaxiIn')}) + count({decimal_of('TaxiOut')}) AS n_taxi_legs,
       count_if(coalesce(({CANCELLED}) = 1, false)) AS n_cancelled,
       count_if(coalesce(({CANCELLED}) = 1 AND coalesce(CancellationCode, '') IN ('A', 'B', 'C', 'D'), false)) AS n_coded
FROM flights WHERE {NOT_HEADER} GROUP BY 1"""

CARRIER_YEAR_SPAN_SQL = f"""
SELECT UniqueCarrier AS carrier, min({FILE_YEAR}) AS first_year, max({FILE_YEAR}) AS last_year,
       count(DISTINCT {FILE_YEAR}) AS n_years, count(*) AS n_rows
FROM flights WHERE {NOT_HEADER} AND UniqueCarrier IS NOT NULL GROUP BY UniqueCarrier"""

CARRIER_NETWORK_SIZE_SQL = f"""
WITH f AS (SELECT * FROM flights WHERE {NOT_HEADER} AND UniqueCarrier IS NOT NULL)
SELECT UniqueCarrier AS carrier,
       (SELECT count(DISTINCT a) FROM (SELECT Origin AS a FROM f g WHERE g.UniqueCarrier = f0.UniqueCarrier
                                        UNION ALL SELECT Dest FROM f g WHERE g.UniqueCarrier = f0.UniqueCarrier)) AS n_airports,
       count(DISTINCT CASE WHEN Origin IS NOT NULL AND Dest IS NOT NULL THEN (Origin, Dest) END) AS n_routes,
       count(*) AS n_rows
FROM f f0 GROUP BY UniqueCarrier"""

DELAY_CAUSE_MINUTES_BY_CARRIER_SQL = f"""
SELECT UniqueCarrier AS carrier,
       {", ".join(f"CAST(coalesce(sum({name}), 0) AS BIGINT) AS {name}" for _, name in DELAY_CAUSES)},
       count(*) AS n_flights
FROM (SELECT UniqueCarrier, {", ".join(f"{int_of(f)} AS {name}" for f, name in DELAY_CAUSES)}
      FROM flights WHERE {NOT_HEADER} AND UniqueCarrier IS NOT NULL)
WHERE {" OR ".join(f"{name} IS NOT NULL" for _, name in DELAY_CAUSES)}
GROUP BY UniqueCarrier"""

UNMATCHED_CODES_SQL = f"""
SELECT 'carrier' AS kind, UniqueCarrier AS code, count(*) AS n_refs FROM flights
WHERE {NOT_HEADER} AND UniqueCarrier IS NOT NULL AND UniqueCarrier NOT IN (SELECT code FROM carriers)
GROUP BY UniqueCarrier
UNION ALL
SELECT 'airport', code, count(*) FROM (
  SELECT Origin AS code FROM flights WHERE {NOT_HEADER} UNION ALL SELECT Dest FROM flights WHERE {NOT_HEADER})
WHERE code IS NOT NULL AND code NOT IN (SELECT iata FROM airports) GROUP BY code"""


def carrier_delay_cause_share(flights: DataFrame) -> DataFrame:
    """Each carrier's recorded delay minutes split by cause, as minutes and as a share of its total.

    Built on the per-carrier cause totals (one row per carrier), unpivoted to
    one row per (carrier, cause). Carriers with no cause minutes at all have a
    null share.
    """
    totals = delay_cause_minutes_by_carrier(flights)
    causes = F.inline(
        F.array(*[F.struct(F.lit(name).alias("cause"), F.col(name).alias("minutes")) for _, name in DELAY_CAUSES])
    )
    all_minutes = sum((F.col(name) for _, name in DELAY_CAUSES), F.lit(0))
    return (
        totals.select("carrier", all_minutes.alias("_all"), causes)
        .withColumn("share", F.when(F.col("_all") > 0, F.col("minutes") / F.col("_all")))
        .select("carrier", "cause", "minutes", "share")
    )


CARRIER_DELAY_CAUSE_SHARE_SQL = f"""
WITH t AS ({DELAY_CAUSE_MINUTES_BY_CARRIER_SQL}),
u AS (
  {" UNION ALL ".join(f"SELECT carrier, '{name}' AS cause, {name} AS minutes, "
                      f"{' + '.join(n for _, n in DELAY_CAUSES)} AS total FROM t" for _, name in DELAY_CAUSES)})
SELECT carrier, cause, minutes, CASE WHEN total > 0 THEN minutes / total END AS share FROM u"""
