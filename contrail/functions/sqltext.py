"""The field rules of ``contrail.functions.fields`` written as DuckDB SQL text.

They build the reference SQL that sits beside each query and that the tests
run on DuckDB over the same tables, so every rule is stated twice, in two
engines, and checked against itself.
"""

from __future__ import annotations


def trimmed(c: str) -> str:
    return f"trim({c}, ' ')"


def int_of(c: str) -> str:
    return f"CASE WHEN regexp_full_match({trimmed(c)}, '[+-]?[0-9]+') THEN TRY_CAST({trimmed(c)} AS INTEGER) END"


def decimal_of(c: str) -> str:
    inner = f"CASE WHEN regexp_full_match({trimmed(c)}, '[+-]?[0-9]+([.][0-9]+)?') THEN TRY_CAST({trimmed(c)} AS DOUBLE) END"
    return f"CASE WHEN isfinite({inner}) THEN {inner} END"


def number_of(c: str) -> str:
    pattern = "[+-]?[0-9]+([.][0-9]+)?([eE][+-]?[0-9]+)?"
    inner = f"CASE WHEN regexp_full_match({trimmed(c)}, '{pattern}') THEN TRY_CAST({trimmed(c)} AS DOUBLE) END"
    return f"CASE WHEN isfinite({inner}) THEN {inner} END"


NOT_HEADER = "Year IS DISTINCT FROM 'Year'"
FILE_YEAR = "CAST(regexp_extract(source_file, '([0-9]+)[.]csv', 1) AS INTEGER)"
CANCELLED = f"CASE WHEN Cancelled = 'NA' THEN 1 WHEN {int_of('Cancelled')} IS NOT NULL THEN CAST({int_of('Cancelled')} <> 0 AS INTEGER) END"
CODE = "coalesce(CancellationCode, '')"

# Flights with both delays valid, flagged on time when both are at most 15 minutes.
COUNTED_FLIGHTS = f"""
counted AS (
  SELECT *, CAST(arr <= 15 AND dep <= 15 AS INTEGER) AS on_time
  FROM (SELECT *, {int_of('ArrDelay')} AS arr, {int_of('DepDelay')} AS dep, {FILE_YEAR} AS file_year
        FROM flights WHERE {NOT_HEADER}) f
  WHERE arr IS NOT NULL AND dep IS NOT NULL
)"""

# Taxi legs: (Origin, TaxiOut) and (Dest, TaxiIn), each kept when valid and placed.
TAXI_LEGS = f"""
legs AS (
  SELECT * FROM (
    SELECT Origin AS airport, {decimal_of('TaxiOut')} AS minutes, 'out' AS leg, {FILE_YEAR} AS file_year, UniqueCarrier
    FROM flights WHERE {NOT_HEADER}
    UNION ALL
    SELECT Dest AS airport, {decimal_of('TaxiIn')} AS minutes, 'in' AS leg, {FILE_YEAR} AS file_year, UniqueCarrier
    FROM flights WHERE {NOT_HEADER}
  ) l WHERE airport IS NOT NULL AND minutes IS NOT NULL
)"""

# Cancelled flights with their code, a null code counting as ''.
CANCELLED_FLIGHTS = f"""
cancelled AS (
  SELECT *, {CODE} AS code, {FILE_YEAR} AS file_year
  FROM flights WHERE {NOT_HEADER} AND ({CANCELLED}) = 1
)"""


def date_of(y: str, m: str, d: str) -> str:
    yi, mi, di = int_of(y), int_of(m), int_of(d)
    return (
        f"CASE WHEN ({yi}) BETWEEN 1 AND 9999 AND ({mi}) IS NOT NULL AND ({di}) IS NOT NULL "
        f"THEN TRY_CAST(printf('%04d-%02d-%02d', {yi}, {mi}, {di}) AS DATE) END"
    )
