"""Typing raw flight rows, and setting aside the rows that cannot be typed.

Every non-header row lands in exactly one of two outputs: the typed table, or
the quarantine with the name of its first malformed field. Both are single
projections over one scan, so at any scale they cost one pass and no shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from contrail.functions.fields import cast_checked_field, field_is_valid, file_year, not_header, typed_field
from contrail.functions.sqltext import NOT_HEADER, decimal_of, int_of
from contrail.schema import DECIMAL_FIELDS, DELIVERY_COLUMNS, FLIGHT_FIELDS, NUMERIC_FIELDS, RAW_FLIGHTS_SCHEMA


def first_malformed_field(fields: tuple[str, ...] = NUMERIC_FIELDS) -> Column:
    """Name of the first numeric field (in file order) that is neither 'NA' nor valid, else null."""
    return F.coalesce(*[F.when(~field_is_valid(f), F.lit(f)) for f in fields])


def all_fields_valid(fields: tuple[str, ...] = NUMERIC_FIELDS) -> Column:
    """True when every numeric field is 'NA' or valid."""
    ok = F.lit(True)
    for f in fields:
        ok = ok & field_is_valid(f)
    return ok


def typed_columns(checked: bool = False) -> list[Column]:
    """The 29 typed fields plus delivery columns; ``checked`` when every numeric field is known to be valid."""
    typed = cast_checked_field if checked else typed_field
    return [(typed(f).alias(f) if f in NUMERIC_FIELDS else F.col(f)) for f in FLIGHT_FIELDS] + [
        F.col(c) for c in DELIVERY_COLUMNS
    ]


def typed_flights(flights: DataFrame) -> DataFrame:
    """Non-header rows whose numeric fields are all 'NA' or valid, with typed columns."""
    return flights.where(not_header() & all_fields_valid()).select(*typed_columns(checked=True))


def malformed_flights(flights: DataFrame) -> DataFrame:
    """Non-header rows with a malformed numeric field, verbatim, plus the first bad field as reason."""
    reason = first_malformed_field()
    return (
        flights.where(not_header())
        .select(*RAW_FLIGHTS_SCHEMA.fieldNames(), reason.alias("reason"))
        .where(F.col("reason").isNotNull())
    )


def typed_flights_with_year(flights: DataFrame) -> DataFrame:
    """The typed table plus the file year, the layout of the partitioned flight store."""
    return flights.where(not_header() & all_fields_valid()).select(
        *typed_columns(checked=True), file_year().alias("file_year")
    )


def _typed_sql(c: str) -> str:
    if c in DECIMAL_FIELDS:
        return f"CASE WHEN {c} = 'NA' THEN NULL ELSE {decimal_of(c)} END AS {c}"
    if c in NUMERIC_FIELDS:
        return f"CASE WHEN {c} = 'NA' THEN NULL ELSE {int_of(c)} END AS {c}"
    return c


def _valid_sql(c: str) -> str:
    parsed = decimal_of(c) if c in DECIMAL_FIELDS else int_of(c)
    return f"coalesce({c} = 'NA' OR ({parsed}) IS NOT NULL, false)"


_ALL_VALID = " AND ".join(_valid_sql(c) for c in NUMERIC_FIELDS)
_FIRST_BAD = "coalesce(" + ", ".join(f"CASE WHEN NOT {_valid_sql(c)} THEN '{c}' END" for c in NUMERIC_FIELDS) + ")"
_TYPED_LIST = ", ".join(_typed_sql(c) for c in FLIGHT_FIELDS)

TYPED_FLIGHTS_SQL = f"SELECT {_TYPED_LIST}, source_file, ingested_at FROM flights WHERE {NOT_HEADER} AND {_ALL_VALID}"

MALFORMED_FLIGHTS_SQL = (
    f"SELECT * FROM (SELECT *, {_FIRST_BAD} AS reason FROM flights WHERE {NOT_HEADER}) WHERE reason IS NOT NULL"
)

FLIGHTS_YEAR_PARTITIONED_SQL = (
    f"SELECT {_TYPED_LIST}, source_file, ingested_at, "
    f"CAST(regexp_extract(source_file, '([0-9]+)[.]csv', 1) AS INTEGER) AS file_year "
    f"FROM flights WHERE {NOT_HEADER} AND {_ALL_VALID}"
)

_IDENTITY = ("Year", "Month", "DayofMonth", "UniqueCarrier", "FlightNum", "Origin", "CRSDepTime")

FLIGHT_CORRECTIONS_UPSERT_SQL = f"""
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY {", ".join(_IDENTITY)}
                               ORDER BY ingested_at DESC, ArrDelay DESC NULLS LAST, DepDelay DESC NULLS LAST) AS rn
  FROM ({TYPED_FLIGHTS_SQL}) WHERE {" AND ".join(f"{k} IS NOT NULL" for k in _IDENTITY)})
WHERE rn = 1"""
