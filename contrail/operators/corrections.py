"""Keeping one current record per flight when corrected rows are delivered again.

A flight is identified by (Year, Month, DayofMonth, UniqueCarrier, FlightNum,
Origin, CRSDepTime) after typing. The current record is the latest delivery;
among deliveries at the same instant the greatest ArrDelay wins, then the
greatest DepDelay, nulls lowest.

The choice is an aggregate, ``max(struct(ingested_at, ArrDelay, DepDelay,
...))`` per identity, so merging new rows into a table is the same reduction
over the union, which makes a re-run with the same rows a no-op. Few flights
are delivered twice, so rows are brought together by identity first: reducing
them before the shuffle would hold all rows that a task reads in its memory.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from contrail.operators.records import typed_flights
from contrail.schema import TYPED_FLIGHTS_SCHEMA

FLIGHT_IDENTITY = ("Year", "Month", "DayofMonth", "UniqueCarrier", "FlightNum", "Origin", "CRSDepTime")
_TYPED = TYPED_FLIGHTS_SCHEMA.fieldNames()


def current_records(typed: DataFrame) -> DataFrame:
    """One row per flight identity from typed rows: the latest, then largest delays."""
    key_present = F.lit(True)
    for k in FLIGHT_IDENTITY:
        key_present = key_present & F.col(k).isNotNull()
    order_first = ["ingested_at", "ArrDelay", "DepDelay"]
    rest = [c for c in _TYPED if c not in order_first]
    keys = [f"_k_{k}" for k in FLIGHT_IDENTITY]
    record = F.struct(*[F.col(c) for c in order_first + rest]).alias("_record")
    return (
        typed.where(key_present)
        .select(*[F.col(k).alias(f"_k_{k}") for k in FLIGHT_IDENTITY], record)
        .repartition(*keys)
        .groupBy(*keys)
        .agg(F.max("_record").alias("_best"))
        .select(*[F.col(f"_best.{c}").alias(c) for c in _TYPED])
    )


def flight_corrections_upsert(flights: DataFrame) -> DataFrame:
    """Current records from raw flight rows (malformed rows left out)."""
    return current_records(typed_flights(flights))


def merge_corrections(existing: DataFrame, updates: DataFrame) -> DataFrame:
    """Merge new typed rows into an existing current-record table by identity."""
    return current_records(existing.select(*_TYPED).unionByName(updates.select(*_TYPED)))
