"""Record layout of the yearly airline on-time files.

Each yearly file holds one flight per line: 29 comma-separated fields with no
quoting, an optional header line, and the literal ``NA`` for missing values.
The raw layout keeps every field as text; the typed layout is what analyses
read once the text has been validated.
"""

from __future__ import annotations

from pyspark.sql import types as T

# The 29 record fields, in file column order.
FLIGHT_FIELDS = (
    "Year", "Month", "DayofMonth", "DayOfWeek", "DepTime", "CRSDepTime", "ArrTime", "CRSArrTime",
    "UniqueCarrier", "FlightNum", "TailNum", "ActualElapsedTime", "CRSElapsedTime", "AirTime",
    "ArrDelay", "DepDelay", "Origin", "Dest", "Distance", "TaxiIn", "TaxiOut", "Cancelled",
    "CancellationCode", "Diverted", "CarrierDelay", "WeatherDelay", "NASDelay", "SecurityDelay",
    "LateAircraftDelay",
)

# Fields that stay text after typing: codes compare verbatim, 'NA' and '' included.
STRING_FIELDS = frozenset({"UniqueCarrier", "TailNum", "Origin", "Dest", "CancellationCode"})

# Fields holding minutes with an optional fraction.
DECIMAL_FIELDS = frozenset({"TaxiIn", "TaxiOut"})

# Every other field is a 32-bit integer.
INT_FIELDS = tuple(f for f in FLIGHT_FIELDS if f not in STRING_FIELDS and f not in DECIMAL_FIELDS)
NUMERIC_FIELDS = tuple(f for f in FLIGHT_FIELDS if f not in STRING_FIELDS)

# Columns a data store adds to each delivered line.
DELIVERY_COLUMNS = ("source_file", "ingested_at")

# Delay-cause fields and the names their totals carry.
DELAY_CAUSES = (
    ("CarrierDelay", "carrier_minutes"),
    ("WeatherDelay", "weather_minutes"),
    ("NASDelay", "nas_minutes"),
    ("SecurityDelay", "security_minutes"),
    ("LateAircraftDelay", "late_aircraft_minutes"),
)

# The four recorded reasons for a cancellation.
CANCELLATION_REASONS = (("A", "Carrier"), ("B", "Weather"), ("C", "National Air System"), ("D", "Security"))
REASON_CODES = tuple(code for code, _ in CANCELLATION_REASONS)


def field_type(name: str) -> T.DataType:
    if name in STRING_FIELDS:
        return T.StringType()
    if name in DECIMAL_FIELDS:
        return T.DoubleType()
    return T.IntegerType()


# A yearly file read as text: all 29 fields are strings.
RAW_RECORD_SCHEMA = T.StructType([T.StructField(f, T.StringType()) for f in FLIGHT_FIELDS])

# The stored flight table: raw record plus delivery columns. ``ingested_at`` is a wall-clock
# timestamp without time zone, as stored, so no result depends on the session time zone.
RAW_FLIGHTS_SCHEMA = T.StructType(
    RAW_RECORD_SCHEMA.fields
    + [T.StructField("source_file", T.StringType()), T.StructField("ingested_at", T.TimestampNTZType())]
)

TYPED_RECORD_SCHEMA = T.StructType([T.StructField(f, field_type(f)) for f in FLIGHT_FIELDS])

TYPED_FLIGHTS_SCHEMA = T.StructType(
    TYPED_RECORD_SCHEMA.fields
    + [T.StructField("source_file", T.StringType()), T.StructField("ingested_at", T.TimestampNTZType())]
)
