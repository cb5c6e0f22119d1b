"""A flight table whose files each cover a small part of the dates, origins and destinations.

A table sorted by date answers a question about one airport only by reading
every file. Here rows lie along a space-filling curve over all three columns, so a
filter on any of them skips most files through the smallest and largest values
that Parquet keeps.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StructField, StructType

from contrail.functions.fields import flight_date, not_header
from contrail.functions.sqltext import NOT_HEADER, date_of
from contrail.schema import RAW_FLIGHTS_SCHEMA

#: Each column is cut into 2 ** BITS ranges of about as many rows.
BITS = 4

FLIGHTS_CLUSTERED_SQL = f"""
SELECT {", ".join(RAW_FLIGHTS_SCHEMA.fieldNames())}, {date_of("Year", "Month", "DayofMonth")} AS flight_date
FROM flights WHERE {NOT_HEADER}"""


def code_order(code: str) -> Column:
    """A number that orders codes by their first four characters."""
    letters = [F.least(F.ascii(F.substring(code, i, 1)), F.lit(255)) * F.lit(256 ** (4 - i)).cast("long") for i in range(1, 5)]
    return sum(letters[1:], letters[0])


def curve_position(ranges: list[Column]) -> Column:
    """The place on the Gray-code curve, whose neighbouring places differ in one bit of one range number.

    The bits of all range numbers in turn, highest first, are a Gray code; its rank is the exclusive or of each bit
    with all higher ones.
    """
    position, above = F.lit(0), F.lit(0)
    for bit in reversed(range(BITS)):
        for number in ranges:
            above = above.bitwiseXOR(F.shiftright(number, bit).bitwiseAND(F.lit(1)))
            position = position * 2 + above
    return position


def write_clustered(flights: DataFrame, path: str, files: int) -> None:
    """Write the flights without header lines, and their ``flight_date``, in about ``files`` files along the curve.

    One scan finds where each column's ranges begin, a few dozen numbers in
    all. Rows of one place on the curve are ordered by further columns, so a
    busy route is split over files as well. Rows without a date or code lie in
    the first range. An existing ``path`` is an error.
    """
    rows = flights.where(not_header()).select(*RAW_FLIGHTS_SCHEMA.fieldNames(), flight_date().alias("flight_date"))
    # Columns of their own, so that each is worked out once for a row.
    rows = rows.withColumns({"_date": F.unix_date("flight_date").cast("long"), "_origin": code_order("Origin"), "_dest": code_order("Dest")})
    orders = ["_date", "_origin", "_dest"]
    shares = [i / 2**BITS for i in range(1, 2**BITS)]
    starts = rows.agg(*(F.percentile_approx(order, shares, 1000) for order in orders)).first()
    ranges = {}
    for order, found in zip(orders, starts, strict=True):
        above = [F.coalesce((F.col(order) > start).cast("int"), F.lit(0)) for start in found or []]
        ranges[order] = sum(above, F.lit(0))
    placed = rows.withColumns(ranges).withColumn("_position", curve_position([F.col(order) for order in orders]))
    curve = ["_position", "flight_date", "Origin", "Dest", "FlightNum", "TailNum", "DepTime"]
    placed.repartitionByRange(files, *curve).sortWithinPartitions(*curve).drop("_position", *orders).write.mode("errorifexists").parquet(path)


def read_clustered(spark: SparkSession, path: str) -> DataFrame:
    """The table that ``write_clustered`` wrote."""
    return spark.read.schema(StructType([*RAW_FLIGHTS_SCHEMA, StructField("flight_date", DateType())])).parquet(path)
