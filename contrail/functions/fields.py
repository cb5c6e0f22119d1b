"""Column expressions that validate and type the text fields of flight records.

Everything here is a built-in Spark expression, so it runs inside whole-stage
code generation and is pushed into scans where Spark can.

Validity rules:

- an integer is, once trimmed of spaces, an optional sign and digits within
  32-bit range;
- a decimal (taxi minutes) is, once trimmed, an optional sign, digits and an
  optional fraction, and finite;
- a metric number additionally allows an exponent ("1.6777216E7");
- the literal ``NA`` marks a missing value.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from contrail.schema import DECIMAL_FIELDS

# Java's "$" also matches before a final line break, so patterns end with "\z".
DECIMAL_PATTERN = r"^[+-]?[0-9]+(\.[0-9]+)?\z"
NUMBER_PATTERN = r"^[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?\z"
MISSING = "NA"

_MAX_DOUBLE = 1.7976931348623157e308


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _trim_spaces(c: Column | str) -> Column:
    # Spark's trim removes the space character only; tabs stay and fail the pattern.
    return F.trim(_col(c))


def _no_edge_whitespace(t: Column) -> Column:
    # Byte order puts every control and white-space character of ASCII at or below ' '.
    # The cast also strips DEL, the one control character above it.
    first, last = F.substring(t, 1, 1), F.substring(t, -1, 1)
    return (first > F.lit(" ")) & (last > F.lit(" ")) & (first != F.lit("\x7f")) & (last != F.lit("\x7f"))


def parse_int(c: Column | str) -> Column:
    """The field as INT when it is a valid integer, else null (NA, empty, junk, overflow).

    Spark's ANSI ``try_cast`` to INT accepts exactly an optional sign and
    digits within range, after stripping surrounding white space of any
    kind; the edge test then rejects text whose white space was not all
    plain spaces (a tab or line break). This avoids a regular expression,
    which would copy every value into a Java string.
    """
    t = _trim_spaces(c)
    return F.when(_no_edge_whitespace(t), t.try_cast("int"))


def _finite(d: Column) -> Column:
    return F.when(d.between(-_MAX_DOUBLE, _MAX_DOUBLE), d)


def parse_decimal(c: Column | str) -> Column:
    """The field as DOUBLE when it is a valid finite decimal, else null."""
    t = _trim_spaces(c)
    return _finite(F.when(t.rlike(DECIMAL_PATTERN), t.try_cast("double")))


def parse_number(c: Column | str) -> Column:
    """A finite decimal that may carry an exponent, as DOUBLE; NaN, Infinity and junk give null."""
    t = _trim_spaces(c)
    return _finite(F.when(t.rlike(NUMBER_PATTERN), t.try_cast("double")))


def parse_field(name: str, c: Column | str | None = None) -> Column:
    """Typed value of a numeric record field, null when missing or malformed."""
    src = _col(c if c is not None else name)
    return parse_decimal(src) if name in DECIMAL_FIELDS else parse_int(src)


def is_missing(c: Column | str) -> Column:
    return _col(c) == F.lit(MISSING)


def field_is_valid(name: str, c: Column | str | None = None) -> Column:
    """True when a numeric field is 'NA' or parses; null, empty and junk are malformed."""
    src = _col(c if c is not None else name)
    return F.coalesce(is_missing(src) | parse_field(name, src).isNotNull(), F.lit(False))


def typed_field(name: str, c: Column | str | None = None) -> Column:
    """Typed value of a numeric field: 'NA' and malformed text both give null."""
    src = _col(c if c is not None else name)
    return F.when(~is_missing(src), parse_field(name, src))


def cast_checked_field(name: str, c: Column | str | None = None) -> Column:
    """Typed value of a numeric field already known to be 'NA' or valid: a plain cast, no re-checking.

    Only for rows that passed ``field_is_valid``; for such text the cast gives
    exactly what ``typed_field`` gives, at a fraction of the cost.
    """
    src = _col(c if c is not None else name)
    target = "double" if name in DECIMAL_FIELDS else "int"
    return F.when(~is_missing(src), _trim_spaces(src).try_cast(target))


def not_header(year: Column | str = "Year") -> Column:
    """False only for header lines, whose Year field is exactly 'Year'."""
    return ~_col(year).eqNullSafe("Year")


def file_year(source: Column | str = "source_file") -> Column:
    """The year of the yearly file a row came from: the number before '.csv'."""
    return F.regexp_extract(_col(source), r"([0-9]+)\.csv", 1).try_cast("int")


def cancelled_flag(c: Column | str = "Cancelled") -> Column:
    """1 when cancelled ('NA' or a valid integer other than 0), 0 when a valid 0, null when malformed."""
    src = _col(c)
    v = parse_int(src)
    return F.when(is_missing(src), F.lit(1)).when(v.isNotNull(), (v != 0).cast("int"))


def cancellation_code(c: Column | str = "CancellationCode") -> Column:
    """The code verbatim, a null code counting as ''."""
    return F.coalesce(_col(c), F.lit(""))


def on_time_flag(arr: Column, dep: Column, threshold: int = 15) -> Column:
    """1 when both delays are at most the threshold; callers filter out unknown delays first."""
    return ((arr <= threshold) & (dep <= threshold)).cast("int")


def flight_date(year: Column | str = "Year", month: Column | str = "Month", day: Column | str = "DayofMonth") -> Column:
    """The calendar date of the flight, or null when the fields do not form a real date."""
    y = parse_int(year)
    ts = F.try_make_timestamp_ntz(y, parse_int(month), parse_int(day), F.lit(0), F.lit(0), F.lit(0))
    return F.when(y.between(1, 9999), ts.cast("date"))


def typed_once(rows: DataFrame, *columns: Column) -> DataFrame:
    """``rows.select(*columns)``, each column worked out once a row however often later steps use it.

    Spark copies a selected expression into every later filter and expression
    that uses it, but never the output of a generator.
    """
    return rows.select(F.inline(F.array(F.struct(*columns))))


__all__ = [
    "typed_once",
    "parse_int",
    "parse_decimal",
    "parse_number",
    "parse_field",
    "field_is_valid",
    "typed_field",
    "not_header",
    "file_year",
    "cancelled_flag",
    "cancellation_code",
    "on_time_flag",
    "flight_date",
]
