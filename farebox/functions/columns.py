"""Column expressions shared by the jobs. All are built-in Spark expressions, so they stay
inside whole-stage code generation and never cross into Python."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

NULL_TOKEN = "\u0000null"

# Vendor codes of the trip records and the company names they stand for.
VENDOR_NAMES = {1: "Creative Mobile Technologies", 2: "VeriFone Inc.", 4: "Unknown/Other"}

EARTH_RADIUS_MILES = 3961.0


def col_of(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def row_hash(cols: Sequence[str | Column], sep: str = "|", as_bytes: bool = False) -> Column:
    """MD5 over the text of ``cols``; NULL hashes as a token no value can take.

    Equal inputs give equal hashes; a separator keeps (1, 23) and (12, 3) apart.
    """
    parts = [F.coalesce(col_of(c).cast("string"), F.lit(NULL_TOKEN)) for c in cols]
    digest = F.md5(F.concat_ws(sep, *parts))
    return F.unhex(digest) if as_bytes else digest


def surrogate_key(cols: Sequence[str | Column]) -> Column:
    """Stable text key of a tuple of columns (a hashed composite key)."""
    return row_hash(cols, sep="-")


def safe_cast(c: str | Column, data_type: str, strict: bool = False) -> Column:
    """NULL when the value does not convert; ``strict`` raises instead (ANSI cast)."""
    return col_of(c).cast(data_type) if strict else col_of(c).try_cast(data_type)


def map_codes(c: str | Column, mapping: Mapping, default=None) -> Column:
    """Translate codes through a small literal mapping; unknown codes give ``default``."""
    c = col_of(c)
    expr = None
    for code, label in mapping.items():
        expr = F.when(c == F.lit(code), F.lit(label)) if expr is None else expr.when(c == F.lit(code), F.lit(label))
    return expr.otherwise(F.lit(default)) if expr is not None else F.lit(default)


def minutes_crossed(start: str | Column, end: str | Column) -> Column:
    """Minute boundaries crossed between two times: 00:00:59 -> 00:01:01 is 1."""
    return F.timestamp_diff("MINUTE", F.date_trunc("minute", col_of(start)), F.date_trunc("minute", col_of(end)))


def elapsed(start: str | Column, end: str | Column, unit: str = "hours") -> Column:
    """Elapsed time as a double in seconds, minutes or hours (microsecond precision)."""
    micros = F.unix_micros(col_of(end).cast("timestamp")) - F.unix_micros(col_of(start).cast("timestamp"))
    scale = {"seconds": 1e6, "minutes": 6e7, "hours": 3.6e9}[unit]
    return micros.cast("double") / F.lit(scale)


def month_start(ts: str | Column) -> Column:
    """First instant of the month, keeping the wall-clock (NTZ) type."""
    return F.date_trunc("month", col_of(ts)).cast("timestamp_ntz")


def hour_start(ts: str | Column) -> Column:
    return F.date_trunc("hour", col_of(ts)).cast("timestamp_ntz")


def epoch_millis_to_ts(c: str | Column) -> Column:
    """Epoch milliseconds to an instant (``timestamp``)."""
    return F.timestamp_millis(col_of(c).cast("long"))


def wallclock_micros(c: str | Column) -> Column:
    """Microseconds from 1970 to a wall-clock time read as UTC, whatever the session's zone."""
    c = col_of(c)
    days = F.datediff(c.cast("date"), F.lit("1970-01-01").cast("date")).cast("long")
    seconds = days * 86_400 + F.hour(c) * 3600 + F.minute(c) * 60
    return seconds * 1_000_000 + (F.date_part(F.lit("SECOND"), c) * 1_000_000).cast("long")


def parse_wallclock(c: str | Column, pattern: str = "yyyy-MM-dd HH:mm:ss") -> Column:
    """Parse text into a wall-clock timestamp; text that names no real instant gives NULL."""
    text = F.trim(col_of(c))
    parsed = F.try_to_timestamp(text, F.lit(pattern)).cast("timestamp_ntz")
    # Round-tripping rejects lenient parses such as day 30 of February.
    return F.when(F.date_format(parsed, pattern) == text, parsed)


def integer_text(c: str | Column) -> Column:
    """True when text is an optional minus sign followed by digits."""
    return col_of(c).rlike(r"^-?[0-9]+$")


def parse_integer(c: str | Column, data_type: str = "bigint") -> Column:
    """Integer text to a number; anything else (including '1.0' or ' 1') gives NULL."""
    c = col_of(c)
    return F.when(integer_text(c), c.try_cast(data_type))


def parse_double(c: str | Column) -> Column:
    """Decimal or scientific text to double; 'NaN' stays NaN; empty or junk gives NULL."""
    c = col_of(c)
    ok = c.rlike(r"^\s*[-+]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][-+]?[0-9]+)?\s*$") | (F.trim(c) == F.lit("NaN"))
    return F.when(ok, F.trim(c).try_cast("double"))


def last_token(c: str | Column, sep: str = ",") -> Column:
    """Text after the last separator, trimmed; the whole trimmed text when there is none."""
    return F.trim(F.element_at(F.split(col_of(c), sep, -1), -1))


def valid_phone(c: str | Column, min_digits: int = 10) -> Column:
    """At least ``min_digits`` digits anywhere in the text."""
    return F.regexp_count(col_of(c), F.lit(r"\p{Nd}")) >= F.lit(min_digits)


def safe_divide(a: str | Column, b: str | Column) -> Column:
    """Division that gives NULL on a zero or NULL divisor."""
    return F.try_divide(col_of(a), F.nullif(col_of(b), F.lit(0)))


def sum_nulls_as_zero(*cols: str | Column) -> Column:
    total = F.lit(0.0)
    for c in cols:
        total = total + F.coalesce(col_of(c), F.lit(0.0))
    return total


def haversine_miles(lat1, lon1, lat2, lon2, radius: float = EARTH_RADIUS_MILES) -> Column:
    """Great-circle distance on a sphere, inputs in degrees; NULL when any coordinate is."""
    la1, lo1, la2, lo2 = (F.radians(col_of(x)) for x in (lat1, lon1, lat2, lon2))
    a = F.pow(F.sin((la2 - la1) / 2), 2) + F.cos(la1) * F.cos(la2) * F.pow(F.sin((lo2 - lo1) / 2), 2)
    return F.when(a.isNotNull(), F.lit(2 * radius) * F.asin(F.least(F.lit(1.0), F.sqrt(a))))


def url_host(c: str | Column) -> Column:
    """Authority of a URL without user info or port; NULL when it does not parse."""
    return F.try_parse_url(col_of(c), F.lit("HOST"))


def url_path(c: str | Column) -> Column:
    return F.nullif(F.try_parse_url(col_of(c), F.lit("PATH")), F.lit(""))


def url_param(c: str | Column, key: str) -> Column:
    """First value of query parameter ``key``, not decoded."""
    return F.try_parse_url(col_of(c), F.lit("QUERY"), F.lit(key))


def base_id(c: str | Column) -> Column:
    """Short id of a dispatching base licence: drop the first character, read the rest as n,
    prefix 's/' when n % 7 == 0, 'a/' when n % 3 == 0, else 'e/', then n as >= 3 hex digits."""
    rest = F.trim(F.substring(col_of(c), 2, 1 << 30))
    n = F.when(rest.rlike(r"^[-+]?[0-9]+$"), rest.try_cast("bigint"))
    prefix = (
        F.when(F.pmod(n, F.lit(7)) == 0, F.lit("s/"))
        .when(F.pmod(n, F.lit(3)) == 0, F.lit("a/"))
        .otherwise(F.lit("e/"))
    )
    digits = F.when(n < 0, F.concat(F.lit("-"), F.format_string("%02x", -n))).otherwise(F.format_string("%03x", n))
    return F.when(n.isNotNull(), F.concat(prefix, digits))


def round_half_up(c: str | Column, places: int = 2) -> Column:
    """Round half away from zero at ``places`` decimals (Spark's ``round`` on decimals)."""
    return F.round(col_of(c).cast("decimal(38,10)"), places).cast("double")
