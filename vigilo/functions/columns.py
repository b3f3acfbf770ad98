"""Column-level rules of the data model.

Each function returns a ``Column`` built from Spark's JVM-side functions,
so it stays inside whole-stage code generation and can be pushed or pruned
by Catalyst.  Raw text enums are compared on ``lower(trim(x))``; the zero
"has not happened" time is NULL.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

__all__ = [
    "col_of", "norm", "ts_lit", "day_lit", "business_day", "shift_hours", "whole_minutes", "whole_hours",
    "seconds_between", "isp_label", "country_label", "CAS_BRANDS", "cas_brand", "is_cas", "is_us",
    "match_status", "match_type", "percent_of", "url_host", "display_domain", "no_file", "safe_div",
    "sentence_case", "strip_line_breaks",
]

# Alert-programme (CAS) ISP brands, matched as substrings of the ISP label, in priority order.
CAS_BRANDS = ["northwire", "bluepeak", "ridgeline", "coastal fiber", "skyreach"]


def col_of(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def norm(c: str | Column) -> Column:
    """Case- and space-insensitive form of a raw text value."""
    return F.lower(F.trim(col_of(c)))


def ts_lit(text: str) -> Column:
    """A ``timestamp_ntz`` literal; comparisons with it are pushed to Parquet."""
    return F.lit(text).cast("timestamp_ntz")


def day_lit(text: str) -> Column:
    return F.lit(text).cast("date")


def shift_hours(c: str | Column, hours: int) -> Column:
    """Move a timestamp by a fixed number of hours (no daylight saving)."""
    return col_of(c) + F.make_dt_interval(F.lit(0), F.lit(hours))


def business_day(c: str | Column, offset_hours: int = 8) -> Column:
    """Business day of a UTC time: the date of ``t - offset_hours``."""
    return F.to_date(shift_hours(c, -offset_hours))


def whole_minutes(start: str | Column, end: str | Column) -> Column:
    """Minutes from start to end, truncated toward zero per row."""
    return F.timestamp_diff("MINUTE", col_of(start), col_of(end))


def whole_hours(start: str | Column, end: str | Column) -> Column:
    return F.timestamp_diff("HOUR", col_of(start), col_of(end))


def seconds_between(start: str | Column, end: str | Column) -> Column:
    """Exact (fractional) seconds between two timestamps."""
    return F.timestamp_diff("MICROSECOND", col_of(start), col_of(end)) / F.lit(1_000_000.0)


def isp_label(c: str | Column = "isp") -> Column:
    """ISP name as reported: lower-cased, trimmed, without a trailing ' llc'; 'unknown' if missing."""
    return F.coalesce(F.regexp_replace(norm(c), r" llc$", ""), F.lit("unknown"))


def country_label(c: str | Column = "country_code") -> Column:
    return F.coalesce(F.upper(F.trim(col_of(c))), F.lit("unknown"))


def is_us(country: str | Column = "country_code") -> Column:
    return F.coalesce(F.upper(F.trim(col_of(country))) == F.lit("US"), F.lit(False))


def cas_brand(label: Column) -> Column:
    """The first CAS brand contained in an ISP label, or NULL."""
    expr = None
    for brand in CAS_BRANDS:
        expr = (F.when(label.contains(brand), F.lit(brand)) if expr is None
                else expr.when(label.contains(brand), F.lit(brand)))
    return expr


def is_cas(country: str | Column = "country_code", isp: str | Column = "isp") -> Column:
    """A US sighting whose ISP belongs to the alert programme."""
    return is_us(country) & cas_brand(F.coalesce(norm(isp), F.lit(""))).isNotNull()


def no_file(c: str | Column = "file_id") -> Column:
    """``file_id`` 0 or NULL means the match has no file."""
    return col_of(c).isNull() | (col_of(c) == 0)


def match_status(removed_at="removed_at", notice_count="notice_count", queued="queued", rule_applied="rule_applied") -> Column:
    """Enforcement status, first hit wins."""
    return (F.when(col_of(removed_at).isNotNull(), F.lit("removed"))
            .when((col_of(notice_count) == 0) & ~F.coalesce(col_of(queued), F.lit(False)), F.lit("active"))
            .when(col_of(notice_count) > 0, F.lit("sent"))
            .when(F.coalesce(col_of(queued), F.lit(False)), F.lit("queued"))
            .when(F.coalesce(col_of(rule_applied), F.lit(False)), F.lit("filtered"))
            .otherwise(F.lit("")))


def match_type(video="video_seconds", audio="audio_seconds") -> Column:
    v, a = col_of(video) > 0, col_of(audio) > 0
    return (F.when(v & a, F.lit("both")).when(v, F.lit("video")).when(a, F.lit("audio"))
            .otherwise(F.lit("unverified")))


def safe_div(num: Column, den: Column) -> Column:
    """Division that yields NULL on a zero or NULL denominator."""
    return F.try_divide(num.cast("double"), den.cast("double"))


def percent_of(part: str | Column, whole: str | Column) -> Column:
    return safe_div(F.lit(100.0) * col_of(part), col_of(whole))


def url_host(c: str | Column = "url") -> Column:
    """Text after '://' (the whole url when absent) up to the first '/', port kept."""
    u = col_of(c)
    at = F.instr(u, "://")
    rest = F.when(at > 0, F.substr(u, at + F.lit(3))).otherwise(u)
    return F.substring_index(rest, "/", 1)


def display_domain(host: Column) -> Column:
    """Labels 2 and 3 of the host (port removed) when it has three or more labels."""
    bare = F.substring_index(host, ":", 1)
    parts = F.split(bare, r"\.")
    return F.when(F.size(parts) >= 3, F.concat_ws(".", F.get(parts, 1), F.get(parts, 2))).otherwise(bare)


def sentence_case(c: str | Column) -> Column:
    x = col_of(c)
    return F.concat(F.upper(F.substr(x, F.lit(1), F.lit(1))), F.lower(F.substr(x, F.lit(2))))


def strip_line_breaks(c: str | Column) -> Column:
    """Each carriage return and line feed becomes a single space."""
    return F.regexp_replace(col_of(c), r"[\r\n]", " ")
