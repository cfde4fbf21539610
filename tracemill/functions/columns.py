"""Column expressions shared by the jobs.

Everything here builds on built-in Spark functions, so it stays inside
whole-stage code generation and never leaves the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Millisecond text used by the flat event log for start and finish times.
MS_TEXT_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSS"

# Characters Python's str.strip() removes by default (Unicode white space).
_WS_CLASS = "[\\s\\x1c-\\x1f\\x85\\xa0\\u1680\\u2000-\\u200a\\u2028\\u2029\\u202f\\u205f\\u3000]"


def ns_to_micros(ns: Column) -> Column:
    """Integral division of nanoseconds by 1000 through decimals, never through double."""
    return F.floor(ns.cast("decimal(20,0)") / F.lit(1000)).cast("long")


def ntz_from_epoch_ns(ns: Column) -> Column:
    """Zone-less timestamp (UTC wall clock) from epoch nanoseconds, truncated to micros.

    Built on a zone-less epoch so the result does not depend on the session
    time zone.
    """
    return F.timestamp_add("MICROSECOND", ns_to_micros(ns),
                          F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"))


def ms_text_from_ns(ns: Column) -> Column:
    """UTC text ``yyyy-MM-dd'T'HH:mm:ss.SSS`` truncated (never rounded) from nanoseconds."""
    return F.date_format(ntz_from_epoch_ns(ns), MS_TEXT_FORMAT)


def parse_ms_text(text: Column) -> Column:
    """Read millisecond text as a zone-less timestamp; NULL when it does not parse."""
    return text.try_cast("timestamp_ntz")


def micros_between(start_ntz: Column, end_ntz: Column) -> Column:
    """Microseconds from one zone-less time to another, independent of the session time zone."""
    return F.timestamp_diff("MICROSECOND", start_ntz, end_ntz)


def py_strip(text: Column) -> Column:
    """Remove surrounding white space as Python's ``str.strip()`` does (tabs too)."""
    return F.regexp_replace(text, f"^{_WS_CLASS}+|{_WS_CLASS}+$", "")


def nullif_empty(text: Column) -> Column:
    return F.when(text == F.lit(""), F.lit(None).cast("string")).otherwise(text)


def parse_order_ref(ref: Column) -> Column:
    """Order reference as typed by an agent (``ORD0042``, `` ord42 ``) to an integer id.

    Upper-cases, removes every ``ORD``, drops surrounding white space and reads
    the rest as a base-10 integer with an optional sign; NULL otherwise.
    """
    rest = py_strip(F.replace(F.upper(ref), F.lit("ORD"), F.lit("")))
    return F.when(rest.rlike("^[+-]?[0-9]+$"), rest.try_cast("long"))


def display_order_id(order_id: Column) -> Column:
    """``ORD`` plus the id zero-padded to at least four digits."""
    return F.when(order_id.isNotNull(), F.format_string("ORD%04d", order_id))


def iso_micro_text(ts_ntz: Column) -> Column:
    """ISO text of a zone-less time: seconds, plus a six-digit fraction when not whole."""
    base = F.date_format(ts_ntz, "yyyy-MM-dd'T'HH:mm:ss")
    frac = F.date_format(ts_ntz, "SSSSSS")
    return F.when(frac == F.lit("000000"), base).otherwise(F.concat(base, F.lit("."), frac))


def whole_json(text: str) -> str:
    """SQL for the text if all of it is one JSON value, else NULL; Spark's parsers ignore what follows the first value."""
    return f"""case when get_json_object(concat('{{"value":', {text}, ',"end":1}}'), '$.end') = '1' then {text} end"""
