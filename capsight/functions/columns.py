"""Reusable Column expressions.

Everything here composes built-in functions, so it stays inside whole-stage
code generation; nothing calls back into Python per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from capsight.config import NON_HUMAN

GIB = float(1 << 30)


def col_(c: "Column | str") -> Column:
    return F.col(c) if isinstance(c, str) else c


def micros(c: "Column | str") -> Column:
    """Epoch microseconds of a timestamp column."""
    return F.unix_micros(col_(c))


def from_micros(c: Column) -> Column:
    return F.timestamp_micros(c)


def floor_to(us: Column, size_us: int) -> Column:
    """Largest multiple of ``size_us`` not above ``us`` (epoch aligned)."""
    return us - F.pmod(us, F.lit(size_us))


def bucket_bounds(ts: "Column | str", size_us: int) -> tuple[Column, Column]:
    """Half-open epoch-aligned bucket ``[start, end)`` holding ``ts``."""
    start = floor_to(micros(ts), size_us)
    return from_micros(start), from_micros(start + F.lit(size_us))


def utc_date(ts: "Column | str") -> Column:
    """UTC calendar day of a timestamp, independent of the session zone."""
    return F.date_from_unix_date(F.floor(micros(ts) / F.lit(86_400_000_000)).cast("int"))


def user_group(user: "Column | str", human_user: str) -> Column:
    """The interactive account keeps its name; every other account is pooled."""
    return F.when(col_(user) == F.lit(human_user), F.lit(human_user)).otherwise(F.lit(NON_HUMAN))


# Literal masking for query fingerprints, applied in this order.
# Possessive throughout: a backtracking group would need stack space for every list element.
QUOTED_STRING = r"(?:'[^']*+')++"
FREE_NUMBER = r"(?<![A-Za-z0-9_])[0-9]+"
PLACEHOLDER_LIST = r"\?(?:\s*+,\s*+\?)++"
WHITESPACE_RUN = r"[ \t\r\n]+"


def fingerprint(query: "Column | str") -> Column:
    """Mask literals so queries differing only in constants share one shape."""
    q = F.regexp_replace(col_(query), QUOTED_STRING, "?")
    q = F.regexp_replace(q, FREE_NUMBER, "?")
    q = F.regexp_replace(q, PLACEHOLDER_LIST, "?..")
    q = F.regexp_replace(q, WHITESPACE_RUN, " ")
    return F.trim(q)


def truncate2(x: Column) -> Column:
    """Truncate a non-negative double to two decimals as ``decimal(9,2)``.

    Going through ``decimal(24,9)`` keeps 1.15 at 1.15, where ``floor(x*100)``
    would give 1.14.  A value too large for the type is null.
    """
    return F.floor(x.try_cast("decimal(24,9)"), F.lit(2)).try_cast("decimal(9,2)")


def at_least(x: Column, floor: float) -> Column:
    """``x`` clamped from below; a missing value stays missing."""
    return F.when(x.isNotNull(), F.greatest(x, F.lit(float(floor))))


def strip_port(instance: "Column | str") -> Column:
    """Drop one trailing ``:digits`` from an address; inner IPv6 colons stay."""
    return F.regexp_replace(col_(instance), r":[0-9]+$", "")


def without_name(labels: "Column | str") -> Column:
    """Label map minus the ``__name__`` key."""
    return F.map_filter(col_(labels), lambda k, v: k != F.lit("__name__"))


def series_key(labels: "Column | str") -> Column:
    """Sorted ``(key, value)`` entries: a hashable, orderable series identity.

    Maps cannot be join, window or distinct keys in Spark; this array can.
    """
    return F.array_sort(F.map_entries(without_name(labels)))


def label(labels: "Column | str", key: str) -> Column:
    """A label's value, or '' when the label is missing."""
    return F.coalesce(F.try_element_at(col_(labels), F.lit(key)), F.lit(""))


def has_label(labels: "Column | str", key: str) -> Column:
    return F.array_contains(F.map_keys(col_(labels)), F.lit(key))


def display_key(labels: "Column | str") -> Column:
    """Short, readable series name from its most telling labels."""
    m = without_name(labels)

    def kv(k: str) -> Column:
        return F.concat(F.lit(f"{k}="), F.coalesce(m[k], F.lit("")))

    entries = F.array_sort(F.map_entries(m))
    joined = F.array_join(
        F.transform(entries, lambda e: F.concat(e["key"], F.lit("="), F.coalesce(e["value"], F.lit("")))),
        ",",
    )
    expr = F.when(has_label(m, "instance") & has_label(m, "device"),
                  F.concat_ws(" ", kv("instance"), kv("device")))
    expr = expr.when(has_label(m, "pod") & has_label(m, "device"), F.concat_ws(" ", kv("pod"), kv("device")))
    for k in ("instance", "pod", "host", "device", "table", "name"):
        expr = expr.when(has_label(m, k), kv(k))
    return expr.when(F.size(m) > 0, joined).otherwise(F.lit("all"))


def anchored(pattern: str) -> str:
    """Whole-value form of a label pattern."""
    return f"^(?:{pattern})$"
