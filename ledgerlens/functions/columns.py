"""Column expressions shared by the analyses (all JVM-side, codegen friendly)."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# A product code: five ASCII digits followed by zero or more upper-case letters.
PRODUCT_CODE_PATTERN = r"^[0-9]{5}[A-Z]*\z"
# Business date text written as yyyy-MM-dd.
ISO_DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
# Leading and trailing white space (spaces, tabs, line breaks).
EDGE_SPACE_PATTERN = r"^\s+|\s+$"

MICROS_PER_DAY = 86_400_000_000


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_product_code(code: str | Column) -> Column:
    return col(code).rlike(PRODUCT_CODE_PATTERN)


def starts_with_digit(text: str | Column) -> Column:
    return col(text).rlike("^[0-9]")


def strip_edges(text: str | Column) -> Column:
    """Trim white space of every kind at both ends, keeping inner runs."""
    return F.regexp_replace(col(text), EDGE_SPACE_PATTERN, "")


def parse_iso_date(text: str | Column) -> Column:
    """yyyy-MM-dd text to a date; null for any other shape or an impossible date."""
    c = col(text)
    return F.when(c.rlike(ISO_DATE_PATTERN), F.try_to_date(c, "yyyy-MM-dd"))


def week_start(d: str | Column) -> Column:
    """The Monday on or before a date."""
    c = col(d).cast("date")
    return F.date_sub(c, (F.dayofweek(c) + 5) % 7)


def month_start(d: str | Column) -> Column:
    return F.trunc(col(d).cast("date"), "month")


def is_weekend(d: str | Column) -> Column:
    return F.dayofweek(col(d)).isin(1, 7)


def whole_days_between(start: str | Column, end: str | Column) -> Column:
    """Floor of elapsed 24-hour periods from start to end (negative when end is earlier)."""
    micros = F.timestamp_diff("MICROSECOND", col(start), col(end))
    return ((micros - F.pmod(micros, F.lit(MICROS_PER_DAY))) / F.lit(MICROS_PER_DAY)).cast("int")


def first_match(rules: Sequence[tuple[Column, str]], default: str) -> Column:
    """Ordered conditions; the first true one gives the label (null conditions count as false)."""
    expr = None
    for cond, label in rules:
        c = F.coalesce(cond, F.lit(False))
        expr = F.when(c, F.lit(label)) if expr is None else expr.when(c, F.lit(label))
    return expr.otherwise(F.lit(default))


def map_values(c: str | Column, mapping: dict) -> Column:
    """Recode through a literal dictionary; unmapped values become null."""
    pairs = []
    for k, v in mapping.items():
        pairs += [F.lit(k), F.lit(v)]
    return F.try_element_at(F.create_map(*pairs), col(c))


def money(c: str | Column) -> Column:
    """A money amount held as exact cents for summing."""
    return col(c).cast("decimal(18,2)")


def line_cents(quantity: str | Column, price: str | Column) -> Column:
    """quantity x price rounded to the cent, exact for summing."""
    return (col(quantity) * col(price)).cast("decimal(20,2)")


def moment(value) -> Column:
    """A collected timestamp without zone as a literal; its text does not depend on the driver's time zone."""
    return F.lit(None if value is None else value.isoformat(sep=" ")).cast("timestamp_ntz")


def safe_ratio(num: str | Column, den: str | Column) -> Column:
    """num / den, null when den is 0 or null."""
    return F.try_divide(col(num).cast("double"), col(den).cast("double"))


def first_by_time(ts: str | Column, value: str | Column) -> Column:
    """Aggregate: the value on the earliest row, ties to the smallest value, nulls last.

    Implemented as ``min`` of a struct so it combines map-side like any other
    aggregate.
    """
    v = col(value)
    return F.min(F.struct(col(ts).alias("t"), v.isNull().alias("n"), v.alias("v")))["v"]
