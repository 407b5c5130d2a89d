"""Scalar and aggregate column helpers used across the load and analytics jobs."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Raw time text must be exactly this shape; anything else is treated as unparseable.
TIMESTAMP_TEXT = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}$"


def _c(col) -> Column:
    return F.col(col) if isinstance(col, str) else col


def parse_utc_timestamp(col) -> Column:
    """Parse ``yyyy-MM-dd HH:mm:ss`` text as UTC; other text, empty or invalid dates give NULL.

    The zone is appended to the text, so the result does not depend on the session zone.
    """
    c = _c(col)
    parsed = F.try_to_timestamp(F.concat(c, F.lit("Z")), F.lit("yyyy-MM-dd HH:mm:ssX"))
    return F.when(c.rlike(TIMESTAMP_TEXT), parsed)


def pad_zip(col) -> Column:
    """Trim a zip prefix and left-pad it with zeros to five characters (longer ones stay)."""
    t = F.trim(_c(col))
    return F.when(F.length(t) < 5, F.lpad(t, 5, "0")).otherwise(t)


def stable_id(entity: str, *keys) -> Column:
    """A UUID-shaped id derived from the entity name and its natural key.

    The same key gives the same id on every run, so reloads and reruns agree and
    conflict checks by id work across runs.
    """
    parts = [F.lit(entity)] + [F.coalesce(_c(k).cast("string"), F.lit("\u0000")) for k in keys]
    h = F.md5(F.concat_ws("\u001f", *parts))
    return F.concat_ws(
        "-",
        F.substring(h, 1, 8),
        F.substring(h, 9, 4),
        F.substring(h, 13, 4),
        F.substring(h, 17, 4),
        F.substring(h, 21, 12),
    )


def first_by_order(value, order) -> Column:
    """Aggregate: the value from the row with the least ``order``.

    A declarative aggregate, so Spark combines it map-side before the shuffle and a hot
    key never lands whole in one task.
    """
    return F.min_by(_c(value), _c(order))


def round_half_away(numerator, denominator, scale: int, precision: int) -> Column:
    """Round numerator/denominator half away from zero to ``scale`` decimals, exactly.

    Both inputs are integral and the denominator is positive. The rounded value is
    floor((2*|n|*10^scale + d) / (2*d)), computed with an exact remainder, so no
    intermediate decimal division can round twice.
    """
    num = _c(numerator).cast("decimal(38,0)")
    den = _c(denominator).cast("decimal(38,0)")
    mag = (F.abs(num) * F.lit(2 * 10**scale) + den).cast("decimal(38,0)")
    div = (den * F.lit(2)).cast("decimal(38,0)")
    units = ((mag - mag % div) / div).cast("decimal(38,0)")
    signed = F.when(num < 0, -units).otherwise(units)
    return (signed / F.lit(10**scale)).cast(f"decimal({precision},{scale})")


def round_half_even_exact(col, scale: int) -> Column:
    """Round a double half to even on its exact binary value (2.675 gives 2.67, 4.125 gives 4.12).

    ``format_number`` rounds the exact binary value half to even; ``bround`` rounds the
    shortest decimal text instead, which differs on values such as 2.675.
    """
    c = _c(col)
    return F.regexp_replace(F.format_number(c, scale), ",", "").cast("double")
