"""Column expressions shared by the operators (all JVM-side built-ins)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from funnelchain.config import ADD_TO_CART, EVENT_STATES, PURCHASE, VIEW

STATE_PRIORITY = {VIEW: 0, ADD_TO_CART: 1, PURCHASE: 2}


def col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def event_state(event) -> Column:
    """Funnel state of a raw event word: lower-cased, not trimmed; null if unknown."""
    low = F.lower(col(event))
    expr = None
    for word, state in EVENT_STATES:
        expr = (F.when if expr is None else expr.when)(low == F.lit(word), F.lit(state))
    return expr


def state_priority(state) -> Column:
    """Tie-break rank of an observed state (view, cart, purchase)."""
    s = col(state)
    return (
        F.when(s == VIEW, F.lit(0))
        .when(s == ADD_TO_CART, F.lit(1))
        .when(s == PURCHASE, F.lit(2))
    )


def whole_number(text) -> Column:
    """Parse text as a whole number (12, 12.0, 1e3, ' 12'); null otherwise.

    The digits of the text decide, not a rounded number: those behind the
    decimal point, moved by the exponent, must all be zero.
    """
    t = F.btrim(col(text), F.lit(" \t\n\r"))
    form = r"^([+-]?)([0-9]*)\.?([0-9]*)(?:[eE]([+-]?[0-9]{1,3}))?$"
    part = lambda i: F.regexp_extract(t, form, i)
    whole, fraction = part(2), part(3)
    digits = F.concat(whole, fraction)
    # digits before the point once the exponent has moved it; more than 40 zeros can be no bigint
    point = F.length(whole) + F.coalesce(part(4).try_cast("int"), F.lit(0))
    before = F.when(point > 0, F.rpad(F.substring(digits, F.lit(1), point), F.least(point, F.lit(60)), "0")).otherwise("0")
    behind = F.when(point > 0, F.substring(digits, point + 1, F.length(digits))).otherwise(digits)
    number = F.concat(part(1), before).try_cast("decimal(38,0)").try_cast("bigint")
    parsed = F.when(t.rlike(form) & (F.length(digits) > 0) & ~behind.rlike("[1-9]"), number)
    # nearly all values are plain digits, which need none of the above
    return F.when(t.rlike("^[0-9]{1,18}$"), t.try_cast("bigint")).otherwise(parsed)


def micros(ts) -> Column:
    return F.unix_micros(col(ts))


def parse_utc_text(text) -> Column:
    """Parse a time text with or without fraction, with +00:00, Z or no offset, as UTC."""
    t = F.regexp_replace(F.trim(col(text)), "Z$", "+00:00")
    # without an offset the session's time zone would decide
    t = F.when(t.rlike("[+-][0-9]{2}:[0-9]{2}$"), t).otherwise(F.concat(t, F.lit("+00:00")))
    fraction = "[.SSSSSS][.SSSSS][.SSSS][.SSS][.SS][.S]XXX"
    return F.coalesce(
        F.try_to_timestamp(t, F.lit(f"yyyy-MM-dd HH:mm:ss{fraction}")),
        F.try_to_timestamp(t, F.lit(f"yyyy-MM-dd'T'HH:mm:ss{fraction}")),
    )


def fail_when(condition: Column, message: Column | str, value: Column | None = None) -> Column:
    """A column that raises a runtime error on rows where condition holds.

    Used to stop a job from inside the plan, without collecting anything.
    """
    msg = F.lit(message) if isinstance(message, str) else message
    return F.when(condition, F.raise_error(msg)).otherwise(value if value is not None else F.lit(None))
