"""Column helpers built only from Spark's own functions, so they stay inside
whole-stage code generation."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# Fixed local-time offsets in hours.  Orders are stored in UTC and moved to the
# market's wall clock; stock snapshots of `sa` are stored one hour ahead of the
# wall clock the forecast uses.
ORDER_OFFSETS = {"ae": 4, "sa": 3}
SNAPSHOT_OFFSETS = {"ae": 0, "sa": -1}


def round_half_away(col: Column | str, digits: int = 0) -> Column:
    """Round half away from zero, robust to binary noise in doubles.

    ``sign(x)·floor(|x|·10^d + 0.5 + 1e-9)/10^d``: a sum such as 2.345 stored as
    2.34499999... still rounds to 2.35, as the decimal value would.
    """
    c = F.col(col) if isinstance(col, str) else col
    scale = float(10 ** digits)
    return (F.signum(c) * F.floor(F.abs(c) * F.lit(scale) + F.lit(0.5 + 1e-9)) / F.lit(scale)).cast("double")


def ntz(value) -> Column:
    """A wall-clock timestamp literal (``timestamp_ntz``) from a date or datetime,
    independent of the session and process time zones."""
    if not isinstance(value, dt.datetime):
        value = dt.datetime.combine(value, dt.time())
    return F.lit(value.strftime("%Y-%m-%d %H:%M:%S.%f")).cast("timestamp_ntz")


def safe_div(num: Column, den: Column) -> Column:
    """Division that is NULL when the divisor is 0 or NULL."""
    return F.when(den != 0, num / den)


def add_hours(ts: Column, hours: Column | int) -> Column:
    """Shift a timestamp by a whole number of hours."""
    h = hours if isinstance(hours, Column) else F.lit(hours)
    return F.timestamp_add("HOUR", h, ts)


def local_time(ts: Column, country: Column, offsets: dict[str, int]) -> Column:
    """Wall-clock time of ``ts`` for its market; NULL for markets without an offset."""
    expr = None
    for code, hours in offsets.items():
        expr = (F.when(country == code, add_hours(ts, hours)) if expr is None
                else expr.when(country == code, add_hours(ts, hours)))
    return expr


def weekday_mon0(d: Column) -> Column:
    """Weekday with Monday 0 and Sunday 6."""
    return F.weekday(d)


def iso_week(d: Column) -> Column:
    """ISO-8601 week number (1-53)."""
    return F.weekofyear(d)


_DECIMAL_TEXT = r"^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)\z"
_INT_TEXT = r"^[+-]?[0-9]+\z"
_DATE_TEXT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"


def strip_space(col: Column) -> Column:
    """Text without white space of any kind at its ends."""
    return F.regexp_replace(col, r"^\s+|\s+\z", "")


def parse_decimal_text(col: Column) -> Column:
    """A plain decimal after trimming ('1.30', '-0.5', '2'); anything else is NULL."""
    t = strip_space(col)
    return F.when(t.rlike(_DECIMAL_TEXT), t.try_cast("double"))


def parse_int_text(col: Column) -> Column:
    """A whole number after trimming; anything else is NULL."""
    t = strip_space(col)
    return F.when(t.rlike(_INT_TEXT), t.try_cast("int"))


def parse_date_text(col: Column) -> Column:
    """Exactly YYYY-MM-DD naming a real calendar day; anything else is NULL."""
    return F.when(col.rlike(_DATE_TEXT), F.try_to_date(col, "yyyy-MM-dd"))


def title_label(col: Column) -> Column:
    """Snake-case category label as a title: '_' becomes a space and each
    space-separated word starts upper case, the rest lower case.  Leading
    spaces stay."""
    words = F.split(F.lower(F.regexp_replace(col, "_", " ")), " ", -1)
    capital = F.transform(words, lambda w: F.concat(F.upper(F.substring(w, 1, 1)), F.substring(w, F.lit(2), F.length(w))))
    return F.array_join(capital, " ")
