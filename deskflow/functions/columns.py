"""Column expressions used across the ticket log and the reports.

Every function returns a ``pyspark.sql.Column`` built from Spark's built-in
functions, so it stays inside whole-stage code generation and can be used
in ``select``, ``withColumn``, ``filter`` or an aggregate.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str

# Text that stands for a missing number in exported sheets.
MISSING_NUMBER_TOKENS = ("Null", "null", "NaN", "None")

# A plain decimal number: optional sign, digits, optional fraction.
DECIMAL_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"

# The two timestamp layouts found in exported sheets, with the exact text
# shape each must have and its Spark datetime pattern.
EXPORT_TIME_FORMATS = (
    (r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$", "yyyy-MM-dd HH:mm:ss"),
    (r"^[0-9]{2}/[0-9]{2}/[0-9]{4} [0-9]{2}:[0-9]{2}$", "MM/dd/yyyy HH:mm"),
)

# Owners whose name contains one of these words are automation accounts.
BOT_OWNER_PATTERN = "auto|prod"

# Weekday names in report order, Sunday first.
WEEKDAYS = ("Sunday", "Monday", "Tuesday", "Wednesday", "Thursday", "Friday", "Saturday")


def _col(c: ColumnOrName) -> Column:
    return F.col(c) if isinstance(c, str) else c


def full_name(first: ColumnOrName, last: ColumnOrName) -> Column:
    """First and last name joined by one space; null when either part is null."""
    return F.concat(_col(first), F.lit(" "), _col(last))


def priority_label(criticality: ColumnOrName) -> Column:
    """``P<n>`` from a criticality number, ``POther`` when it is missing."""
    return F.coalesce(F.concat(F.lit("P"), _col(criticality).cast("string")), F.lit("POther"))


def partner_flag(theme_id: ColumnOrName, partner_theme: int = 3) -> Column:
    """True when the client's portal theme marks a partner; missing is false."""
    return F.coalesce(_col(theme_id) == F.lit(partner_theme), F.lit(False))


def correlation_flags(master_id: ColumnOrName, linked: ColumnOrName) -> tuple[Column, Column]:
    """``(is_correlated, is_master)``: a correlation-linked ticket is a child
    when it names a master, otherwise it is a master itself."""
    linked_c = F.coalesce(_col(linked), F.lit(False))
    master = _col(master_id)
    return linked_c & master.isNotNull(), linked_c & master.isNull()


def seconds_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Whole seconds from ``start`` to ``end``, truncated toward zero; may be negative."""
    return F.timestamp_diff("SECOND", _col(start), _col(end))


def minutes_from_seconds(seconds: ColumnOrName) -> Column:
    return _col(seconds).cast("double") / F.lit(60.0)


def sla_missed(respond_seconds: ColumnOrName, minutes: int = 15) -> Column:
    """Missed at ``minutes`` or more; an unknown response time is not a miss."""
    return F.coalesce(_col(respond_seconds) >= F.lit(minutes * 60), F.lit(False))


def shift_of_hour(ts: ColumnOrName, shifts: tuple[tuple[int, int, int], ...] = ((1, 6, 14), (2, 14, 22)),
                  default: int = 2) -> Column:
    """Shift whose ``[start_hour, end_hour)`` holds the hour of ``ts``.

    ``shifts`` lists ``(shift_id, start_hour, end_hour)``; the lowest id wins
    an overlap, and a null time or an uncovered hour gets ``default``.
    """
    hour = F.hour(_col(ts))
    expr = None
    for shift_id, start, end in sorted(shifts):
        cond = (hour >= F.lit(start)) & (hour < F.lit(end))
        expr = F.when(cond, F.lit(shift_id)) if expr is None else expr.when(cond, F.lit(shift_id))
    return expr.otherwise(F.lit(default)).cast("int")


def owner_kind(owner: ColumnOrName, bot_pattern: str = BOT_OWNER_PATTERN) -> Column:
    """``bot`` when the owner name contains the pattern (case-sensitive),
    ``engineer`` for any other name, null when there is no owner."""
    o = _col(owner)
    return F.when(o.isNull(), F.lit(None).cast("string")).when(
        o.rlike(bot_pattern), F.lit("bot")).otherwise(F.lit("engineer"))


def parse_flag(flag: ColumnOrName) -> Column:
    """``Yes`` is true, ``No`` is false, anything else is null."""
    f = _col(flag)
    return F.when(f == F.lit("Yes"), F.lit(True)).when(f == F.lit("No"), F.lit(False))


def flag_text(flag: ColumnOrName) -> Column:
    """Boolean back to the ``Yes`` / ``No`` spelling of exports."""
    f = _col(flag)
    return F.when(f, F.lit("Yes")).when(~f, F.lit("No"))


def is_decimal_text(text: ColumnOrName) -> Column:
    return _col(text).rlike(DECIMAL_PATTERN)


def parse_decimal(text: ColumnOrName) -> Column:
    """A decimal number read as double; any other text (``n/a``, ``NaN``,
    ``-``, empty) is null."""
    t = _col(text)
    return F.when(t.rlike(DECIMAL_PATTERN), t.cast("double"))


def number_or_zero(text: ColumnOrName) -> Column:
    """A decimal number read as double; anything else counts as 0."""
    return F.coalesce(parse_decimal(text), F.lit(0.0))


def is_missing_number_token(text: ColumnOrName) -> Column:
    t = _col(text)
    return t.isNull() | t.isin(*MISSING_NUMBER_TOKENS)


def parse_export_time(text: ColumnOrName) -> Column:
    """Creation time text of an export as a UTC wall-clock ``timestamp_ntz``.

    Accepts exactly ``yyyy-MM-dd HH:mm:ss`` or ``MM/dd/yyyy HH:mm`` (seconds
    0); anything else, including impossible dates, is null.
    """
    t = _col(text)
    expr = None
    for shape, fmt in EXPORT_TIME_FORMATS:
        parsed = F.try_to_timestamp(t, F.lit(fmt)).cast("timestamp_ntz")
        expr = F.when(t.rlike(shape), parsed) if expr is None else expr.when(t.rlike(shape), parsed)
    return expr


def weekday_name(ts: ColumnOrName) -> Column:
    """Full English weekday name, e.g. ``Monday``."""
    return F.date_format(_col(ts), "EEEE")


def truncated_hour(ts: ColumnOrName) -> Column:
    """Hour of the day, truncated, as ``HH:00``."""
    return F.concat(F.date_format(_col(ts), "HH"), F.lit(":00"))


def nearest_hour(ts: ColumnOrName) -> Column:
    """Time rounded to the nearest whole hour as ``HH:mm``; exactly half past
    rounds to the even hour, and 23:30 or later wraps to ``00:00``."""
    t = _col(ts)
    seconds = (F.hour(t) * 3600 + F.minute(t) * 60).cast("decimal(12,6)") + F.extract(F.lit("SECOND"), t)
    hour = F.bround(seconds / F.lit(3600), 0).cast("int") % 24
    return F.concat(F.lpad(hour.cast("string"), 2, "0"), F.lit(":00"))


def us_date_text(ts: ColumnOrName) -> Column:
    return F.date_format(_col(ts), "MM-dd-yyyy")


def time_of_day_text(ts: ColumnOrName) -> Column:
    return F.date_format(_col(ts), "HH:mm:ss")


def text_before_last_colon(text: ColumnOrName) -> Column:
    """Text up to, not including, its last ``:``; text without one unchanged."""
    return F.regexp_replace(_col(text), r":[^:]*$", "")


def names_in(section: ColumnOrName) -> Column:
    """Every two-word name (two runs of ASCII letters joined by one whitespace
    character) in the text, sorted by code point, duplicates kept."""
    s = _col(section)
    return F.when(s.isNotNull(), F.sort_array(F.regexp_extract_all(
        F.coalesce(s, F.lit("")), F.lit(r"[A-Za-z]+\s[A-Za-z]+"), 0)))


def week_start(as_of: ColumnOrName) -> Column:
    """Sunday 00:00 that starts the Sunday-to-Saturday week holding ``as_of``."""
    d = F.to_date(_col(as_of))
    return F.date_sub(d, F.dayofweek(d) - 1).cast("timestamp_ntz")
