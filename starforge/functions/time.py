"""Wall-clock timestamps and their calendar parts.

Trip timestamps carry no zone, so they are parsed to TIMESTAMP_NTZ and every
part is read from the wall clock: a session time zone never changes an hour
or a day.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

WALLCLOCK_FORMAT = "yyyy-MM-dd HH:mm:ss"

# 'YYYY-MM-DD HH:MM:SS' with a space or a 'T' between date and time.
_WALLCLOCK_PATTERN = r"^(\d{4})-(\d{2})-(\d{2})[ T](\d{2}):(\d{2}):([0-5]\d)\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_wallclock(c: Column | str) -> Column:
    """Parse 'YYYY-MM-DD HH:MM:SS' to TIMESTAMP_NTZ.

    Null stays null.  Any other text fails the job, whatever the session's
    ANSI setting, so a malformed file can never publish half-parsed tables.
    """
    text = _col(c)
    # The exact shape (19 characters, a space between date and time) plus
    # Spark's own string-to-timestamp cast, which checks digits and calendar
    # values; much cheaper than a pattern-driven formatter.
    shaped = (F.length(text) == 19) & (F.substring(text, 11, 1) == " ") & (F.substring(text, 5, 1) == "-")
    parsed = F.when(shaped, text.try_cast("timestamp_ntz"))
    return F.when(text.isNull() | parsed.isNotNull(), parsed).otherwise(
        F.raise_error(F.concat(F.lit("unparseable timestamp: "), text))
    )


def parse_wallclock_lenient(c: Column | str) -> Column:
    """Parse 'YYYY-MM-DD HH:MM:SS' (space or 'T') to TIMESTAMP_NTZ, or null.

    Returns null for any text that is not exactly that shape or names an
    impossible calendar value such as February 30; callers decide whether
    such a value makes the row bad.
    """
    text = _col(c)

    def part(start: int, length: int) -> Column:
        return F.substring(text, start, length).cast("int")

    return F.when(
        text.rlike(_WALLCLOCK_PATTERN),
        F.try_make_timestamp_ntz(part(1, 4), part(6, 2), part(9, 2), part(12, 2), part(15, 2), part(18, 2)),
    )


def hour_of_day(ts: Column | str) -> Column:
    return F.hour(_col(ts)).cast("bigint")


def day_of_month(ts: Column | str) -> Column:
    return F.dayofmonth(_col(ts)).cast("bigint")


def month_of_year(ts: Column | str) -> Column:
    return F.month(_col(ts)).cast("bigint")


def year_of(ts: Column | str) -> Column:
    return F.year(_col(ts)).cast("bigint")


def weekday_monday0(ts: Column | str) -> Column:
    """Monday 0 through Sunday 6 (Spark's ``weekday``, not ``dayofweek``)."""
    return F.weekday(_col(ts)).cast("bigint")


def hour_start(ts: Column | str) -> Column:
    """The wall-clock time at which the hour of ``ts`` (in whole seconds) began."""
    return F.timestamp_add("SECOND", -(F.minute(_col(ts)) * 60 + F.second(_col(ts))), _col(ts))


def duration_seconds(start: Column | str, end: Column | str) -> Column:
    """Whole seconds from start to end (negative when end is earlier)."""
    return F.timestamp_diff("SECOND", _col(start), _col(end)).cast("bigint")


def _epoch_ntz() -> Column:
    return F.make_timestamp_ntz(F.lit(1970), F.lit(1), F.lit(1), F.lit(0), F.lit(0), F.lit(0))


def wallclock_instant(ts: Column | str) -> Column:
    """The wall-clock time read as if it were UTC, as a TIMESTAMP instant.

    Seconds between such instants are wall-clock seconds whatever the session
    time zone.
    """
    return F.timestamp_seconds(F.timestamp_diff("SECOND", _epoch_ntz(), _col(ts)))
