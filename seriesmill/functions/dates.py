"""Date and time expressions on zone-less timestamps (``timestamp_ntz``).

Spark's ``date_trunc`` returns a zoned timestamp and the usual parsers read text
in the session time zone, so results could change with the caller's settings.
These helpers stay zone-less: arithmetic runs on microseconds since the epoch
and timestamps are assembled from their parts.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

EPOCH = "TIMESTAMP_NTZ'1970-01-01 00:00:00'"
MICROS_PER_MINUTE = 60_000_000
MICROS_PER_HOUR = 60 * MICROS_PER_MINUTE
MICROS_PER_DAY = 24 * MICROS_PER_HOUR


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def epoch_micros(ts) -> Column:
    """Microseconds from 1970-01-01 00:00 to a zone-less timestamp."""
    return F.timestamp_diff("MICROSECOND", F.expr(EPOCH), _col(ts))


def from_epoch_micros(micros) -> Column:
    return F.timestamp_add("MICROSECOND", _col(micros), F.expr(EPOCH))


def floor_to(ts, step_micros: int) -> Column:
    """Round a zone-less timestamp down to a multiple of ``step_micros`` from midnight."""
    m = epoch_micros(ts)
    return from_epoch_micros(F.floor(m / step_micros).cast("long") * step_micros)


def time_of_day_text(ts) -> Column:
    """'HH:mm:ss.SSSSSS', which orders like the time of day."""
    return F.date_format(_col(ts), "HH:mm:ss.SSSSSS")


LISTING_TIME_PATTERN = r"^\s*(\d{1,2})/(\d{1,2})/(\d{4})\s+(\d{1,2}):(\d{2})\s*([AaPp][Mm])\s*$"


def parse_twelve_hour(text) -> Column:
    """'M/D/YYYY H:MM AM' as a zone-less timestamp; NULL when the text is not a valid time."""
    t = _col(text)

    def part(i):
        return F.regexp_extract(t, LISTING_TIME_PATTERN, i)

    ok = t.rlike(LISTING_TIME_PATTERN)
    hour12 = part(4).cast("int")
    pm = F.upper(part(6)) == "PM"
    hour = F.when(hour12 == 12, F.lit(0)).otherwise(hour12) + F.when(pm, 12).otherwise(0)
    valid_hour = (hour12 >= 1) & (hour12 <= 12)
    made = F.try_make_timestamp_ntz(part(3).cast("int"), part(1).cast("int"), part(2).cast("int"),
                                    hour, part(5).cast("int"), F.lit(0).cast("decimal(8,6)"))
    return F.when(ok & valid_hour, made)


def is_leap_year(year) -> Column:
    y = _col(year)
    return ((y % 4 == 0) & (y % 100 != 0)) | (y % 400 == 0)


def quarter_start(year, quarter) -> Column:
    return F.make_date(_col(year).cast("int"), ((_col(quarter) - 1) * 3 + 1).cast("int"), F.lit(1))


def quarter_end(year, quarter) -> Column:
    return F.last_day(F.make_date(_col(year).cast("int"), (_col(quarter) * 3).cast("int"), F.lit(1)))
