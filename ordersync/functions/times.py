"""Time columns of the sync targets.

Order tables store wall-clock times as ``TIMESTAMP_NTZ``: food times on the
local clock of the platform (UTC+05:30), grocery times on the UTC clock.  Every
expression here works on NTZ values with ``convert_timezone`` and integer
arithmetic, so results never depend on ``spark.sql.session.timeZone`` and all of
them stay inside whole-stage code generation.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, datetime, timedelta, timezone
from zoneinfo import ZoneInfo

from pyspark.sql import Column
from pyspark.sql import functions as F

LOCAL_ZONE = "Asia/Kolkata"
"""Zone of the food source's wall clock (UTC+05:30, no daylight saving)."""


# Daypart labels of the food target, by local creation hour (inclusive ranges);
# any other hour, and a NULL time, is labelled with DAYPART_DEFAULT.
DAYPARTS: tuple[tuple[int, int, str], ...] = (
    (6, 10, "Breakfast"),
    (11, 15, "Lunch"),
    (16, 18, "Snack"),
    (19, 22, "Dinner"),
)
DAYPART_DEFAULT = "Late Night Dinner"

# Epoch seconds accepted as delivery-slot endpoints: 0001-01-01 up to the end of
# year 9999.  Anything outside (for example a value in milliseconds) has no slot.
_MIN_EPOCH_SECONDS = -62135596800
_MAX_EPOCH_SECONDS = 253402300799


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _epoch_ntz() -> Column:
    """1970-01-01 00:00:00 as a TIMESTAMP_NTZ literal."""
    return F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")


def ntz_literal(value: datetime) -> Column:
    """A TIMESTAMP_NTZ literal for a naive wall-clock ``datetime``."""
    return F.lit(value.strftime("%Y-%m-%d %H:%M:%S.%f")).cast("timestamp_ntz")


def as_utc(as_of: datetime | str) -> datetime:
    """Normalise a run instant to a naive UTC ``datetime``.

    Naive values and ISO strings without an offset are taken as UTC.
    """
    if isinstance(as_of, str):
        as_of = datetime.fromisoformat(as_of)
    if as_of.tzinfo is not None:
        as_of = as_of.astimezone(timezone.utc).replace(tzinfo=None)
    return as_of


def wall_clock(as_of: datetime | str, zone: str) -> datetime:
    """The wall-clock reading in ``zone`` at the UTC instant ``as_of``."""
    utc = as_utc(as_of).replace(tzinfo=timezone.utc)
    return utc.astimezone(ZoneInfo(zone)).replace(tzinfo=None)


def utc_run_date(as_of: datetime | str) -> date:
    """The UTC calendar date of a run instant ("today" for the merge horizon)."""
    return as_utc(as_of).date()


def epoch_seconds(as_of: datetime | str) -> int:
    """Whole epoch seconds of a run instant, rounded down."""
    utc = as_utc(as_of)
    delta = utc - datetime(1970, 1, 1)
    return delta.days * 86400 + delta.seconds


def window_bounds(as_of: datetime | str, minutes: int, zone: str = "UTC") -> tuple[datetime, datetime]:
    """Half-open ``[lo, hi)`` creation-time window on the wall clock of ``zone``.

    ``hi`` is the wall-clock reading at ``as_of`` cut to whole seconds and
    ``lo`` is ``minutes`` earlier.
    """
    hi = wall_clock(as_of, zone).replace(microsecond=0)
    return hi - timedelta(minutes=minutes), hi


def local_to_utc(ts: Column | str, zone: str) -> Column:
    """Shift a wall clock of ``zone`` to the UTC wall clock."""
    return F.convert_timezone(F.lit(zone), F.lit("UTC"), _col(ts))


def utc_to_local(ts: Column | str, zone: str) -> Column:
    """Shift a UTC wall clock to the wall clock of ``zone``."""
    return F.convert_timezone(F.lit("UTC"), F.lit(zone), _col(ts))


def utc_date_from_local(ts: Column | str, zone: str) -> Column:
    """The UTC calendar date of a local wall-clock time (the food ``dt``).

    A local time before the zone's offset past midnight falls on the previous
    UTC date: 05:29:59 at UTC+05:30 is dated the day before.
    """
    return F.to_date(local_to_utc(ts, zone))


def date_from_timestamp(ts: Column | str) -> Column:
    """Calendar date of a wall-clock time (the grocery ``dt``)."""
    return F.to_date(_col(ts))


def micros_between(start: Column | str, end: Column | str) -> Column:
    """Microseconds from one NTZ time to another, whatever the session time zone.

    Subtracting NTZ times keeps their wall clocks; ``timestamp_diff`` would read
    them in the session's zone and lose or gain an hour around a clock change.
    """
    between = _col(end) - _col(start)
    days, clock = F.extract(F.lit("DAY"), between), F.extract(F.lit("SECOND"), between)
    hours, minutes = F.extract(F.lit("HOUR"), between), F.extract(F.lit("MINUTE"), between)
    whole = ((days.cast("bigint") * 24 + hours) * 60 + minutes).cast("bigint") * F.lit(60_000_000)
    return whole + (clock * 1_000_000).cast("bigint")


def epoch_seconds_of(ts: Column | str) -> Column:
    """Whole seconds from 1970-01-01 00:00:00 to an NTZ time read as UTC, rounded down."""
    micros = micros_between(_epoch_ntz(), ts)
    return (micros - F.pmod(micros, F.lit(1_000_000))) / F.lit(1_000_000)


def hour_start(ts: Column | str) -> Column:
    """An NTZ time truncated to the hour, still NTZ."""
    return F.make_timestamp_ntz(F.year(_col(ts)), F.month(_col(ts)), F.dayofmonth(_col(ts)), F.hour(_col(ts)), F.lit(0), F.lit(0))


def wall_clock_epoch_ms(ts: Column | str) -> Column:
    """Epoch milliseconds of a wall clock read as if it were UTC, whole seconds.

    On a local clock this runs ahead of the true instant by the zone offset,
    which is what the targets store in their ``*_ist_epoch`` columns.
    """
    return (epoch_seconds_of(ts) * F.lit(1000)).cast("bigint")


def shifted_epoch_ms(ts: Column | str, zone: str) -> Column:
    """``wall_clock_epoch_ms`` of a UTC time after shifting it to ``zone``."""
    return wall_clock_epoch_ms(utc_to_local(ts, zone))


def daypart_bucket(
    ts: Column | str,
    buckets: Sequence[tuple[int, int, str]] = DAYPARTS,
    default: str = DAYPART_DEFAULT,
) -> Column:
    """Label a time by the hour of its wall clock; NULL gets the default label."""
    hour = F.hour(_col(ts))
    expr = None
    for lo, hi, label in buckets:
        cond = hour.between(lo, hi)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return F.lit(default) if expr is None else expr.otherwise(F.lit(default))


def epoch_text_to_seconds(text: Column) -> Column:
    """Epoch seconds from JSON text: a number or a numeric string, fraction dropped toward zero.

    Non-numeric text, and values outside years 1 to 9999, give NULL.
    """
    as_decimal = text.try_cast("decimal(38,6)")
    whole = as_decimal.cast("bigint")
    in_range = (as_decimal >= F.lit(_MIN_EPOCH_SECONDS)) & (as_decimal <= F.lit(_MAX_EPOCH_SECONDS))
    return F.when(in_range, whole)


def epoch_seconds_to_wall_clock(seconds: Column) -> Column:
    """The UTC wall clock (NTZ) of whole epoch seconds."""
    return F.timestamp_add("SECOND", seconds, _epoch_ntz())


def delivery_slot_label(
    kind: Column,
    start_text: Column,
    end_text: Column,
    zone: str = LOCAL_ZONE,
    slotted: str = "SLOTTED",
) -> Column:
    """``"<start hour>-<end hour>"`` on the clock of ``zone`` for slotted deliveries.

    ``kind`` must equal ``slotted`` exactly (case matters).  Hours are not
    padded and may wrap (``23-1``).  A missing or non-numeric endpoint gives
    NULL, since ``concat`` propagates NULL.
    """

    def hour_of(text: Column) -> Column:
        return F.hour(utc_to_local(epoch_seconds_to_wall_clock(epoch_text_to_seconds(text)), zone))

    label = F.concat(hour_of(start_text).cast("string"), F.lit("-"), hour_of(end_text).cast("string"))
    return F.when(kind == F.lit(slotted), label)


def processing_time_value(as_of: datetime | str, unit: str = "ms") -> int:
    """The run instant in whole seconds (``"s"``) or milliseconds (``"ms"``)."""
    seconds = epoch_seconds(as_of)
    if unit == "ms":
        return seconds * 1000
    if unit == "s":
        return seconds
    raise ValueError(f"unit must be 'ms' or 's', got {unit!r}")


def processing_time_stamp(as_of: datetime | str, unit: str = "ms") -> Column:
    """The run instant as a BIGINT literal in whole seconds (``"s"``) or milliseconds (``"ms"``)."""
    return F.lit(processing_time_value(as_of, unit)).cast("bigint")
