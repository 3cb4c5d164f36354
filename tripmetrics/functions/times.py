"""Arithmetic, parsing and formatting for timezone-naive timestamps.

Spark's ``date_trunc``, ``date_format`` and ``unix_micros`` convert a ``timestamp_ntz`` through the session
time zone, which shifts timestamps in a daylight-saving gap. These helpers are independent of the session time zone.
"""

from datetime import UTC, datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MICROSECOND = timedelta(microseconds=1)
SECOND = timedelta(seconds=1)
MINUTE = timedelta(minutes=1)
WINDOW = timedelta(minutes=5)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)
WEEK = timedelta(weeks=1)

EPOCH = datetime(1970, 1, 1)

_ISO_TIMESTAMP_PATTERN = r"\A(?!0000)\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(\.\d{1,6})?\z"

# The watermark starts at the Unix epoch and drops older rows. Adding 2,000 calendar years shifts every
# date past the epoch and changes only the year's first digit.
_EVENT_TIME_SHIFT = timedelta(days=730_485)


def utc_now() -> datetime:
    """Return the current UTC time as a naive datetime, comparable with ``arrived_at``."""
    return datetime.now(UTC).replace(tzinfo=None)


def at(moment: datetime) -> Column:
    """Return a ``timestamp_ntz`` literal."""
    return F.expr(f"TIMESTAMP_NTZ '{moment.isoformat()}'")


def interval(duration: timedelta) -> Column:
    """Return a day-time interval literal."""
    return F.expr(f"INTERVAL '{duration.total_seconds():.6f}' SECOND")


def format_duration(duration: timedelta) -> str:
    """Format a duration for ``window`` and ``withWatermark``."""
    return f"{duration // MICROSECOND} microseconds"


def count_whole_intervals(start: Column, end: Column, step: timedelta) -> Column:
    """Count the whole ``step`` intervals between two timestamps."""
    return F.call_function("div", end - start, interval(step))


def elapsed(start: Column, end: Column, unit: timedelta) -> Column:
    """Return the elapsed time from ``start`` to ``end`` as a fractional number of the given unit."""
    return count_whole_intervals(start, end, MICROSECOND) / (unit // MICROSECOND)


def epoch_micros(time: Column) -> Column:
    """Return microseconds since the Unix epoch, without time zone conversion."""
    return count_whole_intervals(at(EPOCH), time, MICROSECOND)


def floor_time(time: Column, duration: timedelta) -> Column:
    """Truncate ``time`` to the start of its epoch-aligned period, preserving nulls."""
    return time - interval(MICROSECOND) * F.pmod(
        epoch_micros(time), F.lit(duration // MICROSECOND)
    )


def period_number(micros: Column, duration: timedelta) -> Column:
    """Return the sequential index of the epoch-aligned period containing an ``epoch_micros`` value."""
    step = duration // MICROSECOND
    # Integer division truncates towards zero, so offset the origin to long before the epoch.
    return F.call_function("div", micros + 2**62 // step * step, F.lit(step))


def period_end(moment: datetime, duration: timedelta) -> datetime:
    """Return the end of the epoch-aligned period containing ``moment``."""
    return moment - (moment - EPOCH) % duration + duration


def order_key(time: str, tie_breaker: str) -> Column:
    """Pack a timestamp and a 64-bit id into a numeric sort key. Unlike a struct, it aggregates without a sort."""
    return epoch_micros(F.col(time)).cast("decimal(18,0)") * F.expr(
        f"{2**64}BD"
    ) + F.col(tie_breaker)


def extract_tie_breaker(key: Column) -> Column:
    """Extract the tie-breaker id from an ``order_key``."""
    return (
        F.pmod(key + F.expr(f"{2**63}BD"), F.expr(f"{2**64}BD")) - F.expr(f"{2**63}BD")
    ).cast("bigint")


def period_start(name: str, duration: timedelta) -> Column:
    """Return the start of the tumbling window, as a cheaper grouping key than ``floor_time``.

    It can be used only once per ``groupBy`` and drops rows with a null timestamp.
    """
    return F.window(name, format_duration(duration)).start


def as_instant(time: Column) -> Column:
    """Convert a naive timestamp to an instant, interpreting it as UTC."""
    return F.timestamp_micros(epoch_micros(time))


def as_utc(instant: Column) -> Column:
    """Convert an instant to a naive timestamp in UTC."""
    return at(EPOCH) + interval(MICROSECOND) * F.unix_micros(instant)


def to_event_time(time: Column) -> Column:
    """Convert a naive timestamp to a shifted event time that supports watermarking."""
    return as_instant(time + interval(_EVENT_TIME_SHIFT))


def with_watermark(stream: DataFrame, time: Column, delay: timedelta) -> DataFrame:
    """Add a shifted ``event_time`` column for a naive timestamp and watermark it with the given ``delay``."""
    return stream.withColumn("event_time", to_event_time(time)).withWatermark(
        "event_time", format_duration(delay)
    )


def from_event_time(event_time: Column) -> Column:
    """Convert a shifted ``event_time`` back to the original naive timestamp."""
    return as_utc(event_time) - interval(_EVENT_TIME_SHIFT)


def event_window(duration: timedelta, slide: timedelta | None = None) -> Column:
    """Return the ``window`` grouping key for epoch-aligned tumbling or sliding windows over ``event_time``."""
    return F.window(
        "event_time", format_duration(duration), format_duration(slide or duration)
    )


def window_bound(bound: str) -> Column:
    """Return the ``start`` or ``end`` of an ``event_window`` as ``window_start`` or ``window_end``."""
    return from_event_time(F.col(f"window.{bound}")).alias(f"window_{bound}")


def parse_iso(text: Column) -> Column:
    """Parse ``YYYY-MM-DDTHH:MM:SS`` with up to six fractional digits. Other formats and invalid dates return null."""
    return F.when(text.rlike(_ISO_TIMESTAMP_PATTERN), text.try_cast("timestamp_ntz"))


def iso_text(time: Column) -> Column:
    """Format a timestamp as ISO 8601 with six fractional digits, or none for whole seconds."""
    text = F.replace(time.cast("string"), F.lit(" "), F.lit("T"))
    has_fraction = epoch_micros(time) % (SECOND // MICROSECOND) != 0
    return F.when(
        has_fraction, F.rpad(text, len("YYYY-MM-DDTHH:MM:SS.ffffff"), "0")
    ).otherwise(text)
