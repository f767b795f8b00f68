"""Calendar periods and timestamp arithmetic.

All timestamps are UTC, stored as `TIMESTAMP_NTZ`. Spark's `date_trunc` and `date_format` convert
through the session time zone, which shifts hours around daylight-saving transitions. These
expressions avoid that conversion, so results are independent of the session time zone.
"""

from calendar import monthrange
from dataclasses import dataclass
from datetime import date, datetime, timedelta
from enum import Enum

from pyspark.sql import Column
from pyspark.sql import functions as F

ONE_HOUR = timedelta(hours=1)
ONE_MICROSECOND = timedelta(microseconds=1)

# Zero-padded width of each calendar field.
_FIELD_WIDTHS = {"year": 4, "month": 2, "day": 2, "hour": 2}

# Count file names end with this timestamp, optionally followed by ".gz".
_TIMESTAMP_LENGTH = len("YYYYMMDD-HHMMSS")


class Granularity(Enum):
    """Calendar period granularity. Members are ordered from finest to coarsest."""

    HOUR = "hour"
    DAY = "day"
    MONTH = "month"
    YEAR = "year"

    @property
    def adjective(self) -> str:
        """The name used for folders and tables at this granularity, e.g. `daily`."""
        return "daily" if self is Granularity.DAY else f"{self.value}ly"

    @property
    def rank_column(self) -> str:
        return f"{self.value}_rank"

    @property
    def field_names(self) -> list[str]:
        """The calendar fields that identify a period, starting with the year."""
        names = list(_FIELD_WIDTHS)
        return names[: names.index(self.value) + 1]

    def start(self, time: Column) -> Column:
        """Truncate `time` to the start of its period."""
        if self is Granularity.HOUR:
            return floor_time(time, ONE_HOUR)
        day = time.cast("date")
        first_day = day if self is Granularity.DAY else F.trunc(day, self.value)
        return first_day.cast("timestamp_ntz")

    def fields(self, time: Column) -> list[Column]:
        """Extract each of `field_names` from `time` as a zero-padded string column."""
        digits = {
            name: F.extract(F.lit(name), time).cast("string")
            for name in self.field_names
        }
        return [
            F.lpad(digits[name], _FIELD_WIDTHS[name], "0").alias(name)
            for name in digits
        ]

    def start_from_fields(self) -> Column:
        """Build the period start timestamp from the `field_names` columns."""
        parts = {"month": F.lit(1), "day": F.lit(1), "hour": F.lit(0)}
        parts.update({name: F.col(name).cast("int") for name in self.field_names})
        return F.make_timestamp_ntz(
            *(parts[name] for name in _FIELD_WIDTHS), F.lit(0), F.lit(0)
        )

    def label(self, time: Column) -> Column:
        """Format the period of `time` as a sortable, path-safe label, e.g. `2025-01-03`."""
        return F.concat_ws("-", *self.fields(time))

    def enclosing_label(self, label: str, shift_hours: int = 0) -> str:
        """Return the label of the period containing the start of `label` plus `shift_hours`."""
        time = parse_period_start(label) + shift_hours * ONE_HOUR
        padded = (
            f"{getattr(time, name):0{_FIELD_WIDTHS[name]}}" for name in self.field_names
        )
        return "-".join(padded)


def parse_period_start(label: str) -> datetime:
    """Parse a `Granularity.label` value into the start of its period."""
    fields = [int(field) for field in label.split("-")]
    return datetime(*fields, *[1, 1, 1, 0][len(fields) :])


@dataclass(frozen=True)
class DayRange:
    """An inclusive range of UTC dates from `first` to `last`."""

    first: date = date.min
    last: date = date.max

    @classmethod
    def parse(cls, first: str | None, last: str | None) -> "DayRange":
        """Parse a range from ISO dates like `2025-01-03`. A missing bound is open-ended."""
        return cls(
            date.fromisoformat(first) if first else date.min,
            date.fromisoformat(last) if last else date.max,
        )

    def holds(self, time: Column) -> Column:
        return time.cast("date").between(self.first.isoformat(), self.last.isoformat())

    def covers(self, label: str) -> bool:
        """Return whether the labelled period is fully contained in the range."""
        start = parse_period_start(label).date()
        num_fields = label.count("-") + 1
        end_month = start.month if num_fields > 1 else 12
        end_day = start.day if num_fields > 2 else monthrange(start.year, end_month)[1]
        return self.first <= start and date(start.year, end_month, end_day) <= self.last


ALL_DAYS = DayRange()


def extract_file_timestamp(path: Column) -> Column:
    """Extract a count file name's timestamp suffix as a YYYYMMDDHHMMSS number, or null."""
    start = F.when(path.endswith(".gz"), -_TIMESTAMP_LENGTH - len(".gz")).otherwise(
        -_TIMESTAMP_LENGTH
    )
    # This runs for every line, and slicing bytes is several times faster than a regex match.
    day, separator, time = (
        F.substring(path.cast("binary"), start + offset, length).cast("string")
        for offset, length in ((0, 8), (8, 1), (9, 6))
    )
    return F.when(separator == "-", _parse_timestamp_digits(F.concat(day, time)))


def parse_timestamp_hour(timestamp: Column) -> Column:
    """Parse a YYYYMMDDHHMMSS number to its hour, or null if the date or hour is invalid."""
    return _make_timestamp(timestamp, F.lit(0), F.lit(0))


def file_hour(path: Column) -> Column:
    """Parse the hour from a count file name, or return null if it is missing or invalid."""
    return parse_timestamp_hour(extract_file_timestamp(path))


def count_file_name(time: Column) -> Column:
    """Build the count file name for the hour containing `time`."""
    return F.format_string(
        "pagecounts-%s%s%s-%s0000.gz", *Granularity.HOUR.fields(time)
    )


def parse_compact_time(text: Column) -> Column:
    """Parse a `YYYYMMDDHHMMSS` string as a timestamp, or return null if it is invalid."""
    timestamp = _parse_timestamp_digits(text)
    minute = _extract_digits(timestamp, 2)
    second = _extract_digits(timestamp, 0)
    return F.when(
        (F.length(text) == 14) & (second < 60),
        _make_timestamp(timestamp, minute, second),
    )


def _parse_timestamp_digits(text: Column) -> Column:
    """Parse 14 digits as a number. Other 14-character strings yield null or a negative number.

    A plain cast would accept a sign or whitespace; prefixing a 1 makes those detectable.
    """
    return F.concat(F.lit("1"), text).try_cast("bigint") - 10**14


def _make_timestamp(timestamp: Column, minute: Column, second: Column) -> Column:
    year = _extract_digits(timestamp, 10, width=4)
    month, day, hour = (_extract_digits(timestamp, position) for position in (8, 6, 4))
    return F.when(
        year > 0, F.try_make_timestamp_ntz(year, month, day, hour, minute, second)
    )


def _extract_digits(number: Column, position: int, width: int = 2) -> Column:
    return (F.call_function("div", number, F.lit(10**position)) % 10**width).cast("int")


def count_whole_units(interval: Column, unit: timedelta) -> Column:
    """Return the number of whole `unit`s in an interval."""
    return F.call_function("div", interval, F.lit(unit))


def floor_time(time: Column, step: timedelta) -> Column:
    """Round `time` down to a multiple of `step` since midnight."""
    midnight = time.cast("date").cast("timestamp_ntz")
    return midnight + F.lit(step) * count_whole_units(time - midnight, step)


def hours_since_epoch(time: Column) -> Column:
    """Return hours since the Unix epoch, for use in range-based window frames."""
    return F.unix_date(time.cast("date")) * 24 + F.hour(time)


def hour_bit(time: Column) -> Column:
    """Encode the hour of day as a bit flag, so `bit_or` can build a bitmask of a day's hours."""
    return F.call_function("shiftleft", F.lit(1), F.hour(time))


def to_utc_ntz(timestamp: Column) -> Column:
    """Convert a time-zone-aware `TIMESTAMP` to a UTC `TIMESTAMP_NTZ`."""
    return _epoch() + F.lit(ONE_MICROSECOND) * F.unix_micros(timestamp)


def from_utc_ntz(time: Column) -> Column:
    """Convert a UTC `TIMESTAMP_NTZ` to the time-zone-aware `TIMESTAMP` that watermarks require."""
    return F.timestamp_micros(count_whole_units(time - _epoch(), ONE_MICROSECOND))


def _epoch() -> Column:
    return F.lit("1970-01-01").cast("timestamp_ntz")
