"""Conversions between slots, ticks and timestamps.

A day has 96 slots of 15 minutes. A tick is a slot on a specific date, numbered from the Unix epoch. All
timestamps are UTC ``timestamp_ntz``; interval arithmetic makes results independent of the session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ampyard.functions.values import Value, case_when

SLOT_MINUTES = 15
SLOTS_PER_HOUR = 4
HOURS_PER_DAY = 24
SLOTS_PER_DAY = SLOTS_PER_HOUR * HOURS_PER_DAY
SLOT_MICROS = SLOT_MINUTES * 60 * 1_000_000
MONDAY, TUESDAY, WEDNESDAY, THURSDAY, FRIDAY, SATURDAY, SUNDAY = range(7)

_EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"
_MICROSECOND = "INTERVAL '0.000001' SECOND"


def int_div(value: Column, divisor: Column | int) -> Column:
    """Perform integer division, truncating toward zero."""
    return F.call_function("div", value, F.lit(divisor))


def epoch_micros(timestamp: Column) -> Column:
    """Convert a timestamp to epoch microseconds."""
    return int_div(timestamp - F.expr(_EPOCH), F.expr(_MICROSECOND))


def epoch_seconds(timestamp: Column) -> Column:
    """Convert a timestamp to epoch seconds, as a decimal to preserve microsecond precision in JSON."""
    return (timestamp - F.expr(_EPOCH)).cast("decimal(18,6)")


def from_epoch_micros(micros: Column) -> Column:
    """Convert epoch microseconds to a timestamp."""
    return F.expr(_EPOCH) + F.expr(_MICROSECOND) * micros


def from_epoch_seconds(seconds: Column) -> Column:
    """Convert epoch seconds to a timestamp, rounded to the microsecond; null outside years 1 to 9999."""
    whole_seconds = F.floor(seconds)
    micros = whole_seconds * 1_000_000 + F.rint((seconds - whole_seconds) * 1e6).cast(
        "long"
    )
    return F.when(
        seconds.between(-62_135_596_800, 253_402_300_799), from_epoch_micros(micros)
    )


def tick_of(timestamp: Column) -> Column:
    """Return the tick that contains a timestamp."""
    micros = epoch_micros(timestamp)
    return int_div(micros - F.pmod(micros, F.lit(SLOT_MICROS)), SLOT_MICROS)


def tick_start(tick: Column) -> Column:
    """Return the start timestamp of a tick."""
    return from_epoch_micros(tick * SLOT_MICROS)


def hour_start(timestamp: Column) -> Column:
    """Truncate a timestamp to the hour."""
    return tick_start(F.floor(tick_of(timestamp) / SLOTS_PER_HOUR) * SLOTS_PER_HOUR)


def slot_of(tick: Column) -> Column:
    """Return a tick's slot within its day, from 0 to 95."""
    return F.pmod(tick, F.lit(SLOTS_PER_DAY)).cast("int")


def day_of(tick: Column) -> Column:
    """Return a tick's date as days since the epoch."""
    return F.floor(tick / SLOTS_PER_DAY)


def weekday_of(tick: Column) -> Column:
    """Return a tick's weekday, from 0 (Monday) to 6 (Sunday). The epoch was a Thursday."""
    return F.pmod(day_of(tick) + THURSDAY, F.lit(7)).cast("int")


def hour_of_slot(slot: Column) -> Column:
    """Return the hour of day that contains a slot."""
    return F.floor(slot / SLOTS_PER_HOUR).cast("int")


def slot_label(slot: Column) -> Column:
    """Format a slot's start time as ``HH:MM``."""
    minute = F.pmod(slot, F.lit(SLOTS_PER_HOUR)) * SLOT_MINUTES
    return F.format_string("%02d:%02d", hour_of_slot(slot), minute)


def all_slots() -> Column:
    """Return an array of all slots in a day."""
    return F.sequence(F.lit(0), F.lit(SLOTS_PER_DAY - 1))


def all_hours() -> Column:
    """Return an array of all hours in a day."""
    return F.sequence(F.lit(0), F.lit(HOURS_PER_DAY - 1))


def delay_micros(sent_at: Column, arrived_at: Column) -> Column:
    """Return the delay between two timestamps in microseconds."""
    return int_div(arrived_at - sent_at, F.expr(_MICROSECOND))


def is_late(sent_at: Column, arrived_at: Column) -> Column:
    """Return whether a message took longer than one slot to arrive."""
    return delay_micros(sent_at, arrived_at) > SLOT_MICROS


def driving_demand(slot: Value, weekday: Value) -> Value:
    """Return driving demand relative to a normal hour: lower on weekends and at night, higher in the evening."""
    return case_when(
        (((weekday == FRIDAY) & (slot >= 72)) | (weekday == SATURDAY), 0.4),
        (weekday == SUNDAY, 0.7),
        ((weekday <= THURSDAY) & (slot < 32), 0.3),
        ((weekday <= THURSDAY) & (slot >= 64) & (slot < 80), 2.5),
        otherwise=1.0,
    )
