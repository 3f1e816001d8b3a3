"""Price tiers, blended live prices and energy costs. Prices are in EUR/MWh."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ampyard.functions.values import (
    Bands,
    Value,
    clip_lower,
    case_when,
    fill,
    null_unless,
)

DEFAULT_PRICE = 50.0
SLOT_KWH = 2.75

# Price tier multipliers and names by station utilization.
PEAK_UTILIZATION = 0.6
TIER_MULTIPLIER = Bands({0.3: 0.6, PEAK_UTILIZATION: 1.0}, beyond=1.8, inclusive=True)
TIER_NAME = Bands(
    {0.3: "off_peak", PEAK_UTILIZATION: "normal"}, beyond="peak", inclusive=True
)

# Parameters for blending current and historical utilization into the live price.
INSTANT_WEIGHT = 0.6
HISTORY_WEIGHT = 0.4
MIN_OBSERVATIONS = 4
USUAL_PEAK_SHARE = 0.6
PEAK_SURCHARGE_MULTIPLIER = 1.3
HOUR_BAND = Bands({0.25: "off_peak", USUAL_PEAK_SHARE: "normal"}, beyond="peak")


def utilization_ratio(cars: Value, capacity: Value) -> Value:
    """Return the fraction of a station's chargers in use. A closed station is treated as having capacity 1."""
    return cars / clip_lower(capacity, 1)


def is_peak(cars: Value, capacity: Value) -> Value:
    """Return whether a station's utilization is in the peak price tier."""
    return utilization_ratio(cars, capacity) > PEAK_UTILIZATION


def tier_price(cars: Value, capacity: Value, base_price: Value) -> Value:
    """Return a station's tiered price for the given number of charging or booked cars."""
    return base_price * TIER_MULTIPLIER(utilization_ratio(cars, capacity))


def energy_cost_eur(price: Value, kwh: float = SLOT_KWH) -> Value:
    """Return the cost in EUR of ``kwh``, which defaults to the energy delivered in one slot."""
    return price * kwh / 1000


def effective_price(live_price: Column, base_price: Column) -> Column:
    """Coalesce the live, base and default prices, treating a live price of 0 as missing."""
    return F.coalesce(
        F.when(live_price != 0, live_price), base_price, F.lit(DEFAULT_PRICE)
    )


def peak_frequency(peak_count: Value, total_count: Value) -> Value:
    """Return the fraction of observations at peak; missing if there are fewer than ``MIN_OBSERVATIONS``."""
    return null_unless(
        total_count >= MIN_OBSERVATIONS, peak_count / clip_lower(total_count, 1)
    )


def learned_price(base_price: Value, peak_freq: Value) -> Value:
    """Return the expected price, interpolating between the off-peak and peak prices by peak frequency."""
    return base_price * (0.6 + 1.2 * peak_freq)


def blended_price(
    cars: Value, capacity: Value, base_price: Value, peak_freq: Value
) -> dict[str, Value]:
    """Return the live price and its components, keyed by column name.

    A surcharge applies on top of the blend when a station is at peak during one of its historical peak hours.
    """
    instant_price = tier_price(cars, capacity, base_price)
    hist_price = fill(learned_price(base_price, peak_freq), instant_price)
    has_surcharge = fill(
        is_peak(cars, capacity) & (peak_freq >= USUAL_PEAK_SHARE), False
    )
    surcharge = case_when((has_surcharge, PEAK_SURCHARGE_MULTIPLIER), otherwise=1.0)
    return {
        "price_state": TIER_NAME(utilization_ratio(cars, capacity)),
        "peak_freq": peak_freq,
        "instant_price": instant_price,
        "hist_price": hist_price,
        "compound_boost": has_surcharge,
        "current_price": (INSTANT_WEIGHT * instant_price + HISTORY_WEIGHT * hist_price)
        * surcharge,
    }


def capacity_weighted_mean(price: Column, capacity: Column) -> Column:
    """Aggregate prices into a capacity-weighted mean, or 0 if the total capacity is 0."""
    return F.sum(price * capacity) / clip_lower(F.sum(capacity), 1)
