"""Generate a small synthetic deployment that covers edge cases.

The data includes ties in state of charge, distance and price; closed, retired and co-located stations;
out-of-bounds coordinates; late-arriving cars with an existing plan; a midnight rollover; fleets without
stations, cars or a clock; duplicate rows; and messages that arrive out of ``seq`` order across tick
boundaries.
"""

from __future__ import annotations

import json
import math
import random
from collections import defaultdict
from datetime import datetime, timedelta

EPOCH = datetime(1970, 1, 1)

# Fleet ID -> (snapshot time, station count, car count in the snapshot, log duration in ticks).
FLEETS = {
    1: (datetime(2024, 3, 1, 17, 0), 14, 60, 5),
    2: (datetime(2024, 3, 3, 23, 15), 4, 24, 7),
    3: (datetime(2024, 2, 29, 7, 30), 0, 6, 3),
    4: (datetime(2024, 3, 2, 23, 45), 2, 0, 3),
    5: (datetime(2024, 2, 29, 15, 30), 2, 4, 110),
    6: (datetime(2024, 3, 1, 9, 0), 2, 6, 3),
}
FLEET_ID_WITHOUT_CLOCK = 6

SOCS = [
    None,
    -0.0,
    0.0,
    0.01,
    0.1,
    0.1,
    0.15,
    0.2,
    0.2,
    0.3,
    0.4,
    0.45,
    0.5,
    0.6,
    0.75,
    0.99,
    1.01,
    1.02,
]
COORDINATES = [None, 5.0, 5.0, 5.3, 2.0, 8.0, 12.0, 0.0, 20.0, -3.0, 26.0]
PRICES = [None, 0.0, -4.0, 25.0, 30.0, 45.0, 50.0, 65.0, 90.0, 120.0, 125.0, 160.0]
GROUPS = ["heuristic", "heuristic", "ai", "ai", "ai", "AI", None]
ACTIONS = (
    ["START_CHARGING"] * 5
    + ["STOP_CHARGING"] * 4
    + ["SET_TARGET", "start_charging", "PING"]
)
REASONS = [
    None,
    "emergency",
    "EMERGENCY stop",
    "reserved",
    "Station Full",
    "in_transit, full",
    "price too high",
]


def tables(seed: int = 7) -> dict[str, list[dict]]:
    """Generate the rows of every input table, keyed by table name."""
    builder = _DatasetBuilder(random.Random(seed))
    for fleet_id, settings in FLEETS.items():
        builder.add_fleet(fleet_id, *settings)
    for name in ("telemetry", "price_updates", "charging_commands", "topic_messages"):
        builder.number(name)
    for name in (
        "telemetry",
        "price_updates",
        "charging_commands",
        "topic_messages",
        "q_transitions",
    ):
        builder.rows[name] += builder.random.sample(
            builder.rows[name], len(builder.rows[name]) // 10
        )
    for rows in builder.rows.values():
        builder.random.shuffle(rows)
    return dict(builder.rows)


class _DatasetBuilder:
    def __init__(self, rng: random.Random):
        self.random, self.pick = rng, rng.choice
        self.rows = defaultdict(list)

    def add(self, table: str, **row) -> None:
        self.rows[table].append({"fleet_id": self.fleet_id} | row)

    def number(self, table: str) -> None:
        """Assign ``seq`` by jittered arrival time, so that some rows arrive out of order."""
        self.rows[table].sort(
            key=lambda row: row["arrived_at"]
            + timedelta(minutes=self.random.uniform(-4, 4))
        )
        for idx, row in enumerate(self.rows[table]):
            row["seq"] = 3 * idx + 1

    def flag(self) -> bool | None:
        return self.pick([None, False, False, True])

    def slots(self, current_slot: int) -> list[int]:
        window = range(max(current_slot - 3, 0), min(current_slot + 8, 96))
        return sorted(
            self.random.sample(window, self.random.randrange(min(6, len(window))))
        )

    def readings(self) -> dict:
        soc = self.pick([self.pick(SOCS), round(self.random.uniform(0, 0.6), 2)])
        x, y = self.pick(
            [(self.pick(COORDINATES), self.pick(COORDINATES)), self.pick(self.spots)]
        )
        kwh = self.pick([None, 27.0, 49.0] + [(soc or 0.0) * 60] * 9)
        return {
            "current_soc": soc,
            "current_battery_kwh": kwh,
            "priority": self.pick([None, 1, 5]),
        } | {
            "car_group": self.pick(GROUPS),
            "plugged_in": self.flag(),
            "x": x,
            "y": y,
        }

    def add_fleet(
        self,
        fleet_id: int,
        saved_at: datetime,
        n_stations: int,
        n_cars: int,
        n_ticks: int,
    ) -> None:
        self.fleet_id, self.now = fleet_id, saved_at.hour * 4 + saved_at.minute // 15
        self.stations = [
            f"station_{fleet_id}{sep}{n}"
            for n, sep in zip(range(n_stations), "_:_é" * n_stations)
        ]
        self.named_stations = [*self.stations, f"retired_{fleet_id}"]
        self.spots = [(5.0, 5.0), (2.0, 8.0), (8.0, 2.0), (5.0, 5.25)]
        self.spots += [
            (float(self.random.randrange(21)), float(self.random.randrange(21)))
            for _ in self.stations
        ]
        edge_case_ids = [
            f"H_CAR_{fleet_id}",
            f"h_car_{fleet_id}01 ",
            f"hxcar_{fleet_id}",
            f"～{fleet_id}",
            f"\U0001f697{fleet_id}",
        ]
        paired_ids = [
            f"{prefix}_car_{fleet_id}{n:02d}" for n in range(n_cars) for prefix in "ha"
        ]
        self.cars = (paired_ids[:2] + edge_case_ids + paired_ids[2:])[: n_cars + 4]
        if fleet_id != FLEET_ID_WITHOUT_CLOCK:
            self.add(
                "fleets",
                saved_at=saved_at,
                interval_idx=self.now,
                day_of_week=saved_at.weekday(),
            )
        self.add_stations()
        self.add_cars(self.cars[:n_cars])
        for tick in range(-1, n_ticks + 1):
            tick_start = saved_at + timedelta(minutes=15 * tick)
            skip_telemetry = tick in (2, n_ticks)
            self.add_tick(
                tick_start, [] if skip_telemetry else self.cars[: n_cars + max(tick, 0)]
            )

    def add_stations(self) -> None:
        for station_id in self.stations:
            x, y = self.pick(self.spots)
            settings = {
                "base_price": self.pick([40.0, 50.0, 50.0, 62.5]),
                "capacity": self.pick([0, 1, 1, 2, 2, 3, 5]),
            }
            self.add(
                "stations",
                station_id=station_id,
                station_name="Yard",
                x=x,
                y=y,
                **settings,
            )
        for station_id in self.named_stations:
            if (price := self.pick(PRICES)) is not None:
                self.add("station_prices", station_id=station_id, price=price)
        hourly_prices = [
            self.pick([*PRICES, math.nan])
            for _ in range({3: 0, 5: 3}.get(self.fleet_id, 9))
        ]
        self.add(
            "price_outlooks",
            prices=hourly_prices,
            current_idx=self.pick([0, 1, 2]),
            station_capacity={1: 18, 2: 0}.get(self.fleet_id),
        )

    def add_cars(self, saved_car_ids: list[str]) -> None:
        for car_id in saved_car_ids:
            flags = {
                "managed": self.pick([False, True]),
                "emergency_charging": self.flag(),
                "was_charging": self.flag(),
            }
            self.add(
                "car_states",
                car_id=car_id,
                sessions_used=self.pick([None, 0, 0, 1, 2, 4]),
                **flags,
                **self.readings(),
            )
        for car_id in self.cars:
            station_id, slots = (
                self.pick(self.named_stations + self.named_stations[-1:]),
                self.slots(self.now),
            )
            if self.random.random() < 0.7:
                plan_fields = {
                    "planned_soc": self.pick([0.2, 0.3, 0.5]),
                    "planned_at_idx": self.now - self.pick([1, 2, 15, 16]),
                }
                self.add(
                    "car_plans",
                    car_id=car_id,
                    station_id=station_id,
                    reserved_slots=slots,
                    **plan_fields,
                )
            extra_bookings = [
                (self.pick(self.named_stations), slot)
                for slot in self.slots(self.now)[:1]
            ]
            for booked_station_id, slot in sorted(
                {
                    *[(station_id, slot) for slot in slots[self.pick([0, 0, 1]) :]],
                    *extra_bookings,
                }
            ):
                self.add(
                    "bookings",
                    station_id=booked_station_id,
                    slot_idx=slot,
                    car_id=car_id,
                )
        states = [[self.random.randrange(3) for _ in range(13)] for _ in range(4)]
        for idx, car_id in enumerate(self.cars[::2]):
            for step in self.random.sample(
                range(2_000),
                720 if (self.fleet_id, idx) == (1, 0) else self.random.randrange(9),
            ):
                transition = {
                    "action": self.random.randrange(4),
                    "reward": self.pick([-5.0, -1.0, 7.25, 20.0]),
                }
                self.add(
                    "q_transitions",
                    car_id=car_id,
                    step=step,
                    state=self.pick(states[:3]),
                    next_state=self.pick(states),
                    **transition,
                )

    def times(self, tick_start: datetime) -> dict:
        arrived_at = tick_start + timedelta(minutes=self.pick([0, 0, 1, 5, 10, 14]))
        delay = timedelta(
            minutes=self.pick([0, 0, 0, 1, -5, 15, 15, 70]),
            microseconds=self.pick([0, 0, 1]),
        )
        return {"arrived_at": arrived_at, "ts": arrived_at - delay}

    def add_tick(self, tick_start: datetime, active_car_ids: list[str]) -> None:
        slot = tick_start.hour * 4 + tick_start.minute // 15
        for car_id in self.random.choices(
            [*active_car_ids, None, ""], k=3 * len(active_car_ids) // 2
        ):
            trip = {
                "in_transit": self.flag(),
                "target_x": self.pick(COORDINATES),
                "target_y": self.pick(COORDINATES),
            }
            timestamps = self.times(tick_start) | self.pick([{}] * 9 + [{"ts": None}])
            self.add(
                "telemetry", car_id=car_id, **timestamps, **self.readings(), **trip
            )
            self.add_raw(
                "cars_real",
                tick_start,
                self.rows["telemetry"][-1] | {"id": self.pick([car_id] * 9 + [17])},
                0.2,
            )
        for station_id in self.random.choices(
            [*self.named_stations, None], k=len(self.stations) + 3
        ):
            self.add(
                "price_updates",
                station_id=station_id,
                interval_idx=slot,
                **self.times(tick_start),
                **self.meter(),
            )
        for car_id in self.random.choices(self.cars, k=3 * len(active_car_ids) // 2):
            self.add(
                "charging_commands",
                car_id=car_id,
                **self.times(tick_start),
                **self.command(tick_start, slot),
            )
            self.add_raw(
                "charging_commands", tick_start, self.rows["charging_commands"][-1], 0.2
            )
        self.add_raw(
            "energy_data",
            tick_start,
            self.price_message(self.pick([slot, slot, None, 32, 64])),
        )
        self.add_raw("charging_commands", tick_start, self.status_message())

    def meter(self) -> dict:
        occupancy = {
            "active_chargers": self.pick([None, 0, 1, 2, 3, 7]),
            "capacity": self.pick([None, 0, 5]),
        }
        return {
            "current_price": self.pick(PRICES),
            "base_price": self.pick(PRICES),
            **occupancy,
        }

    def command(self, tick_start: datetime, slot: int) -> dict:
        return {
            "car_group": self.pick(GROUPS),
            "action": self.pick(ACTIONS),
            "station_id": self.pick([*self.named_stations[-5:], None]),
            "station_x": self.pick(COORDINATES),
            "station_y": self.pick(COORDINATES),
            "interval_idx": self.pick([None, slot]),
            "day_of_week": self.pick([None, tick_start.weekday()]),
            "reason": self.pick(REASONS),
            "power_kw": self.pick([None, 0.0, 11.0]),
            "charging_price": self.pick(PRICES),
            "reserved": self.flag(),
            "reserved_slots": self.pick([None, self.slots(slot), self.slots(slot)]),
            "new_soc": self.pick(SOCS),
        }

    def some_stations(self) -> list[str]:
        return self.random.sample(
            self.named_stations,
            self.random.randrange(min(4, len(self.named_stations) + 1)),
        )

    def price_message(self, slot: int | None) -> dict:
        def make_price_components() -> dict:
            return {
                "instant_price": self.pick(PRICES[:4]),
                "hist_price": self.pick([None, "n/a", 41]),
                "compound_boost": self.flag(),
            }

        def make_station_entry() -> dict:
            hourly_profile = {
                str(hour): {
                    "peak_count": self.pick([None, 1, 3]),
                    "total_count": self.pick([3, 4, 5]),
                }
                for hour in (0, 9, 23)
            }
            return (
                self.meter()
                | make_price_components()
                | {
                    "price_state": self.pick(["peak", 3]),
                    "hourly_profile": self.pick(
                        [None, {}, hourly_profile, hourly_profile]
                    ),
                }
            )

        stations = self.pick(
            [None, *[{name: make_station_entry() for name in self.some_stations()}] * 4]
        )
        message_type = self.pick(["DYNAMIC_PRICE"] * 6 + ["dynamic_price"])
        top_level_fields = (
            self.meter()
            | make_price_components()
            | {"current_price": self.pick([None, "50", 0, 47.5])}
        )
        return top_level_fields | {
            "type": message_type,
            "interval_idx": slot,
            "stations": stations,
        }

    def status_message(self) -> dict:
        def make_price_curve() -> list[float]:
            return [self.pick(PRICES[3:]) for _ in range(self.pick([0, 5, 96, 96, 96]))]

        def make_group_metrics() -> dict:
            counts = {
                name: self.pick([None, 0, 2, 9])
                for name in ("charge_count", "emergency_count", "car_count")
            }
            return counts | {
                "avg_cost_eur": self.pick([None, 0.125]),
                "avg_soc": self.pick(SOCS),
            }

        agent_stats = {
            car_id: {"epsilon": 0.75, "steps": self.pick([1, 8, None])}
            for car_id in self.random.sample(self.cars, 2)
        }
        return {
            "type": "RESERVATION_STATUS",
            "car_id": self.cars[0],
            "projected_prices": make_price_curve(),
            "reservation_counts_per_station": {
                name: dict.fromkeys(self.slots(90), 2) for name in self.some_stations()
            },
            "stations": {
                name: {"projected_prices": make_price_curve()}
                for name in self.some_stations()
            },
            "group_metrics": self.pick(
                [
                    None,
                    *[
                        {
                            group: make_group_metrics()
                            for group in self.random.sample(GROUPS[1:6], 3)
                        }
                    ]
                    * 4,
                ]
            ),
            "q_agent_stats": self.pick([None, {"per_car": agent_stats}]),
        }

    def add_raw(
        self, topic: str, tick_start: datetime, fields: dict, sample_rate: float = 1.0
    ) -> None:
        """Add a JSON message with probability ``sample_rate``.

        Some messages are deliberately corrupted or sent to an unknown topic.
        """
        if self.random.random() > sample_rate:
            return
        timestamps = self.times(tick_start)
        body = {
            name: value
            for name, value in fields.items()
            if not isinstance(value, datetime)
        }
        body |= {
            "group": body.get("car_group"),
            "timestamp": (timestamps["ts"] - EPOCH).total_seconds(),
        }
        body |= self.pick(
            [{}] * 5
            + [
                {
                    "current_soc": "0.5",
                    "reason": 4,
                    "reserved_slots": "[1]",
                    "x": {"x": 1},
                    "plugged_in": [True],
                }
            ]
        )
        text = json.dumps(
            body, ensure_ascii=self.pick([False, True]), indent=self.pick([None, 1])
        )
        malformed_payloads = [
            None,
            "",
            "null",
            f"[{text}]",
            text[:-1],
            text + "}",
            text + text,
            f"{text},{text}",
            text.replace('"', "'"),
        ]
        payload = self.pick(
            [text] * 8
            + [
                f" {text}\n",
                self.pick(malformed_payloads),
                self.pick(malformed_payloads),
            ]
        )
        self.add(
            "topic_messages",
            arrived_at=timestamps["arrived_at"],
            topic=self.pick([topic] * 30 + ["alarms"]),
            payload=payload,
        )
