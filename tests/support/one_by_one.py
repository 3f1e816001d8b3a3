"""Sequential, pure-Python reference implementation of the controller. It shares no code with the library."""

from __future__ import annotations

import math
from collections import Counter, defaultdict
from datetime import datetime, timedelta

from tests.support.rows import group_rows, read_rows

TICK_INTERVAL = timedelta(minutes=15)
REPORTED_COLUMNS = (
    "car_group",
    "current_soc",
    "current_battery_kwh",
    "priority",
    "plugged_in",
    "x",
    "y",
)


def coalesce(value, default):
    return default if value is None else value


def get_soc(car: dict) -> float:
    return coalesce(car["current_soc"], 1.0)


def distance(car: dict, station: dict) -> float:
    dx = coalesce(car["x"], 5.0) - station["x"]
    dy = coalesce(car["y"], 5.0) - station["y"]
    return math.sqrt(dx * dx + dy * dy)


def sort_by_distance(car: dict, stations: list[dict]) -> list[dict]:
    return sorted(
        stations,
        key=lambda station: (round(distance(car, station), 9), station["station_id"]),
    )


def count_slots_needed(soc: float) -> int:
    if soc < 0.15:
        return math.ceil((0.5 - soc) * 60 / 2.75)
    return math.ceil((1 - soc) * 60 * 1.15 / 2.75) if soc < 0.5 else 0


def floor_to_quarter_hour(ts: datetime) -> datetime:
    return ts.replace(minute=ts.minute // 15 * 15, second=0, microsecond=0)


def ticks_with_telemetry(
    saved_at: datetime, reports: list[dict], updates: list[dict]
) -> list[datetime]:
    return sorted(
        {
            floor_to_quarter_hour(row["arrived_at"])
            for row in reports
            if row["arrived_at"] >= saved_at
        }
    )


def generate_tick_times(
    saved_at: datetime, reports: list[dict], updates: list[dict]
) -> list[datetime]:
    """Return tick start times from the first message through four ticks after the last."""
    messages = [row for row in reports if row["car_id"]] + updates
    arrival_ticks = sorted(
        max(saved_at, floor_to_quarter_hour(row["arrived_at"])) for row in messages
    )
    return arrival_ticks and [
        arrival_ticks[0] + n * TICK_INTERVAL
        for n in range((arrival_ticks[-1] - arrival_ticks[0]) // TICK_INTERVAL + 5)
    ]


class ReferenceController:
    """In-memory controller that loads a state snapshot from a directory and updates it one car at a time."""

    def __init__(self, data_dir: str):
        self.folder = data_dir
        self.fleets = read_rows(data_dir, "fleets")
        self.station = {
            row["station_id"]: row for row in read_rows(data_dir, "stations")
        }
        self.stations = group_rows(
            [self.station[station_id] for station_id in sorted(self.station)],
            "fleet_id",
        )
        self.prices = {
            row["station_id"]: row["price"]
            for row in read_rows(data_dir, "station_prices")
        }
        self.plans = {row["car_id"]: row for row in read_rows(data_dir, "car_plans")}
        self.cars = defaultdict(dict)
        for car in read_rows(data_dir, "car_states"):
            self.cars[car["fleet_id"]][car["car_id"]] = car
        self.held = defaultdict(list)
        self.counts = Counter()
        for row in read_rows(data_dir, "bookings"):
            self.book(row["car_id"], row["station_id"], [row["slot_idx"]])

    def book(self, car_id: str, station_id: str, slots: list[int]) -> None:
        slot_keys = [(station_id, slot) for slot in slots]
        self.held[car_id] += slot_keys
        self.counts.update(slot_keys)

    def release(self, car_id: str) -> None:
        self.counts.subtract(self.held.pop(car_id, []))

    def bookings(self) -> list[dict]:
        return [
            {"station_id": station_id, "slot_idx": slot, "car_id": car_id}
            for car_id, slot_keys in self.held.items()
            for station_id, slot in slot_keys
        ]

    def has_room(self, station: dict, slot: int) -> bool:
        return self.counts[station["station_id"], slot] < station["capacity"]

    def free(self, station: dict, current_slot: int) -> list[int]:
        return [
            slot for slot in range(current_slot, 96) if self.has_room(station, slot)
        ]

    def slot_price(self, station: dict, slot: int) -> float:
        occupancy = self.counts[station["station_id"], slot] / max(
            station["capacity"], 1
        )
        return station["base_price"] * (
            0.6 if occupancy <= 0.3 else 1.0 if occupancy <= 0.6 else 1.8
        )

    def cheapest(self, station: dict, current_slot: int, n_slots: int) -> list[int]:
        return sorted(
            sorted(
                self.free(station, current_slot),
                key=lambda slot: self.slot_price(station, slot),
            )[:n_slots]
        )

    def total(self, car: dict, station: dict, slots: list[int]) -> float:
        price_sum = sum(self.slot_price(station, slot) for slot in slots)
        return (
            0.4 * distance(car, station) * station["base_price"] + 2.75 * price_sum
        ) / 1000

    def live_price(self, station_id: str | None) -> float:
        return (
            self.prices.get(station_id)
            or self.station.get(station_id, {"base_price": 50.0})["base_price"]
        )

    def open_nearby(self, car: dict, current_slot: int) -> list[dict]:
        return sort_by_distance(
            car,
            [
                s
                for s in self.stations[car["fleet_id"]]
                if self.has_room(s, current_slot)
            ],
        )[:1]

    def replanning(self, fleet_id: int, current_slot: int) -> list[dict]:
        def has_valid_plan(car: dict) -> bool:
            plan = self.plans.get(car["car_id"])
            is_fresh = (
                plan
                and plan["planned_soc"] - get_soc(car) < 0.1
                and current_slot - plan["planned_at_idx"] < 16
            )
            return is_fresh and any(
                slot >= current_slot for slot in plan["reserved_slots"]
            )

        cars = [car for car in self.cars[fleet_id].values() if not has_valid_plan(car)]
        return sorted(cars, key=lambda car: (get_soc(car), car["car_id"]))

    def offers(
        self, car: dict, current_slot: int, choice: int | None = None
    ) -> list[tuple[dict, list[int]]]:
        """Return the candidate ``(station, slots)`` pairs for a car."""
        slots_needed, stations = (
            count_slots_needed(get_soc(car)),
            self.stations[car["fleet_id"]],
        )
        if not slots_needed:
            return []
        if get_soc(car) < 0.15:
            return [
                (station, self.free(station, current_slot)[:slots_needed])
                for station in self.open_nearby(car, current_slot)
            ]
        if choice is not None:
            stations = sort_by_distance(car, stations)[:3][choice : choice + 1]
        candidates = [
            (station, self.cheapest(station, current_slot, slots_needed))
            for station in stations
        ]
        return [
            (station, slots)
            for station, slots in candidates
            if len(slots) >= (slots_needed if choice is None else 1)
        ]

    def plan(
        self, fleet_id: int, current_slot: int, choices: dict[str, int] | None = None
    ) -> list[dict]:
        """Book slots for cars that need a new plan. ``choices`` overrides the cost rule for AI agents."""
        rows = []
        for car in self.replanning(fleet_id, current_slot):
            car_id, soc = car["car_id"], get_soc(car)
            self.release(car_id)
            self.plans.pop(car_id, None)
            is_agent = (
                choices is not None and car["car_group"] == "ai" and 0.15 <= soc < 0.5
            )
            row = {
                "fleet_id": fleet_id,
                "car_id": car_id,
                "slots_needed": count_slots_needed(soc),
                "learner": is_agent,
            }
            row |= {
                "choice": int(choices[car_id]) if is_agent else None,
                "station_id": None,
                "slots": [],
                "total_eur": None,
            }
            if offers := self.offers(car, current_slot, row["choice"]):
                station, slots = min(
                    offers, key=lambda offer: round(self.total(car, *offer), 9)
                )
                row |= {
                    "station_id": station["station_id"],
                    "slots": slots,
                    "total_eur": self.total(car, station, slots),
                }
                self.book(car_id, station["station_id"], slots)
                plan_fields = {
                    "reserved_slots": slots,
                    "planned_soc": soc,
                    "planned_at_idx": current_slot,
                }
                self.plans[car_id] = {
                    "car_id": car_id,
                    "station_id": station["station_id"],
                    **plan_fields,
                }
            rows.append(row)
        return rows

    def is_reserved(self, car: dict, current_slot: int) -> bool:
        plan = self.plans.get(car["car_id"])
        return (
            bool(plan)
            and plan["station_id"] in self.station
            and current_slot in plan["reserved_slots"]
        )

    def bucket(self, car: dict, current_slot: int) -> int:
        if get_soc(car) < (0.5 if car.get("emergency_charging") else 0.15):
            return 0
        return 1 if self.is_reserved(car, current_slot) else 2

    def wishes(
        self, car: dict, current_slot: int
    ) -> tuple[list[tuple[str, str]], str, str | None]:
        """Return a car's ranked ``(station_id, reason)`` candidates, stop reason and stop station ID.

        The stop values apply when no candidate has a free charger.
        """
        soc = get_soc(car)
        plan = self.plans.get(car["car_id"])
        stations = self.stations[car["fleet_id"]]
        target_id = (
            plan["station_id"]
            if plan
            else stations[0]["station_id"] if stations else None
        )
        has_arrived = (
            target_id in self.station and distance(car, self.station[target_id]) <= 0.3
        )
        if soc >= 0.99:
            return [], "full", None
        if self.bucket(car, current_slot) == 0:
            fallback_id = next(
                (
                    station["station_id"]
                    for station in self.open_nearby(car, current_slot)
                ),
                None,
            )
            return (
                [
                    (target_id if plan else None, "emergency"),
                    (fallback_id, "emergency"),
                ],
                "station full",
                fallback_id,
            )
        if self.bucket(car, current_slot) == 1:
            return (
                ([(target_id, "reserved")], "station full", target_id)
                if has_arrived
                else ([], "in_transit", target_id)
            )
        candidates = [(target_id, "arrived")] if has_arrived else []
        max_price = (125 if soc < 0.3 else 90 if soc < 0.5 else 0) + (
            30 if car.get("was_charging") else 0
        )
        if self.live_price(target_id) > max_price:
            return candidates, "price too high", None
        return (
            candidates
            + [
                (s["station_id"], "opportunistic")
                for s in sort_by_distance(car, stations)
            ],
            "station full",
            None,
        )

    def command(self, fleet_id: int, current_slot: int) -> list[dict]:
        """Allocate chargers and advance each car's state by one tick."""
        free_chargers = Counter(
            {
                station["station_id"]: station["capacity"]
                for station in self.stations[fleet_id]
            }
        )
        rows = []
        for car in sorted(
            self.cars[fleet_id].values(),
            key=lambda car: (
                self.bucket(car, current_slot),
                get_soc(car),
                car["car_id"],
            ),
        ):
            candidates, stop_reason, stop_station_id = self.wishes(car, current_slot)
            allocation = next(
                (
                    candidate
                    for candidate in candidates
                    if free_chargers[candidate[0]] > 0
                ),
                None,
            )
            station_id, reason = allocation or (stop_station_id, stop_reason)
            if allocation:
                free_chargers[station_id] -= 1
                previous_kwh = coalesce(car["current_battery_kwh"], 60.0)
                kwh = max(previous_kwh, min(60.0, previous_kwh + 2.75))
                car.update(
                    current_battery_kwh=kwh,
                    current_soc=kwh / 60,
                    managed=True,
                    emergency_charging=reason == "emergency",
                )
            elif car["plugged_in"]:
                keep_emergency_flag = (
                    self.bucket(car, current_slot) == 2 or reason == "full"
                )
                car.update(
                    managed=False,
                    emergency_charging=car["emergency_charging"]
                    and keep_emergency_flag,
                )
            car.update(
                plugged_in=bool(allocation),
                was_charging=bool(allocation),
                emergency_charging=bool(car["emergency_charging"]),
            )
            plan = self.plans.get(car["car_id"], {})
            command = {
                "interval_idx": current_slot,
                "charging": bool(allocation),
                "action": "START_CHARGING" if allocation else "STOP_CHARGING",
                "reason": reason,
                "station_id": station_id,
                "power_kw": 11.0 if allocation else 0.0,
                "charging_price": self.live_price(station_id) if allocation else None,
                "reserved": self.is_reserved(car, current_slot),
                "plan_station_id": plan.get("station_id"),
                "reserved_slots": plan.get("reserved_slots", []),
                "new_soc": (
                    car["current_soc"]
                    if allocation or coalesce(car["current_soc"], 0) > 0.01
                    else None
                ),
                "battery_kwh": car["current_battery_kwh"],
            }
            rows.append(car | command)
        return rows

    def tick(
        self, fleet_id: int, current_slot: int, choices: dict[str, int] | None = None
    ) -> list[dict]:
        replanned_choices = {
            row["car_id"]: row["choice"]
            for row in self.plan(fleet_id, current_slot, choices)
        }
        commands = self.command(fleet_id, current_slot)
        return [
            row
            | {
                "replanned": row["car_id"] in replanned_choices,
                "choice": replanned_choices.get(row["car_id"]),
            }
            for row in commands
        ]

    def absorb(self, fleet_id: int, reports: list[dict], updates: list[dict]) -> None:
        for report in sorted(reports, key=lambda row: row["seq"]):
            if not report["car_id"]:
                continue
            car = self.cars[fleet_id].setdefault(
                report["car_id"], {"fleet_id": fleet_id, "car_id": report["car_id"]}
            )
            if car.get("managed"):
                car.update(
                    {
                        name: report[name]
                        for name in ("priority", "x", "y")
                        if report[name] is not None
                    }
                )
                car.update(plugged_in=report["plugged_in"])
            else:
                car.update(
                    {name: report[name] for name in REPORTED_COLUMNS},
                    managed=False,
                    emergency_charging=None,
                )
        default_station_id = next(
            (station["station_id"] for station in self.stations[fleet_id]), None
        )
        for update in sorted(updates, key=lambda row: row["seq"]):
            if (
                update["current_price"] is not None
                and coalesce(update["station_id"], default_station_id) is not None
            ):
                self.prices[coalesce(update["station_id"], default_station_id)] = (
                    update["current_price"]
                )

    def clear(self, fleet_id: int, car_ids: set[str]) -> None:
        """Clear the plans and bookings of the fleet's cars and stations at the midnight rollover."""
        station_ids = {station["station_id"] for station in self.stations[fleet_id]}
        for car_id, plan in list(self.plans.items()):
            if car_id in car_ids or plan["station_id"] in station_ids:
                del self.plans[car_id]
        for car_id, slot_keys in self.held.items():
            self.counts.subtract(
                key for key in slot_keys if car_id in car_ids or key[0] in station_ids
            )
            slot_keys[:] = [
                key
                for key in slot_keys
                if car_id not in car_ids and key[0] not in station_ids
            ]

    def follow_logs(
        self, observed: list[dict] | None = None, schedule_fn=ticks_with_telemetry
    ) -> tuple[list[dict], list[dict]]:
        """Replay the logs and return per-tick commands and totals. Agents reuse the choices in ``observed``."""
        logs = [
            group_rows(read_rows(self.folder, name), "fleet_id")
            for name in ("telemetry", "price_updates")
        ]
        observed_by_tick = group_rows(observed or [], "fleet_id", "tick_start")
        commands, totals = [], []
        for fleet in self.fleets:
            fleet_id, date, processed_until = (
                fleet["fleet_id"],
                fleet["saved_at"].date(),
                datetime.min,
            )
            reports, updates = (log[fleet_id] for log in logs)
            max_seq_by_car = {}
            for start in schedule_fn(fleet["saved_at"], reports, updates):
                batches = [
                    [
                        row
                        for row in log
                        if processed_until <= row["arrived_at"] < start + TICK_INTERVAL
                    ]
                    for log in (reports, updates)
                ]
                self.absorb(fleet_id, *batches)
                if start.date() != date:
                    self.clear(
                        fleet_id,
                        {*self.cars[fleet_id], *(row["car_id"] for row in reports)},
                    )
                date, processed_until, current_slot = (
                    start.date(),
                    start + TICK_INTERVAL,
                    start.hour * 4 + start.minute // 15,
                )
                choices = observed and {
                    row["car_id"]: row["choice"]
                    for row in observed_by_tick[fleet_id, start]
                }
                rows = self.tick(fleet_id, current_slot, choices)
                for report in batches[0]:
                    max_seq_by_car[report["car_id"]] = max(
                        report["seq"], max_seq_by_car.get(report["car_id"], 0)
                    )
                is_idle = not batches[1] and not any(
                    report["car_id"] for report in batches[0]
                )
                tick_fields = {
                    "tick_start": start,
                    "day_of_week": start.weekday(),
                    "quiet": is_idle,
                }
                commands += [
                    row
                    | tick_fields
                    | {"report_seq": max_seq_by_car.get(row["car_id"])}
                    for row in rows
                ]
                totals.append(
                    {"fleet_id": fleet_id, "tick_start": start}
                    | self._totals(fleet_id, current_slot, rows)
                )
        return commands, totals

    def _totals(self, fleet_id: int, current_slot: int, rows: list[dict]) -> dict:
        slot_keys = [
            (station["station_id"], slot)
            for station in self.stations[fleet_id]
            for slot in range(current_slot, 96)
        ]
        return {
            "cars": len(rows),
            "new_plans": sum(
                row["replanned"] and row["plan_station_id"] is not None for row in rows
            ),
            "starts": sum(row["charging"] for row in rows),
            "emergencies": sum(row["reason"] == "emergency" for row in rows),
            "refused": sum(row["reason"] == "station full" for row in rows),
            "cost_eur": math.fsum(
                row["charging_price"] * 2.75 / 1000 for row in rows if row["charging"]
            ),
            "open_bookings": sum(self.counts[key] for key in slot_keys),
        }

    def each_fleet(self, step_fn, *args) -> list[dict]:
        """Run ``plan``, ``command`` or ``tick`` for every fleet at its saved slot and return all rows."""
        return [
            row
            for fleet in self.fleets
            for row in step_fn(fleet["fleet_id"], fleet["interval_idx"], *args)
        ]
