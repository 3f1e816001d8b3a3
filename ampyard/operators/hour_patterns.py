"""Optimize charging hours for a single price forecast.

Cars are aggregated into counts per ``ChargingRequirement``, of which there are a few dozen, so the problem
size depends on the forecast horizon and not on the fleet size.
"""

from __future__ import annotations

import heapq
import itertools
import math
from collections import Counter
from typing import NamedTuple

import numpy as np

from ampyard.functions.charging import SESSIONS_PER_DAY

_TOLERANCE = 1e-8
# Big-M penalty per unserved car in the LP relaxation, with prices scaled to at most 1.
_PENALTY = 1e4
# A car count within this distance of an integer is treated as integral.
_INTEGRALITY_TOLERANCE = 1e-5
_AT_MOST, _AT_LEAST = 1, -1


class ChargingRequirement(NamedTuple):
    """Required charging hours, maximum session count, and whether charging must start immediately."""

    hours: int
    sessions: int
    at_once: bool


class Session(NamedTuple):
    """A contiguous block of charging hours, with the car's remaining sessions and hours at its start."""

    sessions_left: int
    hours_left: int
    start: int
    length: int


class _BranchConstraint(NamedTuple):
    """An upper (``_AT_MOST``) or lower (``_AT_LEAST``) bound on the number of cars that use a session."""

    session: Session
    sign: int
    cars: int


Pattern = tuple[Session, ...]
_PatternChoice = tuple[ChargingRequirement, Pattern]
PatternMix = dict[_PatternChoice, float]
"""Number of cars assigned to each (requirement, pattern) pair."""


def get_charging_hours(pattern: Pattern) -> list[int]:
    """Return a pattern's charging hours in ascending order."""
    return [
        hour
        for session in pattern
        for hour in range(session.start, session.start + session.length)
    ]


class PatternSolver:
    """Find the cheapest pattern per requirement by dynamic programming over remaining sessions and hours."""

    def __init__(
        self,
        prices: np.ndarray,
        max_hours: int,
        cost_adjustments: dict[Session, float] | None = None,
    ):
        horizon = len(prices)
        max_hours = min(max_hours, horizon)
        lengths = np.arange(1, max_hours + 1)[:, None]
        ends = np.arange(horizon) + lengths
        session_cost = np.append(prices, [np.inf] * max_hours)[ends - 1].cumsum(axis=0)
        cost_to_go = np.full(
            (SESSIONS_PER_DAY + 1, max_hours + 1, horizon + max_hours + 1), np.inf
        )
        cost_to_go[:, 0] = 0
        # Maps remaining (sessions, hours) to the cost to finish, indexed by the next session's length and start.
        self._costs = {}
        for sessions, hours in np.ndindex(SESSIONS_PER_DAY + 1, max_hours + 1):
            if sessions and hours:
                costs = (
                    session_cost[:hours]
                    + cost_to_go[
                        sessions - 1, hours - lengths[:hours], ends[:hours] + 1
                    ]
                )
                for session, adjustment in (cost_adjustments or {}).items():
                    if session[:2] == (sessions, hours):
                        costs[session.length - 1, session.start] += adjustment
                cost_to_go[sessions, hours, :horizon] = np.minimum.accumulate(
                    costs.min(axis=0)[::-1]
                )[::-1]
                self._costs[sessions, hours] = costs

    def cost(self, requirement: ChargingRequirement) -> float:
        """Return the total price of the cheapest pattern, or infinity if the requirement is infeasible."""
        costs = self._costs.get((requirement.sessions, requirement.hours))
        if costs is None:
            return np.inf if requirement.hours else 0.0
        return (costs[:, 0] if requirement.at_once else costs).min()

    def pattern(self, requirement: ChargingRequirement) -> Pattern:
        """Return the cheapest pattern for a feasible requirement."""
        hours, sessions, start_now = requirement
        selected, earliest = [], 0
        while hours:
            costs = self._costs[sessions, hours][
                :, earliest : 1 if start_now and not selected else None
            ]
            offset, length_idx = divmod(int(costs.T.argmin()), hours)
            selected.append(Session(sessions, hours, earliest + offset, length_idx + 1))
            sessions = sessions - 1
            hours = hours - length_idx - 1
            earliest = earliest + offset + length_idx + 2
        return tuple(selected)


def solve_min_cost_mix(
    prices: np.ndarray, capacity: np.ndarray, cars: dict[ChargingRequirement, int]
) -> PatternMix | None:
    """Return the minimum-cost integer mix within each hour's capacity, or None if infeasible.

    Uses branch and price (Barnhart et al., 1998): when the LP relaxation assigns a fractional car count to a
    session, it branches on the floor and ceiling of that count. The search is best-first, with ties going to
    the most recent node, so the first integer solution is optimal.
    """
    if not cars:
        return {}
    if sum(req.hours * count for req, count in cars.items()) > capacity.sum():
        return None
    scaled_prices = prices / max(prices.max(initial=0.0), 1.0)
    open_nodes = []
    column_pool = []
    tiebreaker = itertools.count(0, -1)

    def solve_and_enqueue(bounds: list[_BranchConstraint]) -> None:
        cost, mix = _LPRelaxation(scaled_prices, capacity, cars, bounds).solve(
            column_pool
        )
        if cost < np.inf:
            heapq.heappush(open_nodes, (round(cost, 7), next(tiebreaker), bounds, mix))

    solve_and_enqueue([])
    while open_nodes:
        *_, bounds, mix = heapq.heappop(open_nodes)
        flows = Counter()
        for (_, pattern), flow in mix.items():
            flows.update(dict.fromkeys(pattern, flow))
        fractional = [
            session
            for session, flow in flows.items()
            if abs(flow - round(flow)) >= _INTEGRALITY_TOLERANCE
        ]
        if not fractional:
            return _decompose_session_flows(flows, mix)
        # Branch on long sessions first: they are the hardest to fit, and short ones can then fill the gaps.
        session = max(
            fractional, key=lambda session: (session.length, flows[session] % 1)
        )
        floor_flow = math.floor(flows[session])
        solve_and_enqueue([*bounds, _BranchConstraint(session, _AT_MOST, floor_flow)])
        solve_and_enqueue(
            [*bounds, _BranchConstraint(session, _AT_LEAST, floor_flow + 1)]
        )
    return None


class _LPRelaxation:
    """LP relaxation allowing fractional car counts, solved by the simplex method with column generation.

    There is one constraint per requirement (all its cars are served), per hour (capacity) and per branching
    bound. The initial basis leaves every car unserved, at a penalty.
    """

    def __init__(
        self,
        prices: np.ndarray,
        capacity: np.ndarray,
        cars: dict[ChargingRequirement, int],
        bounds: list[_BranchConstraint],
    ):
        self._prices = prices
        self._needs = list(cars)
        self._bounds = bounds
        self._hour_rows = slice(len(cars), len(cars) + len(prices))
        self._bound_rows = slice(self._hour_rows.stop, None)
        self._limits = np.array(
            [*cars.values(), *capacity, *[bound.cars for bound in bounds]], dtype=float
        )
        signs = np.array(
            [0] * len(cars)
            + [_AT_MOST] * len(prices)
            + [bound.sign for bound in bounds]
        )

        # Track each column with its cost and pattern choice, starting with only the slack columns.
        self._columns = np.diag(signs).astype(float)
        self._costs = np.zeros(len(signs))
        self._choices: list[_PatternChoice | None] = [None] * len(signs)
        self._basis = list(self._choices)
        self._basis_costs = np.where(signs == _AT_MOST, 0.0, _PENALTY)
        self._inverse = np.eye(len(signs))
        # To prevent cycling, break ties as if the right-hand side were perturbed by irrational amounts.
        self._nudged_limits = np.stack(
            [np.sqrt(np.arange(len(signs)) + np.pi), self._limits], axis=1
        )

    def solve(self, column_pool: list[_PatternChoice]) -> tuple[float, PatternMix]:
        """Return the minimum cost and its mix. The cost is infinite if not every car can be served.

        Starts from the choices in ``column_pool`` and appends newly generated ones to it in place.
        """
        self._add_columns(column_pool)
        while True:
            duals = self._basis_costs @ self._inverse
            savings = self._columns @ duals - self._costs
            if savings.max() > _TOLERANCE:
                self._pivot(int(savings.argmax()))
            elif new_choices := [
                choice
                for choice in self._saving_choices(duals)
                if choice not in column_pool
            ]:
                self._add_columns(new_choices)
                column_pool += new_choices
            else:
                return self._solution()

    def _saving_choices(self, duals: np.ndarray) -> list[_PatternChoice]:
        """Return each requirement's cheapest pattern at the hour and bound duals, if its reduced cost is negative."""
        cost_adjustments = Counter()
        for bound, dual in zip(self._bounds, duals[self._bound_rows]):
            cost_adjustments[bound.session] -= dual
        solver = PatternSolver(
            self._prices - duals[self._hour_rows],
            max(self._needs).hours,
            cost_adjustments,
        )
        improvable = [
            req
            for req, dual in zip(self._needs, duals)
            if dual - solver.cost(req) > _TOLERANCE
        ]
        return [(req, solver.pattern(req)) for req in improvable]

    def _add_columns(self, choices: list[_PatternChoice]) -> None:
        columns = np.zeros((len(choices), len(self._limits)))
        for column, (req, pattern) in zip(columns, choices):
            column[self._needs.index(req)] = 1
            column[self._hour_rows][get_charging_hours(pattern)] = 1
            column[self._bound_rows] = [
                bound.session in pattern for bound in self._bounds
            ]
        self._columns = np.vstack([self._columns, columns])
        self._costs = np.append(self._costs, columns[:, self._hour_rows] @ self._prices)
        self._choices += choices

    def _pivot(self, entering: int) -> None:
        direction = self._inverse @ self._columns[entering]
        candidate_rows = np.flatnonzero(direction > _TOLERANCE)
        ratios = (self._inverse[candidate_rows] @ self._nudged_limits).T / direction[
            candidate_rows
        ]
        leaving = candidate_rows[np.lexsort(ratios.round(7))[0]]
        pivot_row = self._inverse[leaving] / direction[leaving]
        self._inverse -= np.outer(direction, pivot_row)
        self._inverse[leaving] = pivot_row
        self._basis[leaving], self._basis_costs[leaving] = (
            self._choices[entering],
            self._costs[entering],
        )

    def _solution(self) -> tuple[float, PatternMix]:
        basic_values = self._inverse @ self._limits
        if basic_values[self._basis_costs == _PENALTY].sum() > _INTEGRALITY_TOLERANCE:
            return np.inf, {}
        mix = {
            choice: value for choice, value in zip(self._basis, basic_values) if choice
        }
        return float(self._basis_costs @ basic_values), mix


def _decompose_session_flows(flows: Counter, mix: PatternMix) -> PatternMix:
    """Decompose integer car counts per session into patterns, assigning the earliest available cars first."""
    car_counts = Counter()
    for (req, _), flow in mix.items():
        car_counts[req] += flow
    groups = [(req, (), round(count)) for req, count in car_counts.items()]
    for session in sorted(
        flows, key=lambda session: (-session.sessions_left, session.start)
    ):
        remaining_flow = round(flows[session])
        groups.sort(
            key=lambda group: (
                max(get_charging_hours(group[1]), default=-2) + 2,
                not group[0].at_once,
            )
        )
        for index, (req, pattern, count) in enumerate(list(groups)):
            if (
                req.sessions - len(pattern),
                req.hours - len(get_charging_hours(pattern)),
            ) == session[:2] and min(remaining_flow, count):
                assigned = min(remaining_flow, count)
                groups[index], remaining_flow = (
                    req,
                    pattern,
                    count - assigned,
                ), remaining_flow - assigned
                groups.append((req, (*pattern, session), assigned))
    return {(req, pattern): count for req, pattern, count in groups if count}
