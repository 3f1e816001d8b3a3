"""Performance metrics for the cost-rule and learning policies, computed from the command log."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ampyard.functions import labels
from ampyard.functions.charging import SESSIONS_PER_DAY
from ampyard.functions.clock import day_of, is_late, tick_of, tick_start
from ampyard.functions.labels import (
    is_start,
    is_start_or_stop,
    contains_ignore_case,
    policy_of_group,
)
from ampyard.functions.policy import COST_RULE_GROUP, LEARNING_GROUP, POLICIES
from ampyard.functions.prices import energy_cost_eur
from ampyard.functions.values import case_when, fill, ratio_or_zero
from ampyard.operators.primitives.keyed import get_latest_rows

# Load thresholds, in cars per charger, for the stressed, saturated and paralysed zones.
STRESSED_LOAD = 3.3
SATURATED_LOAD = 8.2
PARALYSED_LOAD = 12.3


def _metric_input_columns() -> list[Column]:
    """Return the metric input columns for a start or stop command. A charge is a start with a non-zero price."""
    price = F.col("charging_price")
    return [
        policy_of_group(F.col("car_group")).alias("policy"),
        F.when(is_start() & (price != 0), energy_cost_eur(price)).alias("charge_eur"),
        contains_ignore_case(F.col("reason"), "emergency").alias("emergency"),
        fill(F.col("new_soc"), 0.0).alias("soc"),
    ]


def _get_distinct_metric_inputs(
    charging_commands: DataFrame, *keys: Column | str
) -> DataFrame:
    return (
        charging_commands.filter(is_start_or_stop())
        .select("seq", *keys, *_metric_input_columns())
        .distinct()
    )


def _totals(policy: str) -> Column:
    """Aggregate one policy's metrics into a struct. Averages over no rows default to 0."""
    matches_policy = F.col("policy") == policy
    cost = F.when(matches_policy, F.col("charge_eur"))
    return F.struct(
        F.lit(policy).alias("policy"),
        F.count_if(matches_policy).alias("car_count"),
        F.count(cost).alias("charge_count"),
        F.count_if(matches_policy & F.col("emergency")).alias("emergency_count"),
        fill(F.sum(cost), 0.0).alias("total_cost_eur"),
        fill(F.avg(cost), 0.0).alias("avg_cost_eur"),
        fill(F.avg(F.when(matches_policy, F.col("soc"))), 0.0).alias("avg_soc"),
    ).alias(policy)


def _aggregate_by_policy(inputs: DataFrame, *keys: str) -> DataFrame:
    return inputs.groupBy(*keys).agg(*map(_totals, POLICIES))


def compute_policy_metrics(commands: DataFrame, *keys: str) -> DataFrame:
    """Aggregate cars, charges, emergencies, cost and mean SoC per key, with one struct column per policy.

    The input must contain only deduplicated start and stop commands.
    """
    return _aggregate_by_policy(commands.select(*keys, *_metric_input_columns()), *keys)


def compute_policy_metrics_by_tick(charging_commands: DataFrame) -> DataFrame:
    """Compute policy metrics with one row per fleet, tick and policy, using each car's latest command per tick."""
    tick_keys = ["fleet_id", "tick_start"]
    tick = tick_start(tick_of(F.col("ts"))).alias("tick_start")
    inputs = charging_commands.filter(is_start_or_stop()).select(
        "seq", "fleet_id", tick, "car_id", *_metric_input_columns()
    )
    latest = get_latest_rows(
        inputs, [*tick_keys, "car_id"], "policy", "charge_eur", "emergency", "soc"
    )
    return _aggregate_by_policy(latest, *tick_keys).select(
        *tick_keys, F.inline(F.array(*POLICIES))
    )


def compare_policies(charging_commands: DataFrame) -> DataFrame:
    """Return both policies' values and their delta (learning minus cost rule) per fleet and metric."""

    def build_metric_row(
        name: str, field: str, scale: float = 1.0, include_delta: bool = True
    ) -> Column:
        rule_value, learning_value = (
            F.col(policy)[field] * scale for policy in POLICIES
        )
        delta = F.when(F.lit(include_delta), F.round(learning_value - rule_value, 10))
        return F.struct(
            F.lit(name).alias("metric"),
            rule_value.alias(COST_RULE_GROUP),
            learning_value.alias(LEARNING_GROUP),
            delta.alias("delta"),
        )

    metric_rows = F.array(
        build_metric_row("avg_cost_eur", "avg_cost_eur"),
        build_metric_row("emergencies", "emergency_count"),
        build_metric_row("avg_soc_pct", "avg_soc", scale=100.0),
        build_metric_row("charge_events", "charge_count", include_delta=False),
    )
    return _aggregate_by_policy(
        _get_distinct_metric_inputs(charging_commands, "fleet_id"), "fleet_id"
    ).select("fleet_id", F.inline(metric_rows))


def format_scorecard(comparison: DataFrame) -> DataFrame:
    """Format ``compare_policies`` output for display, using each metric's precision and unit."""
    formats = {
        "avg_cost_eur": (4, "", ""),
        "emergencies": (0, "", ""),
        "avg_soc_pct": (1, "%", "pp"),
        "charge_events": (0, "", ""),
    }

    def format_values(decimals: int, unit: str, delta_unit: str) -> Column:
        values = [
            F.concat(F.format_string(f"%.{decimals}f", policy), F.lit(unit)).alias(
                policy
            )
            for policy in POLICIES
        ]
        delta = F.when(
            F.col("delta").isNotNull(),
            labels.format_signed(F.col("delta"), decimals, delta_unit),
        )
        return F.struct(*values, delta.alias("delta"))

    formatted = case_when(
        *[
            (F.col("metric") == name, format_values(*spec))
            for name, spec in formats.items()
        ],
        otherwise=None,
    )
    return comparison.select("fleet_id", "metric", formatted.alias("text")).select(
        "fleet_id", "metric", "text.*"
    )


def compare_paired_cars(charging_commands: DataFrame) -> DataFrame:
    """Compare cost-rule and learning cars that share a pair number, and report which paid less per charge."""
    inputs = _get_distinct_metric_inputs(
        charging_commands, "fleet_id", "car_id"
    ).withColumns(
        {
            "pair_no": labels.pair_number(F.col("car_id")),
            "policy": labels.policy_of_id(F.col("car_id")),
        }
    )
    rule_metrics = F.col(COST_RULE_GROUP)
    learning_metrics = F.col(LEARNING_GROUP)
    saving = rule_metrics["avg_cost_eur"] - learning_metrics["avg_cost_eur"]
    cheaper_policy = case_when(
        (
            (rule_metrics["charge_count"] == 0)
            | (learning_metrics["charge_count"] == 0),
            None,
        ),
        (F.abs(saving) < 1e-9, "tie"),
        (saving > 0, LEARNING_GROUP),
        otherwise=COST_RULE_GROUP,
    )
    output_fields = {
        "charges": "charge_count",
        "cost_eur": "total_cost_eur",
        "emergencies": "emergency_count",
    }
    metric_columns = [
        metrics[field].alias(f"{prefix}_{name}")
        for name, field in output_fields.items()
        for prefix, metrics in (("h", rule_metrics), ("a", learning_metrics))
    ]
    return (
        _aggregate_by_policy(inputs.filter("pair_no != ''"), "fleet_id", "pair_no")
        .filter((rule_metrics["car_count"] > 0) & (learning_metrics["car_count"] > 0))
        .select("fleet_id", "pair_no", *metric_columns, cheaper_policy.alias("cheaper"))
    )


def classify_load_zones(car_states: DataFrame, stations: DataFrame) -> DataFrame:
    """Assign each fleet a load ``zone`` by cars per charger. Fleets with no cars or no chargers are excluded."""
    chargers = (
        stations.groupBy("fleet_id")
        .agg(F.sum("capacity").alias("chargers"))
        .filter("chargers > 0")
    )
    load = F.try_divide("count", "chargers")
    zone = case_when(
        (load < STRESSED_LOAD, "optimal"),
        (load < SATURATED_LOAD, "stressed"),
        (load <= PARALYSED_LOAD, "saturated"),
        otherwise="paralysed",
    )
    return (
        car_states.groupBy("fleet_id")
        .count()
        .join(chargers, "fleet_id")
        .select("fleet_id", zone.alias("zone"))
    )


def build_load_zone_report(zones: DataFrame, charging_commands: DataFrame) -> DataFrame:
    """Report both policies' metrics per load zone. Totals are rolled up by car, then fleet, then zone."""
    sum_columns = ["commands", "charge_events", "cost_eur", "emergencies", "soc"]
    by_car = (
        _get_distinct_metric_inputs(charging_commands, "fleet_id", "car_id")
        .groupBy("fleet_id", "policy", "car_id")
        .agg(
            F.count("*"),
            F.count("charge_eur"),
            F.sum("charge_eur"),
            F.count_if("emergency"),
            F.sum("soc"),
        )
        .toDF("fleet_id", "policy", "car_id", *sum_columns)
    )
    by_fleet = by_car.groupBy("fleet_id", "policy").agg(
        F.count("*").alias("cars"), *[F.sum(name).alias(name) for name in sum_columns]
    )
    return (
        by_fleet.join(zones, "fleet_id")
        .groupBy("zone", "policy")
        .agg(
            F.count("*").alias("fleet_count"),
            F.sum("cars").alias("car_count"),
            F.sum("charge_events").alias("charge_events"),
            ratio_or_zero(F.sum("cost_eur"), F.sum("charge_events")).alias(
                "avg_cost_eur"
            ),
            F.sum("emergencies").alias("emergencies"),
            (F.sum("soc") / F.sum("commands")).alias("avg_soc"),
        )
    )


def policy_for_start(car_group: Column) -> Column:
    """Attribute a start to a policy: the cost rule for a null or cost-rule group, otherwise learning."""
    is_cost_rule = fill(car_group, COST_RULE_GROUP) == COST_RULE_GROUP
    return case_when((is_cost_rule, COST_RULE_GROUP), otherwise=LEARNING_GROUP)


def get_distinct_starts(charging_commands: DataFrame, *columns: str) -> DataFrame:
    """Return deduplicated start commands that have a station ID, with their ``policy``."""
    policy = policy_for_start(F.col("car_group")).alias("policy")
    starts = charging_commands.filter(is_start() & (F.col("station_id") != ""))
    return starts.select("seq", "fleet_id", policy, "station_id", *columns).distinct()


def count_station_starts(charging_commands: DataFrame) -> DataFrame:
    """Count ``starts`` per policy and station."""
    starts = get_distinct_starts(charging_commands)
    return starts.groupBy("fleet_id", "policy", "station_id").agg(
        F.count("*").alias("starts")
    )


def compute_station_distribution(start_counts: DataFrame) -> DataFrame:
    """Add each station's short label and ``share`` of the policy's starts to ``count_station_starts`` output."""
    policy_totals = start_counts.groupBy("fleet_id", "policy").agg(
        F.sum("starts").alias("all_starts")
    )
    return start_counts.join(policy_totals, ["fleet_id", "policy"]).select(
        "fleet_id",
        "policy",
        "station_id",
        labels.station_label(F.col("station_id")).alias("station_label"),
        "starts",
        (F.col("starts") / F.col("all_starts")).alias("share"),
    )


def build_charging_sessions(charging_commands: DataFrame) -> DataFrame:
    """Sessionize each car's consecutive charging ticks, with each session's cost and number within the day.

    Only the latest command per tick is used. This limits the window functions to 96 rows per car per day,
    regardless of command volume.
    """
    car_keys = ["fleet_id", "car_id"]
    commands = charging_commands.filter(is_start_or_stop()).withColumns(
        {"tick": tick_of(F.col("ts")), "started": is_start()}
    )
    ticks = get_latest_rows(
        commands, [*car_keys, "tick"], "started", "station_id", "charging_price"
    ).filter("started")
    session_key = F.col("tick") - F.row_number().over(
        Window.partitionBy(*car_keys).orderBy("tick")
    )
    sessions = (
        ticks.withColumn("run", session_key)
        .groupBy(*car_keys, "run")
        .agg(
            F.min("tick").alias("tick"),
            F.count("*").alias("ticks"),
            F.min_by("station_id", "tick").alias("station_id"),
            F.count_distinct("station_id").alias("station_count"),
            F.sum(energy_cost_eur(fill(F.col("charging_price"), 0.0))).alias(
                "cost_eur"
            ),
        )
    )
    session_no = F.row_number().over(
        Window.partitionBy(*car_keys, day_of(F.col("tick"))).orderBy("tick")
    )
    return sessions.select(
        *car_keys,
        tick_start(F.col("tick")).alias("session_start"),
        "ticks",
        "station_id",
        "station_count",
        "cost_eur",
        session_no.alias("day_session_no"),
    ).withColumn("over_limit", F.col("day_session_no") > SESSIONS_PER_DAY)


def compute_slot_metrics(commands: DataFrame) -> DataFrame:
    """Aggregate commands, starts, emergencies and cost per station and 15-minute window of ``ts``.

    Expects deduplicated commands and drops late ones. This is a plain aggregation, so it also supports
    streaming DataFrames.
    """
    on_time = commands.filter(
        ~is_late(F.col("ts"), F.col("arrived_at")) & F.col("station_id").isNotNull()
    )
    window_start = tick_start(tick_of(F.col("ts"))).alias("window_start")
    return on_time.groupBy("fleet_id", "station_id", window_start).agg(
        F.count("*").alias("commands"),
        F.count_if(is_start()).alias("starts"),
        F.count_if(
            is_start() & contains_ignore_case(F.col("reason"), "emergency")
        ).alias("emergencies"),
        fill(
            F.sum(F.when(is_start(), energy_cost_eur(F.col("charging_price")))), 0.0
        ).alias("cost_eur"),
    )
