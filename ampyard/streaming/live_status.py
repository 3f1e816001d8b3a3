"""Latest values and running totals from the raw topics, computed in a single streaming aggregation."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ampyard.functions import json
from ampyard.functions.clock import day_of, tick_of
from ampyard.functions.labels import START, STOP
from ampyard.functions.policy import POLICIES
from ampyard.functions.values import fill
from ampyard.operators import intake, metrics
from ampyard.operators import message_reports as reports
from ampyard.operators.primitives.keyed import latest_value
from ampyard.sources import messages

_DISPLAY_COLUMNS = [
    "current_soc",
    "plugged_in",
    "x",
    "y",
    "in_transit",
    "target_x",
    "target_y",
]
_COMMAND_FIELDS = (
    "car_id string, group string, action string, reason string, station_id string"
)
_PRICE_PATHS = [
    "type",
    "current_price",
    *reports.STATION_PRICE_PATHS,
    *reports.PROFILE_PATHS,
]
_COMMAND_PATHS = [
    *["type", "car_id", "group", "action", "reason", "station_id", "reserved_slots"],
    *reports.STATION_STATUS_PATHS,
    *reports.GROUP_METRIC_PATHS,
    *reports.LEARNER_PATHS,
    *reports.LEARNING_SUMMARY_PATHS,
]


def build_status_stream(raw_messages: DataFrame) -> DataFrame:
    """Emit the aggregate rows updated by each micro-batch. Each unique message is parsed and counted once."""
    return _aggregate_by_subject(_parse_messages(raw_messages.dropDuplicates(["seq"])))


def split_status_tables(updates: DataFrame) -> dict[tuple[str, ...], DataFrame]:
    """Split updated rows by output table, keyed by the table name and its key columns within a fleet."""

    def select_subject(
        subject: str, key: str, *columns: Column | str, having: str = "true"
    ) -> DataFrame:
        subject_df = updates.filter(F.col("subject") == subject).filter(having)
        return subject_df.select("fleet_id", F.col("name").alias(key), *columns)

    def select_latest(subject: str, key: str, attribute: str) -> DataFrame:
        return select_subject(
            subject, key, f"{attribute}.*", having=f"{attribute} IS NOT NULL"
        )

    last_error = [
        F.col("last_error")[field].alias(f"last_error_{field}")
        for field in ("seq", "payload")
    ]
    starts_by_policy = select_subject("station", "station_id", *POLICIES)
    starts = starts_by_policy.unpivot(
        ["fleet_id", "station_id"], None, "policy", "starts"
    )
    has_status = "counts IS NOT NULL OR curve IS NOT NULL"
    return {
        ("cars", "car_id"): select_subject(
            "car", "car_id", "report", "command", "station", "plan"
        ),
        ("learners", "car_id"): select_latest("car", "car_id", "learner"),
        ("station_prices", "station_id"): select_latest(
            "station", "station_id", "price"
        ),
        ("station_profiles", "station_id"): select_latest(
            "station", "station_id", "profile"
        ),
        ("station_status", "station_id"): select_subject(
            "station", "station_id", "counts", "curve", having=has_status
        ),
        ("station_starts", "station_id"): starts.dropna(),
        ("fleet_learning",): select_latest("fleet", "name", "learning").drop("name"),
        ("group_metrics", "policy", "day"): select_subject(
            "policy", "policy", "day", *reports.GROUP_SUMS
        ),
        ("topic_counts", "topic"): select_subject(
            "topic", "topic", "messages", "used", "errors", *last_error
        ),
    }


def _parse_messages(raw_messages: DataFrame) -> DataFrame:
    """Parse each message once into at most one of ``report``, ``price``, ``command`` and ``status``."""

    def parse_payload(topic: str, schema: str, paths: list[str]) -> Column:
        return F.when(
            F.col("readable") & (F.col("topic") == topic),
            messages.decoded(schema, paths),
        )

    telemetry_schema = messages.TELEMETRY_SCHEMA.replace("id string", "id variant")
    command_or_status_schema = (
        f"{messages.STATUS_SCHEMA}, {_COMMAND_FIELDS}, reserved_slots array<int>"
    )
    payloads = F.struct(
        parse_payload(
            messages.TELEMETRY_TOPIC, telemetry_schema, ["id", *_DISPLAY_COLUMNS]
        ).alias("report"),
        parse_payload(messages.PRICE_TOPIC, messages.PRICE_SCHEMA, _PRICE_PATHS).alias(
            "price"
        ),
        parse_payload(
            messages.COMMAND_TOPIC, command_or_status_schema, _COMMAND_PATHS
        ).alias("command"),
    )
    price, command = F.col("price"), F.col("command")
    is_status = command.type.eqNullSafe(messages.STATUS_TYPE)
    error, used = intake.get_error_and_used_flags(
        F.col("report.id"), price.type, price.current_price, price.stations
    )
    return (
        messages.with_readable_flag(raw_messages)
        .select("*", F.inline(F.array(payloads)))
        .withColumns(
            {
                "error": error,
                "used": used,
                "payload": F.when(error, F.col("payload")),
                "car_id": F.coalesce(
                    json.variant_as_string(F.col("report.id")),
                    F.when(~is_status, command.car_id),
                ),
                "report": F.col("report").dropFields("id"),
                "price": F.when(price.type == messages.PRICE_TYPE, price),
                "status": F.when(is_status, command),
                "command": F.when(~is_status & (command.car_id != ""), command),
            }
        )
    )


def _aggregate_by_subject(parsed: DataFrame) -> DataFrame:
    """Aggregate messages by each ``subject`` they reference: a topic, car, station, policy or fleet.

    Each attribute is a struct whose first field is the ``seq`` of the latest message that set it.
    """
    report, price, command, status, name = map(
        F.col, ("report", "price", "command", "status", "name")
    )
    learners = status.q_agent_stats.per_car
    counts = status.reservation_counts_per_station
    start_station = F.when(
        (command.action == START) & (command.station_id != ""), command.station_id
    )

    def build_keys(subject: str, *name_arrays: Column) -> Column:
        names = F.array_distinct(
            F.array_compact(
                F.concat(*[fill(names, F.array()) for names in name_arrays])
            )
        )
        return F.transform(
            names, lambda x: F.struct(F.lit(subject).alias("subject"), x.alias("name"))
        )

    subject_keys = F.concat(
        build_keys("topic", F.array("topic")),
        build_keys("car", F.array(F.nullif("car_id", F.lit(""))), F.map_keys(learners)),
        build_keys(
            "station",
            F.array(start_station),
            *map(F.map_keys, (price.stations, status.stations, counts)),
        ),
        build_keys("policy", F.when(status.isNotNull(), F.lit(list(POLICIES)))),
        build_keys("fleet", F.when(status.q_agent_stats.isNotNull(), F.lit(["*"]))),
    )
    price_entry = price.stations[name]
    price_curve = status.stations[name].projected_prices
    slot = fill(price.interval_idx, 0).alias("interval_idx")

    def get_fields(struct: Column, names: list[str]) -> list[Column]:
        return [struct[field].alias(field) for field in names]

    attribute_specs = {
        "last_error": ("topic", F.col("error"), [F.col("payload")]),
        "report": ("car", report.isNotNull(), get_fields(report, _DISPLAY_COLUMNS)),
        "command": (
            "car",
            command.isNotNull(),
            get_fields(command, ["action", "reason"]),
        ),
        "station": (
            "car",
            command.station_id != "",
            get_fields(command, ["station_id"]),
        ),
        "plan": (
            "car",
            command.action.isin(START, STOP),
            get_fields(command, ["reserved_slots"]),
        ),
        "learner": (
            "car",
            status.isNotNull(),
            get_fields(learners[name], reports.LEARNER_FIELDS),
        ),
        "price": (
            "station",
            price.isNotNull(),
            [slot, *get_fields(price_entry, reports.STATION_PRICE_FIELDS)],
        ),
        "profile": (
            "station",
            price_entry.hourly_profile.isNotNull(),
            get_fields(price_entry, ["hourly_profile"]),
        ),
        "counts": ("station", counts[name].isNotNull(), [counts[name].alias("value")]),
        "curve": ("station", F.size(price_curve) > 0, [price_curve.alias("value")]),
        "learning": (
            "fleet",
            F.lit(True),
            get_fields(status.q_agent_stats, reports.LEARNING_SUMMARY_FIELDS),
        ),
    }
    start_policy = F.when(
        start_station.isNotNull(), metrics.policy_for_start(command.group)
    )
    group_sums = reports.group_sums(status.group_metrics[name])
    sum_specs = {
        "messages": ("topic", F.lit(1)),
        "used": ("topic", F.col("used").cast("int")),
        "errors": ("topic", F.col("error").cast("int")),
        **{
            policy: ("station", F.when(start_policy == policy, 1))
            for policy in POLICIES
        },
        **{metric: ("policy", value) for metric, value in group_sums.items()},
    }
    subject = F.col("subject")
    exploded = parsed.withColumn("subjects", subject_keys).select(
        "*", F.inline_outer("subjects")
    )
    exploded = exploded.select(
        "fleet_id",
        subject,
        name,
        F.when(subject == "policy", day_of(tick_of(F.col("arrived_at")))).alias("day"),
        "seq",
        *[
            F.when(
                (subject == subject_type) & condition, F.struct("seq", *values)
            ).alias(attribute)
            for attribute, (subject_type, condition, values) in attribute_specs.items()
        ],
        *[
            F.when(subject == subject_type, value).alias(metric)
            for metric, (subject_type, value) in sum_specs.items()
        ],
    )
    return exploded.groupBy("fleet_id", "subject", "name", "day").agg(
        *[
            latest_value(attribute, F.col(attribute).isNotNull()).alias(attribute)
            for attribute in attribute_specs
        ],
        *[F.sum(metric).alias(metric) for metric in sum_specs],
    )
