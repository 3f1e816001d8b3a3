"""Rolling windows of published prices, maintained as bounded keyed state."""

from __future__ import annotations

from collections.abc import Iterator
from operator import itemgetter

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from ampyard.operators import message_reports
from ampyard.operators.pricing import HISTORY_LENGTH, get_price_points
from ampyard.operators.primitives.keyed import union_all
from ampyard.sources import messages

# Points in a window are deduplicated on `moment`, which identifies a message for stations and a tick for fleets.
_POINT_FIELDS = {
    "seq": "long",
    "moment": "string",
    "interval_idx": "int",
    "current_price": "double",
    "active_chargers": "int",
}


def build_history_stream(raw_messages: DataFrame) -> DataFrame:
    """Emit the full price window of each station priced in a micro-batch. Fleet windows have a null station ID."""
    paths = dict.fromkeys(
        [*message_reports.HEADLINE_PATHS, *message_reports.STATION_PRICE_PATHS]
    )
    prices = messages.price_rows(raw_messages, *paths)
    station_points = get_price_points(message_reports.station_price_entries(prices))
    fleet_points = message_reports.headline_prices(prices)
    points = union_all(
        station_points.withColumn("moment", F.col("seq").cast("string")),
        fleet_points.withColumn("moment", F.concat_ws("/", "quarter", "interval_idx")),
    )
    point_schema = ", ".join(f"{name} {dtype}" for name, dtype in _POINT_FIELDS.items())
    return (
        points.select("fleet_id", "station_id", *_POINT_FIELDS)
        .groupBy("fleet_id", "station_id")
        .applyInPandasWithState(
            _update_history_state,
            outputStructType=f"fleet_id long, station_id string, history_offset int, {point_schema}",
            stateStructType=", ".join(
                f"{name} array<{dtype}>" for name, dtype in _POINT_FIELDS.items()
            ),
            outputMode="update",
            timeoutConf=GroupStateTimeout.NoTimeout,
        )
    )


def split_history_tables(updates: DataFrame) -> dict[tuple[str, ...], DataFrame]:
    """Split updated rows by output table, keyed by the table name and its key columns within a fleet."""
    points = updates.drop("moment")
    is_fleet_row = F.col("station_id").isNull()
    return {
        ("price_history", "station_id"): points.where(~is_fleet_row),
        ("fleet_price_history",): points.where(is_fleet_row).drop("station_id"),
    }


def _update_history_state(
    key: tuple, batches: Iterator[pd.DataFrame], state: GroupState
) -> Iterator[pd.DataFrame]:
    get_seq = itemgetter(0)
    get_dedup_key = itemgetter(1)
    points = list(zip(*state.get)) if state.exists else []
    for batch in batches:
        points += zip(*[batch[name].tolist() for name in _POINT_FIELDS])
        latest_points = {
            get_dedup_key(point): point for point in sorted(points, key=get_seq)
        }
        points = sorted(latest_points.values(), key=get_seq)[-HISTORY_LENGTH:]
    columns = tuple(map(list, zip(*points)))
    state.update(columns)
    key_columns = {
        "fleet_id": key[0],
        "station_id": key[1],
        "history_offset": range(1 - len(points), 1),
    }
    yield pd.DataFrame(key_columns | dict(zip(_POINT_FIELDS, columns)))
