-- Meter readings, and those at peak, per hour of the day for each station and each fleet.
WITH readings AS (
    SELECT DISTINCT seq, station_id, interval_idx // 4 AS hour_of_day, coalesce(active_chargers, 0) AS active
    FROM price_updates
), by_station AS (
    SELECT fleet_id, 'station' AS scope, station_id, hour_of_day, count(seq) AS total_count,
        count(*) FILTER (active / greatest(capacity, 1) > 0.6) AS peak_count
    FROM (SELECT *, unnest(range(24))::INT AS hour_of_day FROM stations)
    LEFT JOIN readings USING (station_id, hour_of_day)
    GROUP BY fleet_id, station_id, hour_of_day
)
SELECT * FROM by_station
UNION ALL
SELECT fleet_id, 'fleet', '*', hour_of_day, sum(total_count)::BIGINT, sum(peak_count)::BIGINT
FROM by_station
GROUP BY fleet_id, hour_of_day
