-- Repeats, lateness and disorder per log and fleet.
WITH deliveries AS (
    SELECT 'telemetry' AS log_name, fleet_id, car_id AS sender, seq, arrived_at, ts FROM telemetry
    UNION ALL
    SELECT 'price_updates', fleet_id, station_id, seq, arrived_at, ts FROM price_updates
    UNION ALL
    SELECT 'charging_commands', fleet_id, car_id, seq, arrived_at, ts FROM charging_commands
), messages AS (
    SELECT *, max(ts) OVER (PARTITION BY log_name, fleet_id, sender ORDER BY seq) AS newest_ts
    FROM (SELECT *, count(*) AS copies FROM deliveries GROUP BY ALL)
)
SELECT log_name, fleet_id, count(*) AS messages, sum(copies - 1)::BIGINT AS repeats,
    count(*) FILTER (ts IS NULL) AS missing_ts,
    count(*) FILTER (arrived_at > ts + INTERVAL 15 MINUTE) AS late,
    count(*) FILTER (sender <> '' AND ts < newest_ts) AS out_of_order,
    max(epoch_us(arrived_at) - epoch_us(ts)) AS max_delay_us
FROM messages
GROUP BY log_name, fleet_id
