-- Commands that arrived on time, per station and quarter hour of their own timestamp.
SELECT fleet_id, station_id, time_bucket(INTERVAL 15 MINUTE, ts) AS window_start, count(*) AS commands,
    count(*) FILTER (action = 'START_CHARGING') AS starts,
    count(*) FILTER (action = 'START_CHARGING' AND reason ILIKE '%emergency%') AS emergencies,
    coalesce(sum(charging_price * 2.75 / 1000) FILTER (action = 'START_CHARGING'), 0) AS cost_eur
FROM (SELECT DISTINCT * FROM charging_commands)
WHERE station_id IS NOT NULL AND arrived_at <= ts + INTERVAL 15 MINUTE
GROUP BY ALL
