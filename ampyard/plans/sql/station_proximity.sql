-- Every report against every station of its fleet; those within 0.3 km count.
SELECT fleet_id, station_id, date_trunc('hour', ts) AS hour_start, count(DISTINCT seq) AS reports,
    count(DISTINCT car_id) AS cars, count(DISTINCT car_id) FILTER (plugged_in) AS plugged_cars
FROM telemetry t JOIN stations s USING (fleet_id)
WHERE car_id <> '' AND ts IS NOT NULL AND sqrt((t.x - s.x) * (t.x - s.x) + (t.y - s.y) * (t.y - s.y)) <= 0.3
GROUP BY ALL
