-- Each station's price per tick of the raw command topic, with the counts of the newest statuses by then.
WITH objects AS (
    SELECT DISTINCT seq, fleet_id, arrived_at, topic, try_cast(payload AS JSON) AS body
    FROM topic_messages
    WHERE json_type(body) = 'OBJECT' AND topic = 'charging_commands'
), messages AS (
    SELECT seq, fleet_id, body, time_bucket(INTERVAL 15 MINUTE, arrived_at) AS quarter,
        coalesce((body->>'type') = 'RESERVATION_STATUS', false) AS is_status
    FROM objects
    WHERE is_status OR (json_type(body->'car_id') = 'VARCHAR' AND (body->>'car_id') <> '')
), ticks AS (
    SELECT DISTINCT fleet_id, quarter AS tick_start,
        max(quarter) FILTER (is_status) OVER (PARTITION BY fleet_id ORDER BY quarter) AS status_quarter
    FROM messages
), newest AS (
    SELECT tick_start, body->>'car_id' AS car_id, body->>'action' AS action,
        if((body->>'action') = 'START_CHARGING', body->>'station_id', NULL) AS place, max(seq) AS seq
    FROM ticks JOIN messages USING (fleet_id)
    WHERE quarter <= tick_start AND NOT is_status
    GROUP BY ALL
), present AS (
    SELECT tick_start, s.place AS station_id, count(*) AS cars
    FROM (SELECT * FROM newest WHERE action = 'START_CHARGING') s
    LEFT JOIN (SELECT * FROM newest WHERE action = 'STOP_CHARGING') e USING (tick_start, car_id)
    WHERE e.seq IS NULL OR s.seq > e.seq
    GROUP BY ALL
), reserved AS (
    SELECT quarter AS status_quarter, key AS station_id, max(seq) AS status_seq, arg_max(value, seq) AS by_slot
    FROM (
        SELECT quarter, seq, unnest(
            map_entries(try_cast(body->'reservation_counts_per_station' AS MAP(VARCHAR, JSON))), recursive := true)
        FROM messages
        WHERE is_status
    )
    WHERE json_type(value) = 'OBJECT'
    GROUP BY ALL
), history AS (
    SELECT *, coalesce(cars, 0) / greatest(capacity, 1) AS in_use,
        if(count(*) OVER earlier >= 4, avg((in_use > 0.6)::INT) OVER earlier, NULL) AS peak_freq,
        base_price * CASE WHEN in_use <= 0.3 THEN 0.6 WHEN in_use <= 0.6 THEN 1 ELSE 1.8 END AS instant_price,
        [try_cast((by_slot->('/' || slot))::VARCHAR AS INT) FOR slot IN range(96)] AS counts
    FROM ticks JOIN stations USING (fleet_id)
    LEFT JOIN present USING (station_id, tick_start)
    LEFT JOIN reserved USING (station_id, status_quarter)
    WINDOW earlier AS (
        PARTITION BY station_id, hour(tick_start) ORDER BY tick_start
        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    )
)
SELECT fleet_id, station_id, tick_start, coalesce(cars, 0) AS active_chargers,
    (0.6 * instant_price + 0.4 * coalesce(base_price * (0.6 + 1.2 * peak_freq), instant_price))
        * if(in_use > 0.6 AND peak_freq >= 0.6, 1.3, 1) AS current_price,
    status_seq, [slot::INT FOR slot IN range(96) IF counts[slot + 1] IS NOT NULL] AS booked_slots,
    [n FOR n IN counts IF n IS NOT NULL] AS booked_counts
FROM history
