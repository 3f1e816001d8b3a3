-- Each station's blended price per tick, with its occupancy recounted from all commands arrived by then.
WITH commands AS (
    SELECT *, time_bucket(INTERVAL 15 MINUTE, arrived_at) AS quarter FROM charging_commands
), ticks AS (
    SELECT DISTINCT fleet_id, quarter AS tick_start FROM commands
), newest AS (
    SELECT tick_start, car_id, action, if(action = 'START_CHARGING', station_id, NULL) AS place, max(seq) AS seq
    FROM ticks JOIN commands USING (fleet_id)
    WHERE quarter <= tick_start
    GROUP BY ALL
), present AS (
    SELECT tick_start, s.place AS station_id, count(*) AS cars
    FROM (SELECT * FROM newest WHERE action = 'START_CHARGING') s
    LEFT JOIN (SELECT * FROM newest WHERE action = 'STOP_CHARGING') e USING (tick_start, car_id)
    WHERE e.seq IS NULL OR s.seq > e.seq
    GROUP BY ALL
), readings AS (
    SELECT fleet_id, station_id, tick_start, base_price, coalesce(cars, 0) AS active_chargers,
        active_chargers / greatest(capacity, 1) AS in_use
    FROM ticks JOIN stations USING (fleet_id) LEFT JOIN present USING (station_id, tick_start)
), history AS (
    SELECT *, count(*) OVER earlier AS history_count, avg((in_use > 0.6)::INT) OVER earlier AS peak_share
    FROM readings
    WINDOW earlier AS (
        PARTITION BY station_id, hour(tick_start) ORDER BY tick_start
        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    )
)
SELECT fleet_id, station_id, tick_start, active_chargers,
    CASE WHEN in_use <= 0.3 THEN 'off_peak' WHEN in_use <= 0.6 THEN 'normal' ELSE 'peak' END AS price_state,
    if(history_count >= 4, peak_share, NULL) AS peak_freq,
    base_price * CASE price_state WHEN 'off_peak' THEN 0.6 WHEN 'normal' THEN 1 ELSE 1.8 END AS instant_price,
    coalesce(base_price * (0.6 + 1.2 * peak_freq), instant_price) AS hist_price,
    coalesce(price_state = 'peak' AND peak_freq >= 0.6, false) AS compound_boost,
    (0.6 * instant_price + 0.4 * hist_price) * if(compound_boost, 1.3, 1) AS current_price
FROM history
