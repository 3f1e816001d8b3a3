-- The blended price of each meter reading, from the earlier readings of its station and hour.
WITH readings AS (
    SELECT DISTINCT seq, s.fleet_id, station_id, s.base_price, interval_idx // 4 AS hour_of_day,
        coalesce(active_chargers, 0) / greatest(s.capacity, 1) AS in_use
    FROM price_updates JOIN stations s USING (station_id)
), history AS (
    SELECT *, count(*) OVER earlier AS history_count, avg((in_use > 0.6)::INT) OVER earlier AS peak_share
    FROM readings
    WINDOW earlier AS (
        PARTITION BY station_id, hour_of_day ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    )
)
SELECT seq, fleet_id, station_id,
    CASE WHEN in_use <= 0.3 THEN 'off_peak' WHEN in_use <= 0.6 THEN 'normal' ELSE 'peak' END AS price_state,
    history_count,
    if(history_count >= 4, peak_share, NULL) AS peak_freq,
    base_price * CASE price_state WHEN 'off_peak' THEN 0.6 WHEN 'normal' THEN 1 ELSE 1.8 END AS instant_price,
    coalesce(base_price * (0.6 + 1.2 * peak_freq), instant_price) AS hist_price,
    coalesce(price_state = 'peak' AND peak_freq >= 0.6, false) AS compound_boost,
    (0.6 * instant_price + 0.4 * hist_price) * if(compound_boost, 1.3, 1) AS replayed_price
FROM history
