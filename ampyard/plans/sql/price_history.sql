-- Each station's last 120 updates.
SELECT fleet_id, station_id,
    (1 - row_number() OVER (PARTITION BY fleet_id, station_id ORDER BY seq DESC))::INT AS history_offset,
    seq, printf('%02d:%02d', interval_idx // 4, interval_idx % 4 * 15) AS time_label, current_price AS price,
    coalesce(active_chargers, 0) AS active_chargers
FROM (SELECT DISTINCT * FROM price_updates WHERE station_id IS NOT NULL)
QUALIFY history_offset > -120
