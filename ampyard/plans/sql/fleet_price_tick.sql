-- Each fleet's capacity-weighted price per tick, from each station's last update in it.
WITH updates AS (
    SELECT fleet_id, time_bucket(INTERVAL 15 MINUTE, ts) AS tick_start, coalesce(current_price, 50) AS price,
        coalesce(capacity, 1) AS chargers, coalesce(active_chargers, 0) AS active
    FROM price_updates
    WHERE station_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY fleet_id, station_id, tick_start ORDER BY seq DESC) = 1
)
SELECT fleet_id, tick_start, count(*) AS station_count, sum(active)::BIGINT AS active_chargers,
    sum(chargers)::BIGINT AS total_chargers, sum(price * chargers) / greatest(sum(chargers), 1) AS weighted_price
FROM updates
GROUP BY fleet_id, tick_start
