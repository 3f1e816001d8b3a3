-- Each station's last priced update, else its saved price, and the price that the controller would use.
WITH updates AS (
    SELECT seq, arrived_at, current_price,
        coalesce(station_id, (SELECT min(s.station_id) FROM stations s WHERE s.fleet_id = u.fleet_id)) AS station_id
    FROM price_updates u
    WHERE current_price IS NOT NULL
), newest AS (
    SELECT station_id, arg_max(current_price, seq) AS new_price, max(seq) AS source_seq
    FROM updates
    WHERE station_id IS NOT NULL
    GROUP BY station_id
)
SELECT station_id, coalesce(new_price, price) AS price, source_seq,
    coalesce(nullif(coalesce(new_price, price), 0), base_price, 50) AS effective_price
FROM newest FULL JOIN station_prices USING (station_id) FULL JOIN stations USING (station_id)
