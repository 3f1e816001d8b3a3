-- The price at each car's home station against the most that the car would pay.
WITH cars AS (
    SELECT fleet_id, car_id, coalesce(current_soc, 1) AS soc, was_charging,
        coalesce(station_id, (SELECT min(s.station_id) FROM stations s WHERE s.fleet_id = c.fleet_id))
            AS station_id
    FROM car_states c LEFT JOIN car_plans USING (car_id)
), bids AS (
    SELECT cars.fleet_id, car_id, soc, station_id AS home_station_id,
        coalesce(nullif(price, 0), base_price, 50) AS price,
        (CASE WHEN soc < 0.3 THEN 125 WHEN soc < 0.5 THEN 90 WHEN soc < 1.01 THEN 0 ELSE 25 END
            + if(was_charging, 30, 0))::DOUBLE AS max_price
    FROM cars LEFT JOIN station_prices USING (station_id) LEFT JOIN stations USING (station_id)
)
SELECT fleet_id, car_id, home_station_id, price, max_price,
    CASE WHEN soc >= 0.99 THEN false WHEN soc < 0.15 THEN true ELSE price <= max_price END AS wants_charge
FROM bids
