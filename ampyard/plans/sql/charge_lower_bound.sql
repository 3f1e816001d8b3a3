-- The cheapest usable hours that take each car to its target.
WITH hours AS (
    SELECT fleet_id, current_idx, hour_idx, if(listed IS NULL OR isnan(listed), 999, greatest(listed, 0)) AS price
    FROM (SELECT *, unnest(range(len(prices)))::INT AS hour_idx, unnest(prices) AS listed FROM price_outlooks)
), usable AS (
    SELECT *, row_number() OVER (PARTITION BY fleet_id ORDER BY price, hour_idx) AS place
    FROM hours
    WHERE hour_idx >= current_idx
), cars AS (
    SELECT fleet_id, car_id,
        (CASE WHEN current_soc < 0.15 THEN 0.4 WHEN current_soc < 0.4 THEN 0.6
            WHEN current_soc < 0.6 THEN 0.8 ELSE 1 END)::DOUBLE AS target_soc,
        ceil(greatest(0, target_soc * 60 - current_battery_kwh) / 11)::INT AS hours_needed
    FROM car_states JOIN price_outlooks USING (fleet_id)
    WHERE current_soc IS NOT NULL AND current_battery_kwh IS NOT NULL
)
SELECT cars.fleet_id, car_id, target_soc, hours_needed, count(place) = hours_needed AS feasible,
    if(feasible AND hours_needed > 0, list(hour_idx ORDER BY hour_idx), []) AS hours,
    if(feasible, coalesce(sum(price * 11 / 1000), 0), NULL) AS cost_eur
FROM cars LEFT JOIN usable ON cars.fleet_id = usable.fleet_id AND place <= hours_needed
GROUP BY cars.fleet_id, car_id, target_soc, hours_needed
