-- The next four hours of the outlook for every emergency.
WITH hours AS (
    SELECT fleet_id, current_idx, hour_idx, if(listed IS NULL OR isnan(listed), 999, greatest(listed, 0)) AS price
    FROM (SELECT *, unnest(range(len(prices)))::INT AS hour_idx, unnest(prices) AS listed FROM price_outlooks)
)
SELECT fleet_id, car_id, hour_idx, 11::DOUBLE AS power_kw, price
FROM car_states JOIN hours USING (fleet_id)
WHERE current_soc < 0.15 AND current_battery_kwh IS NOT NULL AND hour_idx BETWEEN current_idx AND current_idx + 3
