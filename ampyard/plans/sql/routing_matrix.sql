-- The 25 emptiest planned cars of each fleet and policy, with their plan's cost at every station.
WITH board AS (
    SELECT s.*, coalesce(booked, 0) AS n,
        base_price * CASE WHEN n / greatest(capacity, 1) <= 0.3 THEN 0.6
            WHEN n / greatest(capacity, 1) <= 0.6 THEN 1 ELSE 1.8 END AS price
    FROM (SELECT *, unnest(range(96))::INT AS slot_idx FROM stations) s
    LEFT JOIN (SELECT station_id, slot_idx, count(*) AS booked FROM bookings GROUP BY ALL)
        USING (station_id, slot_idx)
), free AS (
    SELECT *, row_number() OVER (PARTITION BY station_id ORDER BY price, slot_idx) AS place
    FROM board JOIN fleets USING (fleet_id)
    WHERE slot_idx >= interval_idx AND n < capacity
), urgent AS (
    SELECT fleet_id, car_id, station_id AS plan_station_id, len(reserved_slots) AS k,
        coalesce(x, 5) AS car_x, coalesce(y, 5) AS car_y,
        CASE WHEN car_id ^@ 'h_car_' THEN 'heuristic' WHEN car_id ^@ 'a_car_' THEN 'ai' END AS policy,
        row_number() OVER (PARTITION BY fleet_id, policy ORDER BY coalesce(current_soc, 1), car_id)::INT AS urgency
    FROM car_states JOIN fleets USING (fleet_id) JOIN car_plans USING (car_id)
    WHERE k > 0 AND policy IS NOT NULL
    QUALIFY urgency <= 25
), costs AS (
    SELECT fleet_id, policy, urgency, car_id, station_id, plan_station_id,
        0.4 * sqrt((car_x - x) * (car_x - x) + (car_y - y) * (car_y - y)) * base_price / 1000 AS travel_eur,
        coalesce((SELECT sum(price) FROM free WHERE free.station_id = s.station_id AND place <= k), k * base_price)
            * 2.75 / 1000 AS charge_eur
    FROM urgent JOIN stations s USING (fleet_id)
)
SELECT * EXCLUDE (plan_station_id), travel_eur + charge_eur AS total_eur,
    row_number() OVER (PARTITION BY car_id ORDER BY round(total_eur, 9), station_id) = 1 AS is_best,
    station_id = plan_station_id AS is_planned
FROM costs
