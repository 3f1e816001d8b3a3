-- The reward of each of a learner's four actions on the saved board.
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
), nearest AS (
    SELECT fleet_id, car_id, station_id, coalesce(c.x, 5) - s.x AS dx, coalesce(c.y, 5) - s.y AS dy,
        sqrt(dx * dx + dy * dy) AS distance_km,
        (row_number() OVER (PARTITION BY car_id ORDER BY round(distance_km, 9), station_id) - 1)::INT AS choice
    FROM car_states c JOIN stations s USING (fleet_id)
    QUALIFY choice < 3
), options AS (
    SELECT car_id, choice AS action, station_id, distance_km, base_price,
        coalesce(nullif(price, 0), base_price) AS price,
        (SELECT count(*) FROM free WHERE free.station_id = nearest.station_id) AS room
    FROM nearest JOIN stations USING (station_id) LEFT JOIN station_prices USING (station_id)
), actions AS (
    SELECT fleet_id, car_id, current_soc AS soc, unnest([0, 1, 2, 3]) AS action
    FROM car_states JOIN fleets USING (fleet_id)
    WHERE car_group = 'ai' AND current_soc >= 0.15 AND current_soc < 0.5
)
SELECT fleet_id, car_id, action, station_id,
    least(ceil((1 - soc) * 60 * 1.15 / 2.75), coalesce(room, 0))::INT AS slot_count,
    if(slot_count = 0, if(soc < 0.3, -5, -1),
        (2 - price / base_price) * slot_count - 2 * (0.4 * distance_km * base_price / 1000) + if(soc < 0.3, 3, 1)
    ) AS reward
FROM actions LEFT JOIN options USING (car_id, action)
