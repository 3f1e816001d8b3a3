-- Each station's chargers per policy, filled by its plugged-in cars in order of their first assignment.
WITH reports AS (
    SELECT * FROM telemetry
    WHERE car_id <> ''
    QUALIFY row_number() OVER (PARTITION BY fleet_id, car_id ORDER BY seq DESC) = 1
), assigned AS (
    SELECT car_id, arg_max(station_id, seq) AS station_id, min(seq) AS first_seq
    FROM charging_commands
    WHERE station_id IS NOT NULL
    GROUP BY car_id
), seated AS (
    SELECT station_id, car_id, coalesce(current_soc, 0) AS soc,
        CASE WHEN car_id ^@ 'h_car_' THEN 'heuristic' WHEN car_id ^@ 'a_car_' THEN 'ai' END AS policy,
        row_number() OVER (PARTITION BY station_id, policy ORDER BY first_seq) AS charger_no
    FROM reports JOIN assigned USING (car_id)
    WHERE plugged_in
), chargers AS (
    SELECT fleet_id, station_id, policy, unnest(range(1, capacity + 1))::INT AS charger_no
    FROM (SELECT *, unnest(['heuristic', 'ai']) AS policy FROM stations)
)
SELECT fleet_id, station_id, policy, charger_no, car_id, soc
FROM chargers LEFT JOIN seated USING (station_id, policy, charger_no)
