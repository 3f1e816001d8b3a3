-- Telemetry and price updates as one feed per fleet, numbered in order of arrival.
SELECT fleet_id, row_number() OVER (PARTITION BY fleet_id ORDER BY arrived_at, kind, seq) AS event_no,
    kind, seq, arrived_at, entity_id, reading
FROM (
    SELECT fleet_id, 'CAR' AS kind, seq, arrived_at, car_id AS entity_id, current_soc AS reading FROM telemetry
    UNION
    SELECT fleet_id, 'PRICE', seq, arrived_at, station_id, current_price FROM price_updates
)
