-- Each car's SoC drop per unit of demand over its driving legs, and one more quarter hour at that rate.
WITH reports AS (
    SELECT DISTINCT fleet_id, car_id, seq, ts, current_soc AS soc, coalesce(plugged_in, false) AS plugged,
        (CASE
            WHEN isodow(ts) = 6 OR (isodow(ts) = 5 AND hour(ts) >= 18) THEN 0.4
            WHEN isodow(ts) = 7 THEN 0.7
            WHEN isodow(ts) <= 4 AND hour(ts) < 8 THEN 0.3
            WHEN isodow(ts) <= 4 AND hour(ts) BETWEEN 16 AND 19 THEN 2.5
            ELSE 1
        END)::DOUBLE AS demand
    FROM telemetry
    WHERE car_id <> '' AND ts IS NOT NULL AND current_soc IS NOT NULL
), pairs AS (
    SELECT *, lag(soc) OVER car - soc AS lost, lag(plugged) OVER car AS was_plugged,
        epoch_us(ts) - epoch_us(lag(ts) OVER car) AS micros, lead(seq) OVER car IS NULL AS is_last
    FROM reports
    WINDOW car AS (PARTITION BY fleet_id, car_id ORDER BY ts, seq)
), rates AS (
    SELECT fleet_id, car_id, count(*) AS legs, sum(lost) / sum(demand * micros / 900e6) AS drain_rate
    FROM pairs
    WHERE NOT plugged AND NOT was_plugged AND lost >= 0 AND micros > 0 AND micros <= 1800e6
    GROUP BY fleet_id, car_id
)
SELECT fleet_id, car_id, legs, drain_rate, soc AS last_soc, demand,
    if(plugged, soc, greatest(0, soc - drain_rate * demand)) AS next_soc
FROM rates JOIN pairs USING (fleet_id, car_id)
WHERE is_last
