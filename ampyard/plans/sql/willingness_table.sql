-- The price limits of each charge band in EUR/MWh, the same in every fleet.
SELECT fleet_id, unnest(['emergency', 'critical', 'low', 'waiting']) AS band,
    unnest([0, 0.15, 0.3, 0.5])::DOUBLE AS soc_from, unnest([0.15, 0.3, 0.5, 0.99])::DOUBLE AS soc_below,
    unnest([NULL, 125, 90, 0])::DOUBLE AS start_limit,
    unnest([NULL, 155, 120, 30])::DOUBLE AS keep_limit
FROM stations
GROUP BY fleet_id
