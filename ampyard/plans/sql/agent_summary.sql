-- Each fleet's learners, their total steps and their mean exploration rate.
WITH learners AS (
    SELECT fleet_id, car_id, count(DISTINCT step) AS n, greatest(0.1, 0.8 * pow(0.997, n)) AS epsilon
    FROM q_transitions
    GROUP BY fleet_id, car_id
)
SELECT fleet_id, count(car_id) AS agent_count, coalesce(sum(n), 0)::BIGINT AS steps,
    coalesce(avg(epsilon), 0.8) AS epsilon
FROM fleets LEFT JOIN learners USING (fleet_id)
GROUP BY fleet_id
