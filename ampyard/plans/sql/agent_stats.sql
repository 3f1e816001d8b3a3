-- Each car's steps, exploration rate, last reward and mean of its last 20 rewards.
WITH steps AS (
    SELECT *, row_number() OVER (PARTITION BY car_id ORDER BY step DESC) AS recency
    FROM (SELECT DISTINCT fleet_id, car_id, step, reward FROM q_transitions)
)
SELECT fleet_id, car_id, count(*) AS steps, greatest(0.1, 0.8 * pow(0.997, count(*))) AS epsilon,
    arg_max(reward, step) AS last_reward, avg(reward) FILTER (recency <= 20) AS avg_reward
FROM steps
GROUP BY fleet_id, car_id
