-- Starts per fleet, policy and station, and their share of the policy's starts.
WITH counts AS (
    SELECT fleet_id, if(coalesce(car_group, 'heuristic') = 'heuristic', 'heuristic', 'ai') AS policy, station_id,
        upper(replace(station_id, 'station_', '')) AS station_label, count(DISTINCT seq) AS starts
    FROM charging_commands
    WHERE action = 'START_CHARGING' AND station_id IS NOT NULL
    GROUP BY ALL
)
SELECT *, starts / sum(starts) OVER (PARTITION BY fleet_id, policy) AS share FROM counts
