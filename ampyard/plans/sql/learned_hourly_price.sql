-- Each station's expected price per hour, from the newest profile that it published.
WITH objects AS (
    SELECT DISTINCT seq, fleet_id, arrived_at, topic, try_cast(payload AS JSON) AS body
    FROM topic_messages
    WHERE json_type(body) = 'OBJECT'
), entries AS (
    SELECT seq, unnest(map_entries(try_cast(body->'stations' AS MAP(VARCHAR, JSON))), recursive := true)
    FROM objects
    WHERE topic = 'energy_data' AND (body->>'type') = 'DYNAMIC_PRICE'
), profiles AS (
    SELECT key AS station_id, arg_max(value->'hourly_profile', seq) AS profile
    FROM entries
    WHERE json_type(value->'hourly_profile') = 'OBJECT'
    GROUP BY key
)
SELECT fleet_id, station_id, hour_of_day,
    coalesce((profile->>('/' || hour_of_day || '/total_count'))::BIGINT, 0) AS total_count,
    coalesce((profile->>('/' || hour_of_day || '/peak_count'))::BIGINT, 0) AS peak_count,
    if(total_count >= 4, peak_count / total_count, NULL) AS peak_freq,
    base_price * (0.6 + 1.2 * peak_freq) AS learned_price,
    CASE WHEN peak_freq >= 0.6 THEN 'peak' WHEN peak_freq >= 0.25 THEN 'normal'
        WHEN peak_freq IS NOT NULL THEN 'off_peak' ELSE 'unknown' END AS band
FROM (SELECT *, unnest(range(24))::INT AS hour_of_day FROM stations) LEFT JOIN profiles USING (station_id)
