-- Each fleet's newest headline price, and the newest known value of each component.
WITH objects AS (
    SELECT DISTINCT seq, fleet_id, arrived_at, topic, try_cast(payload AS JSON) AS body
    FROM topic_messages
    WHERE json_type(body) = 'OBJECT'
), messages AS (
    SELECT fleet_id, seq, body, coalesce(try_cast((body->'interval_idx')::VARCHAR AS INT), 0) AS slot,
        map_entries(try_cast(body->'stations' AS MAP(VARCHAR, JSON))) AS entries,
        [coalesce(try_cast((e.value->'current_price')::VARCHAR AS DOUBLE), 50) FOR e IN entries] AS prices,
        [coalesce(try_cast((e.value->'capacity')::VARCHAR AS DOUBLE), 1) FOR e IN entries] AS chargers
    FROM objects
    WHERE topic = 'energy_data' AND (body->>'type') = 'DYNAMIC_PRICE'
        AND (try_cast((body->'current_price')::VARCHAR AS DOUBLE) IS NOT NULL
            OR len(json_keys(body->'stations')) > 0)
), headlines AS (
    SELECT *, printf('%02d:%02d', slot // 4, slot % 4 * 15) AS time_label,
        coalesce(try_cast((body->'current_price')::VARCHAR AS DOUBLE),
            list_dot_product(prices, chargers) / greatest(list_sum(chargers), 1)) AS price,
        coalesce(try_cast((body->'active_chargers')::VARCHAR AS INT), 0) AS active_chargers
    FROM messages
)
SELECT fleet_id, max(seq) AS seq, arg_max(time_label, seq) AS time_label, arg_max(price, seq) AS price,
    arg_max(active_chargers, seq) AS active_chargers,
    arg_max(coalesce(try_cast((body->'instant_price')::VARCHAR AS DOUBLE),
        try_cast((entries[1].value->'instant_price')::VARCHAR AS DOUBLE)), seq) AS instant_price,
    arg_max(coalesce(try_cast((body->'hist_price')::VARCHAR AS DOUBLE),
        try_cast((entries[1].value->'hist_price')::VARCHAR AS DOUBLE)), seq) AS hist_price,
    arg_max(coalesce(try_cast((body->'compound_boost')::VARCHAR AS BOOLEAN),
        try_cast((entries[1].value->'compound_boost')::VARCHAR AS BOOLEAN)), seq) AS compound_boost
FROM headlines
GROUP BY fleet_id
