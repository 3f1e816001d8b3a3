-- Each fleet's headline price in its last 120 ticks.
WITH objects AS (
    SELECT DISTINCT seq, fleet_id, arrived_at, topic, try_cast(payload AS JSON) AS body
    FROM topic_messages
    WHERE json_type(body) = 'OBJECT'
), messages AS (
    SELECT fleet_id, seq, body, time_bucket(INTERVAL 15 MINUTE, arrived_at) AS quarter,
        coalesce(try_cast((body->'interval_idx')::VARCHAR AS INT), 0) AS slot,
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
    QUALIFY seq = max(seq) OVER (PARTITION BY fleet_id, quarter, slot)
)
SELECT fleet_id, (1 - row_number() OVER (PARTITION BY fleet_id ORDER BY seq DESC))::INT AS history_offset,
    seq, time_label, price, active_chargers
FROM headlines
QUALIFY history_offset > -120
