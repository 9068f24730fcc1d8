-- Store routing per conversation from the user message with the highest turn.
WITH m AS (SELECT DISTINCT * FROM chat_messages),
last AS (
  SELECT conversation_id, coalesce(arg_max(coalesce(content, ''), turn) FILTER (WHERE role = 'user'), '') AS t
  FROM m GROUP BY conversation_id
),
x AS (
  SELECT conversation_id,
    TRY_CAST(NULLIF(regexp_extract(t, '(?:^|[^\p{L}\p{N}_])([0-9]{5,6})(?:[^\p{L}\p{N}_]|$)', 1), '') AS BIGINT) AS mid
  FROM last
)
SELECT conversation_id, CASE WHEN s.store_id IS NOT NULL THEN mid ELSE 57311 END AS store_id, s.store_id IS NOT NULL AS routed
FROM x LEFT JOIN (SELECT DISTINCT store_id FROM store_master) s ON x.mid = s.store_id
