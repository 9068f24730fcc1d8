-- Per conversation: the latest user message, its first standalone 5-6 digit number, and the store to route to.
WITH m AS (SELECT DISTINCT * FROM chat_messages),
last AS (
  SELECT conversation_id,
         coalesce(arg_max(coalesce(content, ''), turn) FILTER (WHERE role = 'user'), '') AS last_user_text
  FROM m GROUP BY conversation_id
),
x AS (
  SELECT conversation_id, last_user_text,
    TRY_CAST(NULLIF(regexp_extract(last_user_text, '(?:^|[^\p{L}\p{N}_])([0-9]{5,6})(?:[^\p{L}\p{N}_]|$)', 1), '') AS BIGINT)
      AS mentioned_id
  FROM last
)
SELECT conversation_id, last_user_text, mentioned_id,
  CASE WHEN s.store_id IS NOT NULL THEN mentioned_id ELSE 57311 END AS store_id, s.store_id IS NOT NULL AS routed
FROM x LEFT JOIN (SELECT DISTINCT store_id FROM store_master) s ON x.mentioned_id = s.store_id
