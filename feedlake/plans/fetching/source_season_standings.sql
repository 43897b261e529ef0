-- Each listed season table with its newest whole reply.
WITH answers AS (
    SELECT * FROM season_replies
    WHERE page IS NULL
    QUALIFY row_number() OVER (PARTITION BY league_id, season ORDER BY fetched_at DESC, reply_id DESC) = 1
)
SELECT league_id, season, '/standings?league=' || league_id || '&season=' || season AS url, reply_id, status,
       CASE
           WHEN reply_id IS NULL THEN 'unanswered'
           WHEN status IS NULL THEN 'request_failed'
           WHEN status <> 200 THEN 'http_error'
           WHEN try(json_type(body)) IS NULL THEN 'malformed_json'
           WHEN json_type(body) <> 'OBJECT' THEN 'not_object'
       END AS problem,
       body
FROM (SELECT DISTINCT league_id, season FROM season_requests)
LEFT JOIN answers USING (league_id, season)
