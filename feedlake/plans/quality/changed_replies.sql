-- The good teams replies whose body differs from the one before.
WITH compared AS (
    SELECT league_id, reply_id, fetched_at,
           body IS DISTINCT FROM lag(body) OVER (PARTITION BY league_id ORDER BY fetched_at, reply_id) AS changed
    FROM (SELECT DISTINCT * FROM team_replies WHERE status = 200 AND try(json_type(body)) = 'ARRAY')
), numbered AS (
    SELECT *, count(*) FILTER (changed) OVER (PARTITION BY league_id ORDER BY fetched_at, reply_id) AS version
    FROM compared
)
SELECT league_id, min(reply_id) FILTER (changed) AS reply_id, min(fetched_at) AS fetched_at, version,
       count(*) - 1 AS unchanged_after, max(fetched_at) AS last_seen
FROM numbered
GROUP BY league_id, version
