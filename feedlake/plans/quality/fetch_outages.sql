-- Each league's stretches of failed standings replies.
WITH attempts AS (
    SELECT DISTINCT league_id, reply_id, fetched_at,
           coalesce(status = 200 AND try(json_type(body)) = 'ARRAY', false) AS good
    FROM standing_replies
), numbered AS (
    SELECT *, sum(good::INT) OVER (PARTITION BY league_id ORDER BY fetched_at, reply_id) - good::INT AS good_before
    FROM attempts
)
SELECT league_id, first(reply_id ORDER BY fetched_at, reply_id) AS first_reply_id, min(fetched_at) AS started_at,
       max(fetched_at) FILTER (NOT good) AS last_failed_at,
       count(*) FILTER (NOT good) AS failures,
       max(fetched_at) FILTER (good) AS recovered_at
FROM numbered
GROUP BY league_id, good_before
HAVING failures > 0
