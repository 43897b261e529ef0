-- How each past request ends with at most two attempts.
WITH attempts AS (
    SELECT league_id, run_at,
           row_number() OVER (PARTITION BY league_id, run_at ORDER BY fetched_at, reply_id)::INT AS attempts,
           reply_id, status, error, coalesce(status = 200 AND try(json_type(body)) = 'ARRAY', false) AS succeeded
    FROM (SELECT DISTINCT * FROM standing_replies)
)
SELECT * FROM attempts
WHERE attempts <= 2
QUALIFY row_number() OVER (PARTITION BY league_id, run_at ORDER BY (attempts = 1 AND succeeded) DESC, attempts DESC) = 1
