-- Provider 2's replies and failures per hour.
WITH replies AS (
    SELECT 'teams' AS entity, * FROM team_replies
    UNION
    SELECT 'standings', * FROM standing_replies
)
SELECT entity, date_trunc('hour', fetched_at) AS hour_start, count(*) AS replies,
       count(*) FILTER (status IS NULL) AS no_status,
       count(*) FILTER (status <> 200) AS http_errors,
       count(*) FILTER (status = 200 AND try(json_type(body)) IS DISTINCT FROM 'ARRAY') AS bad_bodies,
       count(*) FILTER (stored_at > fetched_at + INTERVAL 1 HOUR) AS late_replies
FROM replies
GROUP BY ALL
