-- The age of each tracked league's last good replies.
WITH replies AS (
    SELECT 'teams' AS entity, * FROM team_replies
    UNION
    SELECT 'standings', * FROM standing_replies
), attempts AS (
    SELECT league_id, entity, fetched_at,
           max(if(status = 200 AND try(json_type(body)) = 'ARRAY', fetched_at, NULL))
               OVER (PARTITION BY league_id, entity) AS last_good_at
    FROM replies
)
SELECT league_id, entity, max(fetched_at) AS last_attempt_at, last_good_at,
       count(fetched_at) FILTER (last_good_at IS NULL OR fetched_at > last_good_at) AS failures_since,
       date_sub('hour', last_good_at, (SELECT max(fetched_at) FROM replies)) AS age_hours
FROM (SELECT DISTINCT league_id, unnest(['teams', 'standings']) AS entity FROM league_requests)
LEFT JOIN attempts USING (league_id, entity)
GROUP BY league_id, entity, last_good_at
