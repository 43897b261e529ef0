-- Every reply once, with its body's size and checksum.
WITH replies AS (
    SELECT 'league_replies' AS source, reply_id, fetched_at, status, body FROM league_replies
    UNION
    SELECT 'season_replies' AS source, reply_id, fetched_at, status, body FROM season_replies
    UNION
    SELECT 'team_replies' AS source, reply_id, fetched_at, status, body FROM team_replies
    UNION
    SELECT 'standing_replies' AS source, reply_id, fetched_at, status, body FROM standing_replies
)
SELECT source, reply_id, fetched_at::DATE AS fetch_date, status, strlen(body) AS body_bytes, sha256(body) AS body_sha256
FROM replies
