-- The first good teams and standings reply of each league and run.
WITH teams AS (
    SELECT * FROM team_replies
    WHERE status = 200 AND try(json_type(body)) = 'ARRAY'
    QUALIFY row_number() OVER (PARTITION BY league_id, run_at ORDER BY stored_at, reply_id) = 1
), standings AS (
    SELECT * FROM standing_replies
    WHERE status = 200 AND try(json_type(body)) = 'ARRAY'
    QUALIFY row_number() OVER (PARTITION BY league_id, run_at ORDER BY stored_at, reply_id) = 1
)
SELECT league_id, run_at, t.reply_id AS team_reply_id, s.reply_id AS standing_reply_id,
       CASE
           WHEN s.reply_id IS NULL THEN 'teams_only'
           WHEN t.reply_id IS NULL THEN 'standings_only'
           ELSE 'ready'
       END AS state,
       if(state = 'ready', greatest(t.stored_at, s.stored_at), NULL) AS ready_at
FROM teams t FULL JOIN standings s USING (league_id, run_at)
