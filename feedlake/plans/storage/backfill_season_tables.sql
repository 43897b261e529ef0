-- The season history, and the absent tables whose pages all have a usable answer.
WITH pages AS (
    SELECT league_id, season, unnest(generate_series(1, max(pages)))::INT AS page
    FROM season_requests ANTI JOIN season_standings USING (league_id, season)
    GROUP BY league_id, season
), answers AS (
    SELECT * FROM season_replies
    QUALIFY row_number() OVER (PARTITION BY league_id, season, page ORDER BY fetched_at DESC, reply_id DESC) = 1
), complete AS (
    SELECT league_id, season, body
    FROM pages LEFT JOIN answers USING (league_id, season, page)
    QUALIFY bool_and(coalesce(status = 200 AND try(json_type(body, '$.response')) = 'ARRAY', false))
        OVER (PARTITION BY league_id, season)
), entries AS (
    SELECT league_id, season, unnest(json_extract(body, '$.response[*].table[*]')) AS e FROM complete
), records AS (
    SELECT *, if(json_type(e, '$.team.name') = 'VARCHAR', e ->> '$.team.name', NULL) AS team_name, list_transform(
        [e -> 'rank', e -> '$.team.id', e -> 'points', e -> 'goals_diff'],
        lambda x: if(regexp_full_match(x ->> '$', '[+-]?[0-9]+'), try_cast(x ->> '$' AS BIGINT), NULL)
    ) AS n
    FROM entries
    WHERE json_type(e) = 'OBJECT'
)
SELECT *, false AS backfilled FROM season_standings
UNION ALL
SELECT n[1], n[2], team_name, n[3], n[4], season, league_id, true FROM records
