-- The 2022 table request of each league that a search found.
WITH searches AS (
    SELECT * FROM league_replies SEMI JOIN league_requests USING (league_name, country_name)
    QUALIFY row_number() OVER (PARTITION BY league_name, country_name ORDER BY fetched_at DESC, reply_id DESC) = 1
), results AS (
    SELECT r.* EXCLUDE (body), unnest(json_extract(body, '$.response[*]')) AS item,
           generate_subscripts(json_extract(body, '$.response[*]'), 1)::INT AS element_index
    FROM searches r
    WHERE status = 200 AND json_valid(body)
), found AS (
    SELECT reply_id, element_index, league_name, country_name,
           if(json_type(item, '$.league.id') LIKE '%BIGINT', try_cast(item ->> '$.league.id' AS BIGINT), NULL)
               AS found_id,
           if(json_type(item, '$.league.name') = 'VARCHAR', item ->> '$.league.name', NULL) AS found_name,
           if(json_type(item, '$.country.name') = 'VARCHAR', item ->> '$.country.name', NULL) AS found_country
    FROM results
), asked AS (
    SELECT DISTINCT found_id AS league_id, 2022::BIGINT AS season FROM found
    WHERE found_name = league_name AND found_country = country_name AND found_id IS NOT NULL
), answers AS (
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
       END AS problem
FROM asked LEFT JOIN answers USING (league_id, season)
