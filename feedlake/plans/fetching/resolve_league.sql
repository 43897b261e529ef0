-- Each tracked league's id at provider 1.
WITH answers AS (
    SELECT * FROM league_replies
    WHERE status = 200 AND try(json_type(body)) = 'OBJECT'
    QUALIFY row_number() OVER (PARTITION BY league_name, country_name ORDER BY fetched_at DESC, reply_id DESC) = 1
), results AS (
    SELECT r.* EXCLUDE (body), unnest(json_extract(body, '$.response[*]')) AS item,
           generate_subscripts(json_extract(body, '$.response[*]'), 1)::INT AS element_index
    FROM answers r
    WHERE status = 200 AND json_valid(body)
), found AS (
    SELECT reply_id, element_index, league_name, country_name,
           if(json_type(item, '$.league.id') LIKE '%BIGINT', try_cast(item ->> '$.league.id' AS BIGINT), NULL)
               AS found_id,
           if(json_type(item, '$.league.name') = 'VARCHAR', item ->> '$.league.name', NULL) AS found_name,
           if(json_type(item, '$.country.name') = 'VARCHAR', item ->> '$.country.name', NULL) AS found_country
    FROM results
), matches AS (
    SELECT * FROM found WHERE found_name = league_name AND found_country = country_name
)
SELECT q.league_id, q.league_name, q.country_name,
       CASE
           WHEN a.reply_id IS NULL THEN 'unanswered'
           WHEN count(DISTINCT found_id) = 0 THEN 'not_found'
           WHEN count(DISTINCT found_id) = 1 THEN 'resolved'
           ELSE 'ambiguous'
       END AS outcome,
       if(count(DISTINCT found_id) = 1, min(found_id), NULL) AS p1_league_id,
       count(m.reply_id) AS matches
FROM (SELECT DISTINCT * FROM league_requests WHERE league_name IS NOT NULL AND country_name IS NOT NULL) q
LEFT JOIN answers a ON a.league_name = q.league_name AND a.country_name = q.country_name
LEFT JOIN matches m ON m.reply_id = a.reply_id
GROUP BY q.league_id, q.league_name, q.country_name, a.reply_id
