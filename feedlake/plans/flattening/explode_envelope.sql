-- Every result of every league search.
WITH replies AS (
    SELECT DISTINCT * FROM league_replies
), results AS (
    SELECT r.* EXCLUDE (body), unnest(json_extract(body, '$.response[*]')) AS item,
           generate_subscripts(json_extract(body, '$.response[*]'), 1)::INT AS element_index
    FROM replies r
    WHERE status = 200 AND json_valid(body)
), found AS (
    SELECT reply_id, element_index, league_name, country_name,
           if(json_type(item, '$.league.id') LIKE '%BIGINT', try_cast(item ->> '$.league.id' AS BIGINT), NULL)
               AS found_id,
           if(json_type(item, '$.league.name') = 'VARCHAR', item ->> '$.league.name', NULL) AS found_name,
           if(json_type(item, '$.country.name') = 'VARCHAR', item ->> '$.country.name', NULL) AS found_country
    FROM results
)
SELECT * FROM found
