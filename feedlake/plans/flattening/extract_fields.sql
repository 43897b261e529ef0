-- The teams of every good reply, with real nulls.
WITH replies AS (
    SELECT DISTINCT * FROM team_replies
), elements AS (
    SELECT r.* EXCLUDE (body), unnest(json_extract(body, '$[*]')) AS e,
           generate_subscripts(json_extract(body, '$[*]'), 1)::INT AS element_index
    FROM replies r
    WHERE status = 200 AND try(json_type(body)) = 'ARRAY'
), records AS (
    SELECT *, list_transform(
        ['team_key', 'team_name', 'team_country', 'team_founded', '$.venue.venue_name'],
        lambda k: if(json_type(e, k) = 'BOOLEAN', if((e ->> k) = 'true', 'True', 'False'), e ->> k)
    ) AS v
    FROM elements
    WHERE json_type(e) = 'OBJECT'
)
SELECT reply_id, element_index, v[1] AS team_id, v[2] AS team_name, v[3] AS team_country, v[4] AS team_founded,
       v[5] AS venue_name
FROM records
