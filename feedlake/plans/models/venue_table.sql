-- The venues in each league's newest good teams reply.
WITH replies AS (
    SELECT * FROM team_replies
    WHERE status = 200 AND try(json_type(body)) = 'ARRAY'
    QUALIFY row_number() OVER (PARTITION BY league_id ORDER BY fetched_at DESC, reply_id DESC) = 1
), elements AS (
    SELECT r.* EXCLUDE (body), unnest(json_extract(body, '$[*]')) AS e,
           generate_subscripts(json_extract(body, '$[*]'), 1)::INT AS element_index
    FROM replies r
    WHERE status = 200 AND try(json_type(body)) = 'ARRAY'
), venues AS (
    SELECT list_transform(
        ['$.team_key', '$.venue.venue_name', '$.venue.venue_city', '$.venue.venue_capacity', '$.venue.venue_surface'],
        lambda k: if(json_type(e, k) IN ('VARCHAR', 'BIGINT', 'UBIGINT'), nullif(e ->> k, ''), NULL)
    ) AS v
    FROM elements
)
SELECT v[2] AS venue_name, v[3] AS venue_city, count(DISTINCT v[1]) AS teams,
       max(try_cast(regexp_extract(v[4], '^[0-9]{1,9}$') AS INT)) AS capacity, min(lower(v[5])) AS surface
FROM venues
WHERE v[2] IS NOT NULL AND v[3] IS NOT NULL
GROUP BY ALL
