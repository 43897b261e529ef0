-- The teams in each league's newest good reply, with badge, venue and squad.
WITH replies AS (
    SELECT * FROM team_replies
    WHERE status = 200 AND try(json_type(body)) = 'ARRAY'
    QUALIFY row_number() OVER (PARTITION BY league_id ORDER BY fetched_at DESC, reply_id DESC) = 1
), elements AS (
    SELECT r.* EXCLUDE (body), unnest(json_extract(body, '$[*]')) AS e,
           generate_subscripts(json_extract(body, '$[*]'), 1)::INT AS element_index
    FROM replies r
    WHERE status = 200 AND try(json_type(body)) = 'ARRAY'
), records AS (
    SELECT *, list_transform(
        ['team_key', 'team_name', 'team_country', 'team_founded', 'team_badge', '$.venue.venue_name',
         '$.venue.venue_address', '$.venue.venue_city', '$.venue.venue_capacity',
         '$.venue.venue_surface', 'players'],
        lambda k: CASE json_type(e, k)
            WHEN 'NULL' THEN 'None'
            WHEN 'BOOLEAN' THEN if((e ->> k) = 'true', 'True', 'False')
            ELSE coalesce(e ->> k, '')
        END
    ) AS v
    FROM elements
    WHERE json_type(e) = 'OBJECT'
)
SELECT league_id, v[1] AS team_id, v[2] AS team_name, v[3] AS team_country, v[4] AS team_founded,
       v[5] AS team_badge, v[6] AS venue_name, v[7] AS venue_address, v[8] AS venue_city,
       v[9] AS venue_capacity, v[10] AS venue_surface, v[11] AS players,
       if(json_type(e, 'players') = 'ARRAY', json_array_length(e, 'players'), NULL)::INT AS player_count
FROM records
