-- Each requested page with its newest reply.
WITH pages AS (
    SELECT league_id, season, unnest(generate_series(1, max(pages)))::INT AS page
    FROM season_requests
    GROUP BY league_id, season
), answers AS (
    SELECT * FROM season_replies
    QUALIFY row_number() OVER (PARTITION BY league_id, season, page ORDER BY fetched_at DESC, reply_id DESC) = 1
)
SELECT league_id, season, page, '/standings?league=' || league_id || '&season=' || season || '&page=' || page AS url,
       reply_id, status,
       CASE WHEN status = 200 AND try(json_type(body)) = 'OBJECT'
           THEN len(list_filter(json_type(body, '$.response[*].table[*]'), lambda kind: kind = 'OBJECT'))
       END AS entries
FROM pages LEFT JOIN answers USING (league_id, season, page)
