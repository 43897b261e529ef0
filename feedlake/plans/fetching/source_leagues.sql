-- Each league search with its newest reply.
WITH answers AS (
    SELECT * FROM league_replies
    QUALIFY row_number() OVER (PARTITION BY league_name, country_name ORDER BY fetched_at DESC, reply_id DESC) = 1
)
SELECT league_name, country_name,
       '/leagues?name=' || replace(url_encode(league_name), '%2F', '/')
           || '&country=' || replace(url_encode(lower(country_name)), '%2F', '/') AS url,
       reply_id, status,
       CASE
           WHEN reply_id IS NULL THEN 'unanswered'
           WHEN status IS NULL THEN 'request_failed'
           WHEN status <> 200 THEN 'http_error'
           WHEN try(json_type(body)) IS NULL THEN 'malformed_json'
           WHEN json_type(body) <> 'OBJECT' THEN 'not_object'
       END AS problem,
       body
FROM (SELECT DISTINCT league_name, country_name FROM league_requests)
LEFT JOIN answers USING (league_name, country_name)
WHERE league_name IS NOT NULL AND country_name IS NOT NULL
