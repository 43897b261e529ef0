-- Every key and value of every stored standing, as text.
WITH replies AS (
    SELECT DISTINCT * FROM standing_replies
), elements AS (
    SELECT r.* EXCLUDE (body), unnest(json_extract(body, '$[*]')) AS e,
           generate_subscripts(json_extract(body, '$[*]'), 1)::INT AS element_index
    FROM replies r
    WHERE status = 200 AND try(json_type(body)) = 'ARRAY'
), fields AS (
    SELECT *, unnest(json_keys(e)) AS field_name, unnest(json_extract(e, '$.*')) AS x
    FROM elements
    WHERE json_type(e) = 'OBJECT'
)
SELECT reply_id, element_index, field_name,
       CASE x::VARCHAR WHEN 'null' THEN 'None' WHEN 'true' THEN 'True' WHEN 'false' THEN 'False' ELSE x ->> '$' END
           AS value
FROM fields
