-- Names within two edits, by comparing all pairs.
-- levenshtein counts bytes, so a pair's characters are first renumbered to one byte each.
WITH unlinked AS (
    SELECT DISTINCT team_id, regexp_replace(lower(team_name), '[^\pL\p{Nd}]', '', 'g') AS form
    FROM season_standings
    ANTI JOIN team_crosswalk ON p1_team_id = team_id AND p2_team_id NOT IN ('', 'None')
    WHERE team_id IS NOT NULL AND length(form) >= 5
), partners AS (
    SELECT DISTINCT team_id, regexp_replace(lower(team_name), '[^\pL\p{Nd}]', '', 'g') AS form
    FROM raw_teams
    WHERE team_id NOT IN ('', 'None') AND length(form) >= 5
), pairs AS (
    SELECT a.team_id AS p1_team_id, b.team_id AS p2_team_id,
           string_split(a.form, '') AS x, string_split(b.form, '') AS y,
           list_distinct(x || y) AS alphabet
    FROM unlinked a JOIN partners b ON abs(length(a.form) - length(b.form)) <= 2
    WHERE levenshtein(a.form, b.form) <= if(strlen(a.form || b.form) = length(a.form || b.form), 2, 8)
)
SELECT p1_team_id, p2_team_id,
       min(levenshtein(
           array_to_string(list_transform(x, lambda c: chr(list_position(alphabet, c))), ''),
           array_to_string(list_transform(y, lambda c: chr(list_position(alphabet, c))), '')
       ))::INT AS distance
FROM pairs
GROUP BY ALL
HAVING distance <= 2
