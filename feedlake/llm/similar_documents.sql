-- Compares every two documents that share a shingle. Each document is among its own links here.
WITH RECURSIVE split AS (
    SELECT doc_id, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words
    FROM documents
    WHERE doc_id IS NOT NULL
), shingles AS (
    SELECT DISTINCT doc_id, unnest(
        list_resize(list_zip(words, words[2:], words[3:], words[4:], words[5:]), greatest(len(words) - 4, 1))
    ) AS shingle
    FROM split
), sized AS (
    SELECT *, count(*) OVER (PARTITION BY doc_id) AS size FROM shingles
), links AS (
    SELECT a.doc_id, b.doc_id AS other, count(*) / (a.size + b.size - count(*)) AS similarity
    FROM sized a JOIN sized b ON a.shingle IS NOT DISTINCT FROM b.shingle
    GROUP BY a.doc_id, b.doc_id, a.size, b.size
    HAVING similarity >= 0.8
), reached AS (
    SELECT doc_id, other FROM links
    UNION
    SELECT reached.doc_id, links.other FROM reached JOIN links ON reached.other = links.doc_id
), classes AS (
    SELECT doc_id, min(other) AS class_id FROM reached GROUP BY doc_id
)
SELECT doc_id, class_id, count(*) - 1 AS n_links, min(other) FILTER (similarity = 1) AS copy_of
FROM links JOIN classes USING (doc_id)
GROUP BY doc_id, class_id
