WITH RECURSIVE split AS (
    SELECT doc_id, regexp_extract_all(text, '[^\x20\x09-\x0D]+') AS words FROM documents
), sets AS (
    SELECT doc_id, list_distinct([array_to_string(words[i + 1 : i + 5], ' ') FOR i IN range(greatest(len(words) - 4, 1))]) AS own
    FROM split WHERE len(words) > 0
), shingles AS (
    SELECT doc_id, unnest(own) AS shingle, len(own) AS size FROM sets
), links AS (
    SELECT a.doc_id, b.doc_id AS other
    FROM shingles AS a JOIN shingles AS b ON a.shingle = b.shingle AND a.doc_id != b.doc_id
    GROUP BY a.doc_id, b.doc_id, a.size, b.size HAVING 5 * count(*) >= 4 * (a.size + b.size - count(*))
), reached AS (
    SELECT doc_id, doc_id AS member FROM documents
    UNION
    SELECT reached.doc_id, links.other FROM reached JOIN links ON reached.member = links.doc_id
)
SELECT doc_id, min(member) AS class_id, (SELECT count(*) FROM links WHERE links.doc_id = reached.doc_id) AS n_links,
    count(*) AS class_size
FROM reached GROUP BY doc_id
