-- The top-level fields of each distinct curve request: their JSON type, their text and any number they spell.
-- A body that is one JSON object also has a row for itself, named ''.
WITH bodies AS (
    SELECT DISTINCT request_id, payload FROM curve_requests WHERE json_type(try_cast(payload AS JSON)) = 'OBJECT'
), fields AS (
    SELECT request_id, unnest([''] || json_keys(payload)) AS name,
           unnest([payload::JSON] || json_extract(payload, '$.*')) AS content
    FROM bodies
)
SELECT *, json_type(content) AS kind, content ->> '$' AS text,
       CASE WHEN regexp_full_match(text, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') THEN text::DOUBLE END AS number
FROM fields
