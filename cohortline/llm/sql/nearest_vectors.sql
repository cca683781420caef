WITH components AS (
    SELECT vec_id, generate_subscripts(embedding, 1) AS dimension, floor(256 * unnest(embedding)::DOUBLE)::BIGINT AS value
    FROM embeddings WHERE len(list_filter(embedding, lambda x: isfinite(x))) = len(embedding)
), scores AS (
    SELECT query.vec_id AS query_id, candidate.vec_id, sum(query.value * candidate.value)::BIGINT AS score
    FROM components AS query JOIN components AS candidate USING (dimension)
    WHERE query.vec_id % 50 = 0 AND query.vec_id != candidate.vec_id
    GROUP BY ALL
)
SELECT query_id, (row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id))::INT AS rank, vec_id, score
FROM scores QUALIFY rank <= 5
