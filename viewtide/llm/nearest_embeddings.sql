WITH quantised AS (
    SELECT vec_id, list_transform(embedding, lambda x: floor(64 * x::DOUBLE)) AS levels
    FROM embeddings
    WHERE len(list_filter(embedding, lambda x: isfinite(x))) = len(embedding)
),
scored AS (
    SELECT query.vec_id AS query_id, candidate.vec_id,
           list_inner_product(query.levels, candidate.levels)::BIGINT AS score
    FROM quantised AS query JOIN quantised AS candidate ON query.vec_id != candidate.vec_id
    WHERE query.vec_id % 20 = 0
)
SELECT query_id, row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id)::INTEGER AS rank, vec_id, score
FROM scored
QUALIFY rank <= 20
