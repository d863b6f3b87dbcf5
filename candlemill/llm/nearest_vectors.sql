-- Every hundredth vector against all others, by brute force.
WITH usable AS MATERIALIZED (
    SELECT vec_id, list_transform(embedding, lambda x: floor(1024 * x::DOUBLE)) AS steps, row_number() OVER () AS row_no
    FROM embeddings
    WHERE vec_id IS NOT NULL AND len(list_filter(embedding, lambda x: isfinite(x))) = len(embedding)
), scored AS (
    SELECT query.row_no, query.vec_id AS query_id, other.vec_id,
           list_dot_product(query.steps, other.steps)::BIGINT AS score
    FROM usable AS query JOIN usable AS other ON query.row_no != other.row_no
    WHERE query.vec_id % 100 = 0
)
SELECT query_id, (row_number() OVER (PARTITION BY row_no ORDER BY score DESC, vec_id))::INT AS rank, vec_id, score
FROM scored
QUALIFY rank <= 10
