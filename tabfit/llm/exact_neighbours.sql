-- The true five nearest vectors of every fiftieth, by brute force: what the search's recall is measured against.
SELECT query.vec_id AS query_id, other.vec_id,
    list_cosine_similarity(query.embedding::DOUBLE[], other.embedding::DOUBLE[]) AS score
FROM embeddings AS query JOIN embeddings AS other ON query.vec_id != other.vec_id
WHERE query.vec_id % 50 = 0
QUALIFY row_number() OVER (PARTITION BY query.vec_id ORDER BY score DESC, other.vec_id) <= 5
