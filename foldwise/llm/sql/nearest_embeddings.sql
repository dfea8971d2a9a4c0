WITH signs AS (
    SELECT vec_id, [place FOR place IN range(1, len(embedding) + 1)
                    IF embedding[place] > 0 AND NOT isnan(embedding[place])] AS ones
    FROM embeddings
    WHERE len(embedding) > 0
), distances AS (
    SELECT
        asking.vec_id AS query_id,
        other.vec_id AS neighbor_id,
        CAST(len(asking.ones) + len(other.ones) - 2 * len(list_intersect(asking.ones, other.ones)) AS INT) AS distance
    FROM signs AS asking, signs AS other
    WHERE asking.vec_id % 100 = 0
)
SELECT *, CAST(row_number() OVER (PARTITION BY query_id ORDER BY distance, neighbor_id) AS INT) AS rank
FROM distances
QUALIFY rank <= 10
