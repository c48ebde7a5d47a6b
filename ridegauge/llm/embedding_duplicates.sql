WITH RECURSIVE vectors AS (
    SELECT vec_id, label, embedding::DOUBLE[] AS vector
    FROM embeddings
    WHERE len(list_filter(embedding, lambda x: isfinite(x))) = len(embedding)
      AND len(list_filter(embedding, lambda x: x <> 0)) > 0
), links AS MATERIALIZED (
    SELECT one.vec_id, other.vec_id AS neighbour
    FROM vectors one JOIN vectors other ON one.label = other.label AND one.vec_id <> other.vec_id
    WHERE list_cosine_similarity(one.vector, other.vector) >= 0.98
), reached AS (
    SELECT vec_id, vec_id AS member FROM embeddings
    UNION
    SELECT reached.vec_id, neighbour FROM reached JOIN links ON links.vec_id = member
)
SELECT vec_id, (SELECT count(*) FROM links WHERE links.vec_id = reached.vec_id) AS n_links,
       min(member) AS component_id, vec_id = min(member) AS kept
FROM reached
GROUP BY vec_id
