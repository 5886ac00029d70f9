-- The five most cosine-similar other vectors of every usable vector.
WITH sized AS (
    SELECT vec_id, CAST(embedding AS DOUBLE[]) AS v FROM embeddings WHERE embedding IS NOT NULL
), modal AS (
    SELECT len(v) AS n FROM sized GROUP BY 1 ORDER BY count(*) DESC, 1 DESC LIMIT 1
), usable AS (
    SELECT vec_id, v, sqrt(list_sum(list_transform(v, lambda x: x * x))) AS norm
    FROM sized WHERE len(v) = (SELECT n FROM modal)
), nonzero AS (SELECT * FROM usable WHERE norm > 0),
scored AS (
    SELECT a.vec_id AS query_id, b.vec_id, list_dot_product(a.v, b.v) / (a.norm * b.norm) AS cosine
    FROM nonzero a JOIN nonzero b ON a.vec_id <> b.vec_id
), ranked AS (
    SELECT *, row_number() OVER (PARTITION BY query_id ORDER BY cosine DESC, vec_id) AS rank FROM scored
)
SELECT query_id, CAST(rank AS INTEGER) AS rank, vec_id, cosine FROM ranked WHERE rank <= 5
