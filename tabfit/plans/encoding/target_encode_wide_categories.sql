-- Smoothed mean losses of each claim's wide codes, from the other folds only.
WITH claims AS (
    SELECT 'train' AS origin, * FROM claims_train UNION ALL BY NAME SELECT 'test' AS origin, * FROM claims_test
),
cells AS (
    SELECT DISTINCT origin, id, if(origin = 'train', (id % 10 + 10) % 10, -1) AS fold, column_name, code, loss
    FROM claims UNPIVOT INCLUDE NULLS (code FOR column_name IN (cat109, cat110, cat112, cat113, cat116))
),
evidence AS (FROM cells WHERE isfinite(loss)),
priors AS (
    SELECT f.fold, (SELECT avg(loss) FROM evidence e WHERE e.fold != f.fold) AS prior
    FROM (SELECT DISTINCT fold FROM cells) f
),
encodings AS (
    SELECT k.fold, k.column_name, k.code, (coalesce(sum(e.loss), 0) + 20 * prior) / (count(e.loss) + 20) AS encoding
    FROM (SELECT DISTINCT fold, column_name, code FROM cells) k
    JOIN priors USING (fold)
    LEFT JOIN evidence e ON e.column_name = k.column_name AND e.code IS NOT DISTINCT FROM k.code AND e.fold != k.fold
    GROUP BY k.fold, k.column_name, k.code, prior
)
SELECT origin, id,
       max(encoding) FILTER (c.column_name = 'cat109') AS enc_cat109,
       max(encoding) FILTER (c.column_name = 'cat110') AS enc_cat110,
       max(encoding) FILTER (c.column_name = 'cat112') AS enc_cat112,
       max(encoding) FILTER (c.column_name = 'cat113') AS enc_cat113,
       max(encoding) FILTER (c.column_name = 'cat116') AS enc_cat116
FROM cells c JOIN encodings e ON e.fold = c.fold AND e.column_name = c.column_name AND e.code IS NOT DISTINCT FROM c.code
GROUP BY origin, id
