-- The median loss of each claim's cat116 code, or of all claims if the code is rare.
WITH used AS (SELECT cat116, loss FROM claims_train WHERE isfinite(loss)),
codes AS (SELECT cat116, count(*) AS n, median(loss) AS middle FROM used GROUP BY cat116)
SELECT DISTINCT id, coalesce(n, 0) AS n_support, if(n >= 30, middle, (SELECT median(loss) FROM used)) AS prediction
FROM claims_test t LEFT JOIN codes c ON t.cat116 IS NOT DISTINCT FROM c.cat116
