-- A one-way analysis of variance of the loss for each category.
WITH cells AS (
    SELECT column_name, code, loss
    FROM claims_train UNPIVOT INCLUDE NULLS (code FOR column_name IN (COLUMNS('^cat')))
    WHERE isfinite(loss)
),
centred AS (
    SELECT *, avg(loss) OVER (PARTITION BY column_name) AS overall, avg(loss) OVER by_code AS own,
           loss != min(loss) OVER by_code AS differs
    FROM cells WINDOW by_code AS (PARTITION BY column_name, code)
),
squares AS (
    SELECT column_name, count(*) AS n, count(DISTINCT [code]) AS k, sum((own - overall) ^ 2) AS b,
           sum((loss - overall) ^ 2) AS t, min(loss) < max(loss) AS varies, bool_or(differs) AS varies_within
    FROM centred GROUP BY column_name
)
SELECT column_name, k AS n_codes, CASE WHEN k > 1 AND varies THEN b / t END AS eta_squared,
       CASE WHEN k > 1 AND varies_within THEN (b / (k - 1)) / ((t - b) / (n - k)) END AS f_ratio
FROM squares
