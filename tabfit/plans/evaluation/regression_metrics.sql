-- Each source's regression metrics, also with loss and estimate swapped.
WITH pairs AS (
    SELECT source_name, id, e.loss AS p, t.loss AS y
    FROM loss_estimates e JOIN (SELECT DISTINCT id, loss FROM claims_train) t USING (id)
    WHERE isfinite(e.loss) AND isfinite(t.loss)
),
centred AS (
    SELECT *, avg(y) OVER (PARTITION BY source_name) AS mean_y, avg(p) OVER (PARTITION BY source_name) AS mean_p FROM pairs
)
SELECT source_name, count(*) AS n_pairs, avg((y - p) ^ 2) AS mse, sqrt(mse) AS rmse, avg(abs(y - p)) AS mae,
       CASE WHEN min(y) < max(y) THEN 1 - mse / avg((y - mean_y) ^ 2) END AS r2,
       avg((p - mean_y) ^ 2) AS explained_variance,
       CASE WHEN min(p) < max(p) THEN 1 - mse / avg((p - mean_p) ^ 2) END AS r2_swapped,
       avg((y - mean_p) ^ 2) AS explained_variance_swapped
FROM centred GROUP BY source_name
