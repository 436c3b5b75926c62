-- Each source's error per code of the wide categories.
WITH pairs AS (
    SELECT source_name, id, e.loss AS p, t.loss AS y
    FROM loss_estimates e JOIN (SELECT DISTINCT id, loss FROM claims_train) t USING (id)
    WHERE isfinite(e.loss) AND isfinite(t.loss)
),
segments AS (
    SELECT DISTINCT id, column_name, code
    FROM claims_train UNPIVOT INCLUDE NULLS (code FOR column_name IN (cat109, cat110, cat112, cat113, cat116))
)
SELECT source_name, column_name, code, count(*) AS n_pairs, avg(y) AS mean_loss, avg(p) AS mean_estimate,
       avg(abs(y - p)) AS mae, sqrt(avg((y - p) ^ 2)) AS rmse
FROM pairs JOIN segments USING (id) GROUP BY source_name, column_name, code
