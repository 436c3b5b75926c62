-- Each source's normalised Gini coefficient, from mean ranks.
WITH pairs AS (
    SELECT source_name, e.loss AS p, t.loss AS y
    FROM loss_estimates e JOIN (SELECT DISTINCT id, loss FROM claims_train) t USING (id)
    WHERE isfinite(e.loss) AND isfinite(t.loss)
),
ranked AS (
    SELECT *,
           rank() OVER (PARTITION BY source_name ORDER BY p) + count(*) OVER (PARTITION BY source_name, p) / 2 AS by_p,
           rank() OVER (PARTITION BY source_name ORDER BY y) + count(*) OVER (PARTITION BY source_name, y) / 2 AS by_y
    FROM pairs
)
SELECT source_name, count(*) AS n_pairs, covar_pop(y, by_p) / nullif(covar_pop(y, by_y), 0) AS gini
FROM ranked GROUP BY source_name
