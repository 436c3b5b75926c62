-- Estimates and losses in each tenth of a source's estimates.
WITH pairs AS (
    SELECT source_name, id, e.loss AS p, t.loss AS y
    FROM loss_estimates e JOIN (SELECT DISTINCT id, loss FROM claims_train) t USING (id)
    WHERE isfinite(e.loss) AND isfinite(t.loss)
),
placed AS (
    SELECT *, 1 + 10 * (rank() OVER (PARTITION BY source_name ORDER BY p) - 1)
                  // count(*) OVER (PARTITION BY source_name) AS tenth
    FROM pairs
)
SELECT source_name, tenth::INT AS decile, count(*) AS n_pairs, min(p) AS min_estimate, max(p) AS max_estimate,
       avg(p) AS mean_estimate, avg(y) AS mean_loss, avg(abs(y - p)) AS mae
FROM placed GROUP BY source_name, tenth
