-- The sources ranked on the claims that all of them estimated.
WITH pairs AS (
    SELECT source_name, id, e.loss AS p, t.loss AS y
    FROM loss_estimates e JOIN (SELECT DISTINCT id, loss FROM claims_train) t USING (id)
    WHERE isfinite(e.loss) AND isfinite(t.loss)
),
errors AS (
    SELECT source_name, id, abs(y - avg(p)) AS error FROM pairs GROUP BY source_name, id, y
    QUALIFY count(*) OVER (PARTITION BY id) = (SELECT count(DISTINCT source_name) FROM loss_estimates)
),
places AS (
    SELECT source_name, count(*) AS n_claims, avg(error) AS mae,
           (row_number() OVER (ORDER BY round(avg(error), 8), source_name))::INT AS place
    FROM errors GROUP BY source_name
),
leader AS (SELECT id, error AS leading_error FROM errors JOIN places USING (source_name) WHERE place = 1)
SELECT source_name, n_claims, mae, place, avg(error - leading_error) AS gap,
       stddev_samp(error - leading_error) / sqrt(n_claims) AS gap_std_error
FROM errors JOIN places USING (source_name) JOIN leader USING (id)
GROUP BY source_name, n_claims, mae, place
