-- Each source's 100 worst estimates.
WITH pairs AS (
    SELECT source_name, id, e.loss AS p, t.loss AS y
    FROM loss_estimates e JOIN (SELECT DISTINCT id, loss FROM claims_train) t USING (id)
    WHERE isfinite(e.loss) AND isfinite(t.loss)
)
SELECT source_name, (row_number() OVER (PARTITION BY source_name ORDER BY abs(y - p) DESC, id, p))::INT AS place,
       id, p AS estimate, y AS loss, abs(y - p) AS abs_error
FROM (SELECT DISTINCT * FROM pairs) QUALIFY place <= 100
