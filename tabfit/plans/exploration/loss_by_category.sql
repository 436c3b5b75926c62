-- The finite losses of each category code.
WITH cells AS (
    SELECT column_name, code, loss
    FROM claims_train UNPIVOT INCLUDE NULLS (code FOR column_name IN (COLUMNS('^cat')))
    WHERE isfinite(loss)
)
SELECT column_name, code, count(*) AS n_rows, avg(loss) AS mean_loss, stddev_pop(loss) AS std_loss,
       min(loss) AS min_loss, max(loss) AS max_loss,
       avg(loss) / nullif((SELECT avg(loss) FROM claims_train WHERE isfinite(loss)), 0) AS lift
FROM cells GROUP BY column_name, code
