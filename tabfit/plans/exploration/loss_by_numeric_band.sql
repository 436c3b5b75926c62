-- Rows and mean loss in 32 bands of each measurement.
SELECT column_name,
       CASE WHEN NOT isfinite(value) THEN NULL WHEN value < 0 THEN -1 WHEN value > 1 THEN 32 WHEN value = 1 THEN 31
            ELSE floor(32 * value)::INT END AS band,
       count(*) AS n_rows, count(*) FILTER (isfinite(loss)) AS n_labelled, avg(loss) FILTER (isfinite(loss)) AS mean_loss
FROM claims_train UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS('^cont')))
GROUP BY column_name, band
