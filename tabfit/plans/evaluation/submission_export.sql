-- The sources' average for each unlabelled claim, or else the mean labelled loss.
WITH by_source AS (
    SELECT id, avg(loss) AS estimate FROM loss_estimates WHERE isfinite(loss) GROUP BY id, source_name
)
SELECT id, coalesce(avg(estimate), (SELECT avg(loss) FROM claims_train WHERE isfinite(loss))) AS loss
FROM (SELECT DISTINCT id FROM claims_test) LEFT JOIN by_source USING (id) GROUP BY id
