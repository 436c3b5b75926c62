-- Codes of the unlabelled claims and the feed that no labelled claim has.
WITH arrivals AS (
    SELECT 'test' AS origin, * FROM claims_test UNION ALL BY NAME SELECT 'feed' AS origin, * FROM claim_feed
),
known AS (
    SELECT DISTINCT column_name, code FROM claims_train UNPIVOT (code FOR column_name IN (COLUMNS('^cat')))
)
SELECT origin, column_name, code, count(DISTINCT id) AS n_claims, min(id) AS first_id
FROM (FROM arrivals UNPIVOT (code FOR column_name IN (COLUMNS('^cat')))) ANTI JOIN known USING (column_name, code)
GROUP BY ALL
