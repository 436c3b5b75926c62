-- Each column with its role, number of codes and feature slot.
WITH claims AS (
    SELECT 'train' AS origin, * FROM claims_train UNION ALL BY NAME SELECT 'test' AS origin, * FROM claims_test
),
sizes AS (
    SELECT column_name, count(DISTINCT code) AS n_codes
    FROM (DESCRIBE claims_train)
    LEFT JOIN (FROM claims UNPIVOT (code FOR column_name IN (COLUMNS('^cat')))) USING (column_name)
    WHERE column_name LIKE 'cat%' GROUP BY column_name
),
screened AS (
    SELECT column_name, place, n_codes,
           CASE WHEN column_name = 'id' THEN 'key' WHEN column_name = 'loss' THEN 'label'
                WHEN column_name LIKE 'cat%' THEN 'categorical' ELSE 'numeric' END AS column_role,
           coalesce(n_codes <= 32, column_role = 'numeric') AS kept
    FROM (SELECT column_name, row_number() OVER () AS place FROM (DESCRIBE claims_train))
    LEFT JOIN sizes USING (column_name)
)
SELECT column_name, column_role, n_codes, kept,
       CASE WHEN kept THEN if(column_role = 'categorical', 'idx_', '') || column_name END AS feature_name,
       CASE WHEN kept THEN (row_number() OVER (PARTITION BY kept ORDER BY place) - 1)::INT END AS slot
FROM screened
