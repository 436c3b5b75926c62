-- Correlations by value and by rank among the measurements and the loss.
WITH used AS MATERIALIZED (
    SELECT row_number() OVER () AS row_no, COLUMNS('^cont|^loss') FROM claims_train WHERE isfinite(COLUMNS('^cont|^loss'))
),
cells AS (
    SELECT row_no, column_name, value, coalesce(try_cast(substr(column_name, 5) AS INT), 15) AS place,
           rank() OVER (PARTITION BY column_name ORDER BY value)
               + (count(*) OVER (PARTITION BY column_name, value) - 1) / 2 AS mean_rank
    FROM used UNPIVOT (value FOR column_name IN (COLUMNS('^cont|^loss')))
),
measured AS (
    SELECT a.column_name AS column_a, b.column_name AS column_b, count(*) AS n,
           nullif(corr(a.value, b.value), 'NaN') AS pearson, nullif(corr(a.mean_rank, b.mean_rank), 'NaN') AS spearman
    FROM cells a JOIN cells b ON a.row_no = b.row_no AND a.place < b.place
    GROUP BY column_a, column_b
),
wanted AS (SELECT column_name, row_number() OVER () AS place FROM (DESCRIBE claims_train) WHERE column_type = 'DOUBLE')
SELECT a.column_name AS column_a, b.column_name AS column_b, coalesce(n, 0) AS n_rows, pearson, spearman
FROM wanted a JOIN wanted b ON a.place < b.place
LEFT JOIN measured m ON m.column_a = a.column_name AND m.column_b = b.column_name
