-- Cramér's V of each pair of categorical features.
WITH numbered AS MATERIALIZED (
    SELECT row_number() OVER () AS row_no, * EXCLUDE (cat109, cat110, cat112, cat113, cat116) FROM claims_train
),
cells AS MATERIALIZED (
    SELECT row_no, substr(column_name, 4)::INT AS place, dense_rank() OVER (PARTITION BY column_name ORDER BY code) AS code_no
    FROM numbered UNPIVOT INCLUDE NULLS (code FOR column_name IN (COLUMNS('^cat')))
),
crossed AS (
    SELECT a.place AS a, b.place AS b, a.code_no AS code_a, b.code_no AS code_b, count(*) AS n,
           sum(count(*)) OVER (PARTITION BY a.place, b.place, a.code_no) AS n_a,
           sum(count(*)) OVER (PARTITION BY a.place, b.place, b.code_no) AS n_b
    FROM cells a JOIN cells b ON a.row_no = b.row_no AND a.place < b.place
    GROUP BY a.place, b.place, a.code_no, b.code_no
),
wanted AS (SELECT range AS place FROM range(1, 117) WHERE range NOT IN (109, 110, 112, 113, 116))
SELECT 'cat' || a AS column_a, 'cat' || b AS column_b, count(n) AS n_combinations,
       sqrt(greatest(sum(n * n / (n_a * n_b)) - 1, 0) / nullif(least(max(code_a), max(code_b)) - 1, 0)) AS cramers_v
FROM (SELECT x.place AS a, y.place AS b FROM wanted x JOIN wanted y ON x.place < y.place)
LEFT JOIN crossed USING (a, b) GROUP BY a, b
