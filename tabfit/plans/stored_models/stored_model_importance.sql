-- Each feature's mean share of the gain in the forest's trees.
WITH RECURSIVE claims AS MATERIALIZED (
    SELECT row_number() OVER () AS row_no, * FROM claims_train WHERE isfinite(loss)
),
cells AS MATERIALIZED (
    SELECT row_no, feature, code FROM claims UNPIVOT INCLUDE NULLS (code FOR feature IN (COLUMNS('^cat')))
    UNION ALL BY NAME
    SELECT row_no, feature, value FROM claims UNPIVOT INCLUDE NULLS (value FOR feature IN (COLUMNS('^cont')))
),
walk AS (
    SELECT row_no, unnest((SELECT list({model_name: model_name, tree_no: tree_no, node_no: node_no})
                           FROM tree_nodes WHERE node_no = 1 AND model_name = 'forest'), recursive := true)
    FROM claims
    UNION ALL
    SELECT row_no, model_name, tree_no,
           2 * node_no + if(if(kind = 'cat', list_contains(left_codes, code), value <= threshold), 0, 1)
    FROM walk JOIN tree_nodes USING (model_name, tree_no, node_no) JOIN cells USING (row_no, feature)
),
reached AS (
    SELECT tree_no, node_no, count(*) AS n, avg(loss) AS mean FROM walk JOIN claims USING (row_no) GROUP BY tree_no, node_no
),
gains AS (
    SELECT s.tree_no, s.feature, coalesce(l.n * r.n / (l.n + r.n) * round(l.mean - r.mean, 9) ^ 2, 0) AS gain
    FROM tree_nodes s
    LEFT JOIN reached l ON l.tree_no = s.tree_no AND l.node_no = 2 * s.node_no
    LEFT JOIN reached r ON r.tree_no = s.tree_no AND r.node_no = 2 * s.node_no + 1
    WHERE s.model_name = 'forest' AND s.kind != 'leaf'
),
shares AS (SELECT *, gain / nullif(sum(gain) OVER (PARTITION BY tree_no), 0) AS share FROM gains)
SELECT feature, count(*) AS n_splits,
       coalesce(sum(share) / (SELECT count(DISTINCT tree_no) FROM gains WHERE gain > 0), 0) AS importance
FROM shares GROUP BY feature
