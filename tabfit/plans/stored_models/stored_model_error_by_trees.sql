-- Each model's error after every added tree.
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
                           FROM tree_nodes WHERE node_no = 1), recursive := true)
    FROM claims
    UNION ALL
    SELECT row_no, model_name, tree_no,
           2 * node_no + if(if(kind = 'cat', list_contains(left_codes, code), value <= threshold), 0, 1)
    FROM walk JOIN tree_nodes USING (model_name, tree_no, node_no) JOIN cells USING (row_no, feature)
),
staged AS (
    SELECT row_no, model_name, tree_no,
           sum(tree_weight * node_value) OVER so_far / if(model_name = 'forest', sum(tree_weight) OVER so_far, 1) AS p
    FROM walk JOIN tree_nodes USING (model_name, tree_no, node_no) WHERE kind = 'leaf'
    WINDOW so_far AS (PARTITION BY row_no, model_name ORDER BY tree_no)
)
SELECT model_name, tree_no AS n_trees, count(p) AS n_rows, sqrt(avg((loss - p) ^ 2)) AS rmse, avg(abs(loss - p)) AS mae
FROM (SELECT DISTINCT model_name, tree_no FROM tree_nodes)
LEFT JOIN staged USING (model_name, tree_no) LEFT JOIN claims USING (row_no) GROUP BY model_name, tree_no
