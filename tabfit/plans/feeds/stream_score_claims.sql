-- The boosted model's prediction for each message.
WITH RECURSIVE claims AS MATERIALIZED (
    SELECT DISTINCT message_id AS row_no, * FROM claim_feed
),
cells AS MATERIALIZED (
    SELECT row_no, feature, code FROM claims UNPIVOT INCLUDE NULLS (code FOR feature IN (COLUMNS('^cat')))
    UNION ALL BY NAME
    SELECT row_no, feature, value FROM claims UNPIVOT INCLUDE NULLS (value FOR feature IN (COLUMNS('^cont')))
),
walk AS (
    SELECT row_no, unnest((SELECT list({model_name: model_name, tree_no: tree_no, node_no: node_no})
                           FROM tree_nodes WHERE node_no = 1 AND model_name = 'boosted'), recursive := true)
    FROM claims
    UNION ALL
    SELECT row_no, model_name, tree_no,
           2 * node_no + if(if(kind = 'cat', list_contains(left_codes, code), value <= threshold), 0, 1)
    FROM walk JOIN tree_nodes USING (model_name, tree_no, node_no) JOIN cells USING (row_no, feature)
),
predictions AS (
    SELECT row_no, model_name, sum(tree_weight * node_value) AS prediction
    FROM walk JOIN tree_nodes USING (model_name, tree_no, node_no) WHERE kind = 'leaf' GROUP BY row_no, model_name
)
SELECT message_id, id, sent_at, prediction FROM claims JOIN predictions USING (row_no)
