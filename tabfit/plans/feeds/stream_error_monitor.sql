-- Each model's daily error on the messages that were current when claims were settled.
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
                           FROM tree_nodes WHERE node_no = 1), recursive := true)
    FROM claims
    UNION ALL
    SELECT row_no, model_name, tree_no,
           2 * node_no + if(if(kind = 'cat', list_contains(left_codes, code), value <= threshold), 0, 1)
    FROM walk JOIN tree_nodes USING (model_name, tree_no, node_no) JOIN cells USING (row_no, feature)
),
predictions AS (
    SELECT row_no, model_name, sum(tree_weight * node_value) AS prediction
    FROM walk JOIN tree_nodes USING (model_name, tree_no, node_no) WHERE kind = 'leaf' GROUP BY row_no, model_name
),
matches AS (
    SELECT make_timestamp(epoch_us(settled_at))::DATE AS settled_day, loss, row_no
    FROM claim_settlements s JOIN claims m ON m.id = s.id AND m.sent_at <= s.settled_at
    WHERE isfinite(loss)
    QUALIFY row_number() OVER (PARTITION BY settlement_id ORDER BY sent_at DESC, message_id DESC) = 1
)
SELECT model_name, settled_day, count(*) AS n_settlements, avg(loss) AS mean_loss, avg(prediction) AS mean_prediction,
       avg(abs(loss - prediction)) AS mae, sqrt(avg((loss - prediction) ^ 2)) AS rmse
FROM matches JOIN predictions USING (row_no) GROUP BY model_name, settled_day
