-- The boosted model's total for the claims that were open on each Monday, and their final losses.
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
messages AS (
    SELECT id, sent_at, message_id, make_timestamp(epoch_us(received_at)) AS arrival, prediction
    FROM claims JOIN predictions USING (row_no) WHERE model_name = 'boosted'
),
bookings AS (SELECT *, make_timestamp(epoch_us(received_at)) AS arrival FROM claim_settlements WHERE isfinite(loss)),
finals AS (SELECT DISTINCT ON (id) id, loss FROM bookings ORDER BY settled_at DESC, settlement_id DESC),
cutoffs AS (
    SELECT DISTINCT date_trunc('week', arrival)::DATE + 7 AS cutoff_day
    FROM (SELECT arrival FROM messages UNION ALL SELECT arrival FROM bookings) WHERE arrival IS NOT NULL
),
open_claims AS (
    SELECT cutoff_day, id, prediction FROM cutoffs JOIN messages m ON m.arrival < cutoff_day
    WHERE NOT EXISTS (FROM bookings b WHERE b.id = m.id AND b.arrival < cutoff_day)
    QUALIFY row_number() OVER (PARTITION BY cutoff_day, id ORDER BY sent_at DESC NULLS LAST, message_id DESC) = 1
)
SELECT cutoff_day, count(prediction) AS n_open, coalesce(sum(prediction), 0) AS total_reserve,
       count(loss) AS n_settled_later, coalesce(sum(prediction) FILTER (loss IS NOT NULL), 0) AS later_reserve,
       coalesce(sum(loss), 0) AS later_loss
FROM cutoffs LEFT JOIN open_claims USING (cutoff_day) LEFT JOIN finals USING (id) GROUP BY cutoff_day
