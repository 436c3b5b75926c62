-- The labelled claims after the settled ones have replaced or joined them.
WITH described AS (
    FROM claim_feed QUALIFY row_number() OVER (PARTITION BY id ORDER BY sent_at DESC NULLS LAST, message_id DESC) = 1
),
priced AS (
    SELECT id, loss FROM claim_settlements WHERE isfinite(loss)
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY settled_at DESC, settlement_id DESC) = 1
),
changes AS (FROM described JOIN priced USING (id)),
merged AS (
    SELECT if(id IN (SELECT id FROM claims_train), 'updated', 'inserted') AS outcome, * FROM changes
    UNION ALL BY NAME
    SELECT DISTINCT 'kept' AS outcome, * FROM claims_train ANTI JOIN changes USING (id)
)
SELECT id, outcome, list_value(*COLUMNS('^cat')) AS cats, list_value(*COLUMNS('^cont')) AS conts, loss FROM merged
