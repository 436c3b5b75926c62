-- The claims' vocabulary, followed by the codes that only the feed has.
WITH claims AS (
    SELECT 'train' AS origin, * FROM claims_train UNION ALL BY NAME SELECT 'test' AS origin, * FROM claims_test
),
vocabulary AS (
    SELECT column_name, code, count(*) AS n_rows,
           (row_number() OVER (PARTITION BY column_name ORDER BY count(*) DESC, code) - 1)::INT AS idx
    FROM claims UNPIVOT (code FOR column_name IN (COLUMNS('^cat')))
    GROUP BY column_name, code
),
arrived AS (
    SELECT column_name, code, count(DISTINCT message_id) AS n_messages
    FROM claim_feed UNPIVOT (code FOR column_name IN (COLUMNS('^cat')))
    GROUP BY column_name, code
)
SELECT column_name, code,
       (row_number() OVER (PARTITION BY column_name ORDER BY v.idx NULLS LAST, a.n_messages DESC, code) - 1)::INT AS idx,
       v.idx IS NULL AS is_new, coalesce(a.n_messages, 0) AS n_messages
FROM vocabulary v FULL JOIN arrived a USING (column_name, code)
