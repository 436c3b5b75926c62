-- Each message's categories as the labelled claims' indexes, with a spare one for unknown codes.
WITH vocabulary AS (
    SELECT column_name, code, count(*) AS n_rows,
           (row_number() OVER (PARTITION BY column_name ORDER BY count(*) DESC, code) - 1)::INT AS idx
    FROM claims_train UNPIVOT (code FOR column_name IN (COLUMNS('^cat')))
    GROUP BY column_name, code
),
sizes AS (SELECT column_name, count(*)::INT AS spare FROM vocabulary GROUP BY column_name),
cells AS (
    SELECT DISTINCT message_id, id, column_name, code
    FROM claim_feed UNPIVOT INCLUDE NULLS (code FOR column_name IN (COLUMNS('^cat')))
)
SELECT message_id, id, list(coalesce(idx, spare, 0) ORDER BY substr(column_name, 4)::INT) AS cat_indexes,
       (count(*) - count(idx))::INT AS n_unknown
FROM cells LEFT JOIN vocabulary USING (column_name, code) LEFT JOIN sizes USING (column_name)
GROUP BY message_id, id
