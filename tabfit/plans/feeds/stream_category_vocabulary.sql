-- Each code's messages, first arrival and index.
SELECT column_name, code, count(DISTINCT message_id) AS n_messages, min(received_at) AS first_received,
       (row_number() OVER (PARTITION BY column_name ORDER BY n_messages DESC, code) - 1)::INT AS idx,
       count(*) OVER (PARTITION BY column_name) > 32 AS over_bins
FROM claim_feed UNPIVOT (code FOR column_name IN (COLUMNS('^cat')))
GROUP BY column_name, code
