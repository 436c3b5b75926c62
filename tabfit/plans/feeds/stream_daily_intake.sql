-- Rows, messages, and incomplete and late messages per UTC day of sending.
WITH marked AS (
    SELECT message_id, make_timestamp(epoch_us(sent_at))::DATE AS sent_day,
           epoch_us(received_at) - epoch_us(sent_at) > 86400000000 AS late,
           list_count(list_value(*COLUMNS('^cat'))) AS n_codes, list_value(*COLUMNS('^cont')) AS numbers
    FROM (SELECT * EXCLUDE (cat109, cat110, cat112, cat113, cat116) FROM claim_feed)
)
SELECT sent_day, count(*) AS n_rows, count(DISTINCT message_id) AS n_messages,
       count(DISTINCT message_id) FILTER (n_codes + len([x FOR x IN numbers IF isfinite(x)]) < 125) AS n_incomplete,
       count(DISTINCT message_id) FILTER (late) AS n_late
FROM marked GROUP BY sent_day
