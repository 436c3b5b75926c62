-- Each claim's latest message.
SELECT id, message_id, sent_at, list_value(*COLUMNS('^cat')) AS cats, list_value(*COLUMNS('^cont')) AS conts
FROM claim_feed QUALIFY row_number() OVER (PARTITION BY id ORDER BY sent_at DESC NULLS LAST, message_id DESC) = 1
