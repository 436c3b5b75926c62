-- Each week's distance from the labelled claims, per feature.
WITH claims AS (
    SELECT * EXCLUDE (cat109, cat110, cat112, cat113, cat116) FROM (
        SELECT DISTINCT date_trunc('week', make_timestamp(epoch_us(sent_at)))::DATE AS week_start, *
        FROM claim_feed WHERE sent_at IS NOT NULL
        UNION ALL BY NAME
        FROM claims_train
    )
),
cells AS (
    SELECT week_start, column_name, bucket FROM claims UNPIVOT INCLUDE NULLS (bucket FOR column_name IN (COLUMNS('^cat')))
    UNION ALL
    SELECT week_start, column_name, CASE WHEN isfinite(value) THEN least(greatest(floor(32 * value), 0), 31)::INT::TEXT END
    FROM claims UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS('^cont')))
),
shares AS (
    SELECT week_start, column_name, bucket, count(*) AS n,
           count(*) / sum(count(*)) OVER (PARTITION BY week_start, column_name) AS share
    FROM cells GROUP BY week_start, column_name, bucket
),
weekly AS (FROM shares WHERE week_start IS NOT NULL),
gaps AS (
    SELECT week_start, column_name, sum(n) AS n, abs(sum(share)) AS gap
    FROM (
        FROM weekly
        UNION ALL
        SELECT w.week_start, column_name, bucket, 0, -share
        FROM shares s JOIN (SELECT DISTINCT week_start, column_name FROM weekly) w USING (column_name)
        WHERE s.week_start IS NULL
    )
    GROUP BY week_start, column_name, bucket
)
SELECT week_start, column_name, sum(n)::BIGINT AS n_messages, sum(gap) / 2 AS distance
FROM gaps GROUP BY week_start, column_name
