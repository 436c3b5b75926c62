-- The two-way cut of each attribute with the greatest gain.
WITH used AS (FROM claims_train WHERE isfinite(loss)),
steps AS (
    SELECT column_name, code, round(avg(loss), 7) AS place, count(*) AS n, sum(loss) AS s
    FROM used UNPIVOT (code FOR column_name IN (COLUMNS('^cat'))) GROUP BY column_name, code
    UNION ALL
    SELECT column_name, NULL, value, count(*), sum(loss)
    FROM used UNPIVOT (value FOR column_name IN (COLUMNS('^cont'))) WHERE isfinite(value) GROUP BY column_name, value
),
cuts AS (
    SELECT column_name, (sum(n) OVER earlier)::BIGINT AS n_left, (sum(n) OVER later)::BIGINT AS n_right,
           sum(s) OVER earlier / n_left AS mean_left, sum(s) OVER later / n_right AS mean_right,
           n_left * n_right / (n_left + n_right) * round(mean_left - mean_right, 9) ^ 2 AS gain,
           CASE WHEN code IS NULL THEN place END AS threshold, nullif(count(code) OVER earlier, 0) AS n_left_codes
    FROM steps
    WINDOW earlier AS (PARTITION BY column_name ORDER BY place, code ROWS UNBOUNDED PRECEDING),
           later AS (PARTITION BY column_name ORDER BY place, code ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING)
)
SELECT * FROM cuts WHERE n_right > 0
QUALIFY row_number() OVER (PARTITION BY column_name ORDER BY gain DESC, n_left) = 1
