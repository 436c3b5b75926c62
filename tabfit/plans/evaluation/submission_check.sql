-- Unknown and unusable rows, and covered, missing and repeated claims, per source.
WITH entries AS (
    SELECT *, coalesce(isfinite(loss) AND loss >= 0, false) AS usable,
           coalesce(id IN (SELECT id FROM claims_train UNION SELECT id FROM claims_test), false) AS known
    FROM loss_estimates
),
listed AS (
    SELECT source_name, count(*) AS n_rows, count(*) FILTER (NOT known) AS n_unknown,
           count(*) FILTER (NOT usable) AS n_unusable
    FROM entries GROUP BY source_name
),
covered AS (
    SELECT source_name, id, count(*) AS n, count(DISTINCT loss) AS n_amounts
    FROM entries SEMI JOIN claims_test USING (id) WHERE usable GROUP BY source_name, id
)
SELECT source_name, n_rows, n_unknown, n_unusable, count(id) AS n_covered,
       (SELECT count(DISTINCT id) FROM claims_test) - count(id) AS n_missing,
       count(*) FILTER (n > 1) AS n_repeated, count(*) FILTER (n_amounts > 1) AS n_conflicting
FROM listed LEFT JOIN covered USING (source_name)
GROUP BY source_name, n_rows, n_unknown, n_unusable
