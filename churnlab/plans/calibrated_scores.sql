-- Isotonic calibration from validation rows: the highest, over all lower starts, of the lowest mean over all higher ends.
WITH logged AS (
    SELECT DISTINCT run_id, EmployeeID, split, prediction_prob, observed_label FROM prediction_log
    WHERE prediction_prob IS NOT NULL AND NOT isnan(prediction_prob)
), points AS (
    SELECT run_id, prediction_prob AS p, sum(observed_label) AS pos, count(*) AS n FROM logged
    WHERE split = 'validation' AND observed_label IN (0, 1) GROUP BY ALL
), sums AS (
    SELECT *, sum(pos) OVER w AS pos_to, sum(n) OVER w AS n_to FROM points WINDOW w AS (PARTITION BY run_id ORDER BY p)
), means AS (
    SELECT a.run_id, a.p AS low, b.p AS high, (b.pos_to - a.pos_to + a.pos) / (b.n_to - a.n_to + a.n) AS mean
    FROM sums a JOIN sums b ON a.run_id = b.run_id AND b.p >= a.p
), lowest AS (
    SELECT run_id, high AS p, min(mean) OVER (PARTITION BY run_id, low ORDER BY high DESC) AS value FROM means
), curve AS (
    SELECT run_id, p, max(value) AS value FROM lowest GROUP BY ALL
), first_steps AS (
    SELECT run_id, min(value) AS value FROM curve GROUP BY ALL
)
SELECT l.run_id, l.EmployeeID, l.split, l.prediction_prob, coalesce(c.value, f.value) AS calibrated_prob
FROM logged l ASOF LEFT JOIN curve c ON l.run_id = c.run_id AND l.prediction_prob >= c.p
LEFT JOIN first_steps f ON l.run_id = f.run_id
