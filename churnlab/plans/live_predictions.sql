-- Predictions in use per run and month; the AUC compares every leaver with every stayer.
WITH live AS (
    SELECT run_id, date_trunc('month', scored_at)::DATE AS month, CASE WHEN NOT isnan(prediction_prob) THEN prediction_prob END AS p,
           CASE WHEN NOT isnan(prediction_prob) AND observed_label IN (0, 1) THEN observed_label END AS y
    FROM (SELECT DISTINCT * FROM prediction_log WHERE split = 'inference')
), pairs AS (
    SELECT l.run_id, l.month, avg(CASE WHEN l.p > s.p THEN 1.0 WHEN l.p = s.p THEN 0.5 ELSE 0.0 END) AS roc_auc
    FROM live l JOIN live s ON l.run_id = s.run_id AND l.month = s.month AND l.y = 1 AND s.y = 0 GROUP BY ALL
)
SELECT run_id, month, count(*) AS predictions, count(*) - count(p) AS unscored, count(*) FILTER (p >= 0.4) AS flagged, avg(p) AS mean_prob,
       count(y) AS outcomes, coalesce(sum(p) FILTER (y IS NOT NULL), 0) AS expected_leavers, count(*) FILTER (y = 1) AS actual_leavers,
       any_value(roc_auc) AS roc_auc
FROM live LEFT JOIN pairs USING (run_id, month) GROUP BY run_id, month
