"""Reference SQL (DuckDB dialect) stating what several jobs return.

These are used as independent checks: the same question asked of the same
Parquet tables, registered as views under their table names, by another engine.
Each constant is named for what it computes.
"""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).resolve().parent


def _read(name: str) -> str:
    return (_HERE / name).read_text()


# Cleaned employee rows (the clean_table job).
CLEANED_ROWS_SQL = _read("cleaned_rows.sql")

# Leaver share per department over the cleaned rows.
DEPARTMENT_ATTRITION_SQL = f"""
WITH cleaned AS (
{CLEANED_ROWS_SQL}
)
SELECT Department,
       CAST(count(*) FILTER (WHERE Attrition = 'Yes') AS BIGINT) AS leavers,
       CAST(count(*) AS BIGINT) AS employees,
       100.0 * count(*) FILTER (WHERE Attrition = 'Yes') / count(*) AS leaver_pct
FROM cleaned
GROUP BY Department
"""

# --- column lists used by the statements below ---------------------------

NUMERIC = ["Age", "YearsAtCompany", "MonthlyIncome", "DistanceFromHome", "JobLevel", "PercentSalaryHike",
           "PerformanceRating", "YearsInCurrentRole", "YearsSinceLastPromotion", "YearsWithCurrManager"]
CATEGORICAL = ["Gender", "Department", "Education", "MaritalStatus", "JobRole", "OverTime", "BusinessTravel"]
ALL_COLUMNS = ["EmployeeID"] + NUMERIC + ["JobSatisfaction"] + CATEGORICAL + [
    "ReviewComment", "Attrition", "source_file", "extracted_at"]
DOUBLE_COLUMNS = [c for c in NUMERIC if c not in ("JobLevel", "PerformanceRating")]


def _union(parts):
    return "\nUNION ALL\n".join(parts)


def _missing(c):
    return f"({c} IS NULL OR isnan({c}))" if c in DOUBLE_COLUMNS else f"({c} IS NULL)"


# Per column of employee_records: position, type, row and column counts.
TABLE_OVERVIEW_SQL = """
SELECT CAST(ordinal_position AS INTEGER) AS position, column_name,
       CASE data_type WHEN 'BIGINT' THEN 'bigint' WHEN 'DOUBLE' THEN 'double' WHEN 'INTEGER' THEN 'int'
                      WHEN 'VARCHAR' THEN 'string' WHEN 'TIMESTAMP' THEN 'timestamp_ntz' END AS data_type,
       (SELECT count(*) FROM employee_records) AS row_count,
       CAST((SELECT count(*) FROM information_schema.columns WHERE table_name = 'employee_records') AS INTEGER)
           AS column_count
FROM information_schema.columns WHERE table_name = 'employee_records'
"""

# Null count, share and flag per column (NaN counts as missing).
NULL_PROFILE_SQL = _union([
    f"SELECT '{c}' AS column_name, count(*) FILTER (WHERE {_missing(c)}) AS null_count, "
    f"count(*) FILTER (WHERE {_missing(c)}) / count(*) AS null_share, "
    f"count(*) FILTER (WHERE {_missing(c)}) > 0 AS any_null FROM employee_records" for c in ALL_COLUMNS])

# Null share per column and whether it exceeds 0.5.
DROP_SPARSE_COLUMNS_SQL = _union([
    f"SELECT '{c}' AS column_name, CAST({i + 1} AS INTEGER) AS position, "
    f"count(*) FILTER (WHERE {_missing(c)}) / count(*) AS null_share, "
    f"count(*) FILTER (WHERE {_missing(c)}) / count(*) > 0.5 AS dropped FROM employee_records"
    for i, c in enumerate(ALL_COLUMNS)])


def _describe(quantile):
    return _union([
        f"SELECT '{c}' AS column_name, count({c}) AS count, avg({c}) AS mean, stddev_samp({c}) AS std, "
        f"CAST(min({c}) AS DOUBLE) AS min, {quantile(c, 0.25)} AS p25, {quantile(c, 0.5)} AS p50, "
        f"{quantile(c, 0.75)} AS p75, CAST(max({c}) AS DOUBLE) AS max FROM employee_records" for c in NUMERIC])


# Count, mean, sample std, min, interpolated quartiles and max per numeric column.
DESCRIBE_SQL = _describe(lambda c, q: f"quantile_cont({c}, {q})")

# Exact interpolated median and number of nulls per numeric column.
IMPUTE_MEDIAN_SQL = _union([
    f"SELECT '{c}' AS column_name, quantile_cont({c}, 0.5) AS median, "
    f"count(*) FILTER (WHERE {_missing(c)}) AS filled FROM employee_records" for c in NUMERIC])

# Most frequent value (smallest on ties), its count and the nulls it fills, per categorical column.
IMPUTE_MODE_SQL = _union([
    f"SELECT '{c}' AS column_name, (SELECT {c} FROM employee_records WHERE {c} IS NOT NULL GROUP BY {c} "
    f"ORDER BY count(*) DESC, {c} LIMIT 1) AS mode, (SELECT count(*) FROM employee_records WHERE {c} IS NOT NULL "
    f"GROUP BY {c} ORDER BY count(*) DESC, {c} LIMIT 1) AS mode_rows, "
    f"(SELECT count(*) FROM employee_records WHERE {c} IS NULL) AS filled" for c in CATEGORICAL + ["Attrition"]])

# Frequency of every non-null level of the categorical columns and the label.
CATEGORY_COUNTS_SQL = _union([
    f"SELECT '{c}' AS column_name, {c} AS level, count(*) AS rows FROM employee_records "
    f"WHERE {c} IS NOT NULL GROUP BY {c}" for c in CATEGORICAL + ["Attrition"]])

# Vocabulary of each categorical column with indicator names and row counts.
ONE_HOT_VOCABULARY_SQL = _union([
    f"SELECT '{c}' AS column_name, {c} AS level, '{c}_' || {c} AS indicator, count(*) AS rows "
    f"FROM employee_records WHERE {c} IS NOT NULL GROUP BY {c}" for c in CATEGORICAL])

# Rows and share per non-null Attrition value.
CLASS_DISTRIBUTION_SQL = """
SELECT Attrition AS label, count(*) AS rows, count(*) / sum(count(*)) OVER () AS share
FROM employee_records WHERE Attrition IS NOT NULL GROUP BY Attrition
"""

# Frequency of each (JobRole, JobLevel) combination.
COMBINATION_COUNTS_SQL = """
SELECT JobRole, JobLevel, count(*) AS rows FROM employee_records
WHERE JobRole IS NOT NULL AND JobLevel IS NOT NULL GROUP BY JobRole, JobLevel
"""

# Percent of Yes and No labels within each level of each categorical column.
TARGET_RATE_BY_CATEGORY_SQL = _union([
    f"SELECT '{c}' AS column_name, {c} AS level, count(*) AS rows, "
    f"100.0 * count(*) FILTER (WHERE Attrition = 'Yes') / count(*) AS pct_yes, "
    f"100.0 * count(*) FILTER (WHERE Attrition = 'No') / count(*) AS pct_no "
    f"FROM employee_records WHERE {c} IS NOT NULL GROUP BY {c}" for c in CATEGORICAL])

# Level by label counts over rows with a level and a label.
CROSSTAB_SQL = _union([
    f"SELECT '{c}' AS column_name, {c} AS level, count(*) FILTER (WHERE Attrition = 'No') AS count_no, "
    f"count(*) FILTER (WHERE Attrition = 'Yes') AS count_yes FROM employee_records "
    f"WHERE {c} IS NOT NULL AND Attrition IS NOT NULL GROUP BY {c}" for c in CATEGORICAL])

# Box statistics per numeric column and label.
BOX_STATS_SQL = _union([f"""
SELECT '{c}' AS column_name, label, q1, median, q3,
       (SELECT min(CAST({c} AS DOUBLE)) FROM employee_records e WHERE e.Attrition = s.label AND {c} >= q1 - 1.5 * (q3 - q1)) AS whisker_low,
       (SELECT max(CAST({c} AS DOUBLE)) FROM employee_records e WHERE e.Attrition = s.label AND {c} <= q3 + 1.5 * (q3 - q1)) AS whisker_high,
       (SELECT count(*) FROM employee_records e WHERE e.Attrition = s.label AND {c} IS NOT NULL AND
          ({c} < (SELECT min({c}) FROM employee_records f WHERE f.Attrition = s.label AND {c} >= q1 - 1.5 * (q3 - q1))
           OR {c} > (SELECT max({c}) FROM employee_records f WHERE f.Attrition = s.label AND {c} <= q3 + 1.5 * (q3 - q1)))) AS outliers,
       n
FROM (SELECT Attrition AS label, quantile_cont({c}, 0.25) AS q1, quantile_cont({c}, 0.5) AS median,
             quantile_cont({c}, 0.75) AS q3, count({c}) AS n
      FROM employee_records WHERE Attrition IN ('Yes', 'No') AND {c} IS NOT NULL GROUP BY Attrition) s""" for c in NUMERIC])


def _robust(c, source="employee_records"):
    return (f"(SELECT quantile_cont({c}, 0.5) AS m, "
            f"(SELECT quantile_cont(abs({c} - (SELECT quantile_cont({c}, 0.5) FROM {source})), 0.5) FROM {source}) AS d "
            f"FROM {source})")


# Robust bounds at 3.5, values outside them, and mean and std before and after, per numeric column.
OUTLIER_REPORT_SQL = _union([f"""
SELECT '{c}' AS column_name, m AS median, d AS mad, m - 3.5 * d / 0.6745 AS lower, m + 3.5 * d / 0.6745 AS upper,
       count(*) FILTER (WHERE {c} < m - 3.5 * d / 0.6745 OR {c} > m + 3.5 * d / 0.6745) AS n_outside,
       avg({c}) AS mean_before, stddev_samp({c}) AS std_before,
       avg({c}) FILTER (WHERE {c} BETWEEN m - 3.5 * d / 0.6745 AND m + 3.5 * d / 0.6745) AS mean_after,
       stddev_samp({c}) FILTER (WHERE {c} BETWEEN m - 3.5 * d / 0.6745 AND m + 3.5 * d / 0.6745) AS std_after
FROM employee_records, {_robust(c)} r GROUP BY m, d""" for c in NUMERIC])

# Rows of employee_records whose MonthlyIncome lies inside median -/+ 3.5 MAD / 0.6745.
FILTER_WITHIN_BOUNDS_SQL = f"""
SELECT e.* FROM employee_records e, {_robust('MonthlyIncome')} r
WHERE e.MonthlyIncome BETWEEN r.m - 3.5 * r.d / 0.6745 AND r.m + 3.5 * r.d / 0.6745
"""

# Robust z-score of MonthlyIncome per row and its anomaly flag at 3.5.
MODIFIED_Z_SCORE_SQL = f"""
SELECT EmployeeID, MonthlyIncome AS value,
       0.6745 * (MonthlyIncome - r.m) / (CASE WHEN r.d = 0 THEN 1e-10 ELSE r.d END) AS modified_z,
       coalesce(abs(0.6745 * (MonthlyIncome - r.m) / (CASE WHEN r.d = 0 THEN 1e-10 ELSE r.d END)) > 3.5, false) AS anomaly
FROM employee_records, {_robust('MonthlyIncome')} r
"""

# Rows with no robust anomaly at 3.0 in any numeric workbook column.
FILTER_OUTLIERS_SQL = "SELECT e.* FROM employee_records e WHERE " + "\n  AND ".join(
    f"NOT coalesce(abs(0.6745 * (e.{c} - (SELECT m FROM {_robust(c)})) / "
    f"(SELECT CASE WHEN d = 0 THEN 1e-10 ELSE d END FROM {_robust(c)})) > 3.0, false)" for c in NUMERIC)

# Per row: whether the three tenure columns are each <= YearsAtCompany.
CONSISTENCY_CHECK_SQL = """
SELECT EmployeeID, extracted_at,
       coalesce(YearsInCurrentRole <= YearsAtCompany AND YearsSinceLastPromotion <= YearsAtCompany
                AND YearsWithCurrManager <= YearsAtCompany, false) AS passes
FROM employee_records
"""

# Rows with a missing value in any column except the sparse ReviewComment.
ROWS_WITH_NULLS_SQL = "SELECT * FROM employee_records WHERE " + " OR ".join(
    _missing(c) for c in ALL_COLUMNS if c != "ReviewComment")

# Rows whose JobSatisfaction is missing or not exactly '1'..'5'.
DOMAIN_VIOLATIONS_SQL = """
SELECT EmployeeID, extracted_at, JobSatisfaction AS value FROM employee_records
WHERE NOT coalesce(JobSatisfaction IN ('1', '2', '3', '4', '5'), false)
"""

# Lenient 0/1 label.
ENCODE_LABEL_SQL = """
SELECT EmployeeID, Attrition, CAST(CASE WHEN Attrition = 'Yes' THEN 1 ELSE 0 END AS INTEGER) AS target
FROM employee_records
"""

_PLAIN = r"'-?[0-9]+(\.[0-9]+)?'"
_STRIPPED = "trim(trim(trim(JobSatisfaction), '\"'), '''')"

# Raw satisfaction text beside its repaired value.
REPAIR_QUOTED_NUMERIC_SQL = f"""
SELECT EmployeeID, JobSatisfaction,
       CASE WHEN regexp_full_match(JobSatisfaction, {_PLAIN}) THEN TRY_CAST(JobSatisfaction AS DOUBLE)
            WHEN regexp_full_match({_STRIPPED}, {_PLAIN}) AND TRY_CAST({_STRIPPED} AS DOUBLE) BETWEEN 1 AND 5
            THEN TRY_CAST({_STRIPPED} AS DOUBLE) END AS JobSatisfaction_value
FROM employee_records
"""


def _parses(c):
    s = f"trim(trim(trim({c}), '\"'), '''')"
    return f"(regexp_full_match({c}, {_PLAIN}) OR regexp_full_match({s}, {_PLAIN}))"


STRING_COLUMNS = ["JobSatisfaction"] + CATEGORICAL + ["ReviewComment", "Attrition", "source_file"]

# Text columns: quote marks present, non-null values, share that parses as a number, flag.
DETECT_QUOTED_NUMERIC_SQL = _union([f"""
SELECT '{c}' AS column_name, coalesce(bool_or(contains({c}, '"') OR contains({c}, '''')), false) AS has_quote,
       count({c}) AS non_null, count(*) FILTER (WHERE {_parses(c)}) / count({c}) AS parse_share,
       coalesce(bool_or(contains({c}, '"') OR contains({c}, '''')), false)
         AND coalesce(count(*) FILTER (WHERE {_parses(c)}) / count({c}) > 0.5, false) AS flagged
FROM employee_records""" for c in STRING_COLUMNS])

# DistanceFromHome in right-closed bins at its exact quartiles.
QUANTILE_BINS_SQL = """
WITH q AS (SELECT quantile_cont(DistanceFromHome, 0.25) AS a, quantile_cont(DistanceFromHome, 0.5) AS b,
                  quantile_cont(DistanceFromHome, 0.75) AS c FROM employee_records)
SELECT EmployeeID, DistanceFromHome,
       CASE WHEN DistanceFromHome > 0 AND DistanceFromHome <= a THEN 'Close'
            WHEN DistanceFromHome > a AND DistanceFromHome <= b THEN 'Moderate'
            WHEN DistanceFromHome > b AND DistanceFromHome <= c THEN 'Far'
            WHEN DistanceFromHome > c THEN 'Very Far' END AS DistanceGroup
FROM employee_records, q
"""

# Income over the department's mean income.
RATIO_TO_GROUP_MEAN_SQL = """
SELECT e.EmployeeID, e.Department, e.MonthlyIncome,
       CASE WHEN g.m <> 0 THEN e.MonthlyIncome / g.m END AS IncomeToDeptAvg
FROM employee_records e LEFT JOIN (SELECT Department, avg(MonthlyIncome) AS m FROM employee_records
                                   WHERE Department IS NOT NULL GROUP BY Department) g
  ON e.Department = g.Department
"""

# Class sizes and balancing weights.
BALANCED_CLASS_WEIGHTS_SQL = """
SELECT CAST(target AS INTEGER) AS target, count(*) AS rows,
       sum(count(*)) OVER () / (count(*) OVER () * count(*)) AS weight
FROM (SELECT CASE WHEN Attrition = 'Yes' THEN 1 ELSE 0 END AS target FROM employee_records) GROUP BY target
"""

# Mean and population std (1 when 0) of each cleaned numeric column.
STANDARD_SCALE_SQL = "WITH cleaned AS (\n" + CLEANED_ROWS_SQL + "\n)\n" + _union([
    f"SELECT '{c}' AS column_name, avg({c}) AS mean, "
    f"CASE WHEN stddev_pop({c}) = 0 THEN 1.0 ELSE stddev_pop({c}) END AS scale FROM cleaned"
    for c in NUMERIC + ["JobSatisfaction"]])


def _corr_vars():
    v = [(c, c) for c in NUMERIC]
    v.append(("target", "CASE WHEN Attrition = 'Yes' THEN 1 WHEN Attrition = 'No' THEN 0 END"))
    return v


def _corr_sql():
    v = _corr_vars()
    parts = []
    for i in range(len(v)):
        for j in range(i + 1):
            (rn, re_), (cn, ce) = v[i], v[j]
            parts.append(
                f"SELECT '{rn}' AS row_var, '{cn}' AS col_var, "
                f"CASE WHEN regr_count({re_}, {ce}) >= 2 AND regr_sxx({re_}, {ce}) * regr_syy({re_}, {ce}) > 0 "
                f"THEN regr_sxy({re_}, {ce}) / sqrt(regr_sxx({re_}, {ce}) * regr_syy({re_}, {ce})) END AS corr, "
                f"CAST(regr_count({re_}, {ce}) AS BIGINT) AS n FROM employee_records")
    return _union(parts)


# Pearson correlation of every pair of numeric columns and the label, lower triangle.
CORRELATION_MATRIX_SQL = _corr_sql()

# --- evaluation over prediction_log ---------------------------------------

_SCORED = """scored AS (
  SELECT DISTINCT ON (run_id, EmployeeID) * FROM prediction_log
  WHERE observed_label IS NOT NULL AND prediction_prob IS NOT NULL AND NOT isnan(prediction_prob))"""

_CONFUSION = _SCORED + """,
cm AS (
  SELECT run_id, split,
         count(*) FILTER (WHERE observed_label = 0 AND prediction_prob < {c}) AS tn,
         count(*) FILTER (WHERE observed_label = 0 AND prediction_prob >= {c}) AS fp,
         count(*) FILTER (WHERE observed_label = 1 AND prediction_prob < {c}) AS fn,
         count(*) FILTER (WHERE observed_label = 1 AND prediction_prob >= {c}) AS tp
  FROM scored GROUP BY run_id, split),
pc AS (
  SELECT *, tn + fp + fn + tp AS n, tp + fn AS s1, tn + fp AS s0,
         coalesce(tp / nullif(tp + fp, 0), 0) AS p1, coalesce(tp / nullif(tp + fn, 0), 0) AS r1,
         coalesce(tn / nullif(tn + fn, 0), 0) AS p0, coalesce(tn / nullif(tn + fp, 0), 0) AS r0
  FROM cm),
m AS (
  SELECT *, coalesce(2 * p1 * r1 / nullif(p1 + r1, 0), 0) AS f1_1, coalesce(2 * p0 * r0 / nullif(p0 + r0, 0), 0) AS f1_0
  FROM pc)"""

# Confusion counts per run and split at 0.5.
CONFUSION_MATRIX_SQL = "WITH " + _CONFUSION.format(c=0.5) + "\nSELECT run_id, split, tn, fp, fn, tp FROM cm"

# Accuracy and balanced accuracy per run and split at 0.5.
ACCURACY_METRICS_SQL = "WITH " + _CONFUSION.format(c=0.5) + """
SELECT run_id, split, (tp + tn) / n AS accuracy,
       ((CASE WHEN s1 > 0 THEN r1 ELSE 0 END) + (CASE WHEN s0 > 0 THEN r0 ELSE 0 END))
         / ((s1 > 0)::INTEGER + (s0 > 0)::INTEGER) AS balanced_accuracy, n
FROM m"""

# Support-weighted precision, recall and F1 per run and split at 0.5.
WEIGHTED_METRICS_SQL = "WITH " + _CONFUSION.format(c=0.5) + """
SELECT run_id, split, s1 / n * p1 + s0 / n * p0 AS precision, s1 / n * r1 + s0 / n * r0 AS recall,
       s1 / n * f1_1 + s0 / n * f1_0 AS f1
FROM m"""

# Leaver-class precision, recall and F1 per run and split at 0.5.
BINARY_METRICS_SQL = "WITH " + _CONFUSION.format(c=0.5) + """
SELECT run_id, split, p1 AS precision, r1 AS recall, coalesce(2 * tp / nullif(2 * tp + fp + fn, 0), 0) AS f1 FROM m"""

# Classification report rows per run and split at 0.5.
CLASSIFICATION_REPORT_SQL = "WITH " + _CONFUSION.format(c=0.5) + """
SELECT run_id, split, '0' AS entry, p0 AS precision, r0 AS recall, f1_0 AS f1, s0 AS support FROM m
UNION ALL SELECT run_id, split, '1', p1, r1, f1_1, s1 FROM m
UNION ALL SELECT run_id, split, 'accuracy', NULL, NULL, (tp + tn) / n, n FROM m
UNION ALL SELECT run_id, split, 'macro avg', (p0 + p1) / 2, (r0 + r1) / 2, (f1_0 + f1_1) / 2, n FROM m
UNION ALL SELECT run_id, split, 'weighted avg', s1 / n * p1 + s0 / n * p0, s1 / n * r1 + s0 / n * r0,
                 s1 / n * f1_1 + s0 / n * f1_0, n FROM m"""

_AUC = _SCORED + """,
ranked AS (
  SELECT run_id, split, observed_label,
         (2 * rank() OVER w + count(*) OVER (PARTITION BY run_id, split, prediction_prob) - 1) / 2.0 AS ar
  FROM scored WINDOW w AS (PARTITION BY run_id, split ORDER BY prediction_prob)),
auc AS (
  SELECT run_id, split, count(*) FILTER (WHERE observed_label = 1) AS positives,
         count(*) FILTER (WHERE observed_label = 0) AS negatives,
         CASE WHEN count(*) FILTER (WHERE observed_label = 1) > 0 AND count(*) FILTER (WHERE observed_label = 0) > 0
              THEN (sum(ar) FILTER (WHERE observed_label = 1)
                    - count(*) FILTER (WHERE observed_label = 1) * (count(*) FILTER (WHERE observed_label = 1) + 1) / 2.0)
                   / (count(*) FILTER (WHERE observed_label = 1) * count(*) FILTER (WHERE observed_label = 0)) END AS auc
  FROM ranked GROUP BY run_id, split)"""

# Exact AUC (midranks) per run and split.
ROC_AUC_SQL = "WITH " + _AUC + "\nSELECT run_id, split, positives, negatives, auc FROM auc"

# Headline metrics per run and split at 0.5.
METRICS_BUNDLE_SQL = "WITH " + _CONFUSION.format(c=0.5) + ",\n" + _AUC.replace(_SCORED + ",", "") + """
SELECT m.run_id, m.split, CAST(0.5 AS DOUBLE) AS cutoff, s1 / n * f1_1 + s0 / n * f1_0 AS f1_score, (tp + tn) / n AS accuracy,
       ((CASE WHEN s1 > 0 THEN r1 ELSE 0 END) + (CASE WHEN s0 > 0 THEN r0 ELSE 0 END))
         / ((s1 > 0)::INTEGER + (s0 > 0)::INTEGER) AS balanced_accuracy,
       s1 / n * p1 + s0 / n * p0 AS precision, s1 / n * r1 + s0 / n * r0 AS recall, auc.auc AS roc_auc
FROM m LEFT JOIN auc ON m.run_id = auc.run_id AND m.split = auc.split"""

# ROC points per run and split with collinear intermediate points dropped.
ROC_CURVE_SQL = "WITH " + _SCORED + """,
d AS (SELECT run_id, split, prediction_prob AS s, count(*) FILTER (WHERE observed_label = 1) AS pos,
             count(*) FILTER (WHERE observed_label = 0) AS neg FROM scored GROUP BY run_id, split, prediction_prob),
c AS (SELECT *, sum(pos) OVER w AS tp, sum(neg) OVER w AS fp, row_number() OVER w - 1 AS idx,
             lead(pos) OVER w AS np, lead(neg) OVER w AS nn,
             sum(pos) OVER (PARTITION BY run_id, split) AS P, sum(neg) OVER (PARTITION BY run_id, split) AS N
      FROM d WINDOW w AS (PARTITION BY run_id, split ORDER BY s DESC ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)),
k AS (SELECT * FROM c WHERE P > 0 AND N > 0 AND (idx = 0 OR np IS NULL OR np <> pos OR nn <> neg))
SELECT run_id, split, CAST(row_number() OVER (PARTITION BY run_id, split ORDER BY s DESC) AS INTEGER) AS point,
       s AS threshold, fp / N AS fpr, tp / P AS tpr FROM k
UNION ALL
SELECT DISTINCT run_id, split, CAST(0 AS INTEGER), CAST(NULL AS DOUBLE), 0.0, 0.0 FROM c WHERE P > 0 AND N > 0"""

# Lowest cutoff i/99 with the best balanced accuracy per run and split.
BEST_THRESHOLD_SQL = "WITH " + _SCORED + """,
t AS (SELECT i, i / 99.0 AS cut FROM range(0, 100) r(i)),
g AS (SELECT run_id, split, count(*) FILTER (WHERE observed_label = 1) AS P,
             count(*) FILTER (WHERE observed_label = 0) AS N FROM scored GROUP BY run_id, split
      HAVING count(*) FILTER (WHERE observed_label = 1) > 0 AND count(*) FILTER (WHERE observed_label = 0) > 0),
b AS (SELECT s.run_id, s.split, t.i, t.cut,
             count(*) FILTER (WHERE observed_label = 1 AND prediction_prob >= t.cut) AS tp,
             count(*) FILTER (WHERE observed_label = 0 AND prediction_prob >= t.cut) AS fp
      FROM scored s, t GROUP BY s.run_id, s.split, t.i, t.cut),
ba AS (SELECT b.*, (tp / P + (N - fp) / N) / 2 AS ba FROM b JOIN g USING (run_id, split)),
best AS (SELECT *, row_number() OVER (PARTITION BY run_id, split ORDER BY ba DESC, i) AS r FROM ba)
SELECT run_id, split, CASE WHEN ba > 0 THEN cut ELSE 0.5 END AS cutoff,
       CASE WHEN ba > 0 THEN ba ELSE 0.0 END AS best_balanced_accuracy FROM best WHERE r = 1"""

# Each scored row with its prediction at 0.5.
EVALUATE_WITH_ROWS_SQL = "WITH " + _SCORED + """
SELECT run_id, EmployeeID, split, observed_label, prediction_prob,
       CAST(prediction_prob >= 0.5 AS INTEGER) AS predicted,
       CAST(prediction_prob >= 0.5 AS INTEGER) = observed_label AS correct
FROM scored"""

# Every logged row with its 0/1 prediction at 0.4.
APPLY_CUTOFF_SQL = """
SELECT run_id, EmployeeID, split, prediction_prob,
       CAST(CASE WHEN prediction_prob IS NULL OR isnan(prediction_prob) THEN NULL
                 WHEN prediction_prob >= 0.4 THEN 1 ELSE 0 END AS INTEGER) AS prediction
FROM prediction_log"""

# Tracked runs compared on test rows: AUC and leaver-class precision, recall, F1 at 0.5.
COMPARE_MODELS_SQL = "WITH " + _SCORED.replace("NOT isnan(prediction_prob))", "NOT isnan(prediction_prob) AND split = 'test')") + """,
cm AS (SELECT run_id, count(*) FILTER (WHERE observed_label = 0 AND prediction_prob >= 0.5) AS fp,
              count(*) FILTER (WHERE observed_label = 1 AND prediction_prob < 0.5) AS fn,
              count(*) FILTER (WHERE observed_label = 1 AND prediction_prob >= 0.5) AS tp FROM scored GROUP BY run_id),
ranked AS (SELECT run_id, observed_label,
                  (2 * rank() OVER w + count(*) OVER (PARTITION BY run_id, prediction_prob) - 1) / 2.0 AS ar
           FROM scored WINDOW w AS (PARTITION BY run_id ORDER BY prediction_prob)),
auc AS (SELECT run_id, count(*) FILTER (WHERE observed_label = 1) AS p, count(*) FILTER (WHERE observed_label = 0) AS q,
               sum(ar) FILTER (WHERE observed_label = 1) AS sr FROM ranked GROUP BY run_id)
SELECT cm.run_id, r.model_name, CASE WHEN p > 0 AND q > 0 THEN (sr - p * (p + 1) / 2.0) / (p * q) END AS roc_auc,
       coalesce(tp / nullif(tp + fp, 0), 0) AS precision, coalesce(tp / nullif(tp + fn, 0), 0) AS recall,
       coalesce(2 * tp / nullif(2 * tp + fp + fn, 0), 0) AS f1
FROM cm JOIN auc USING (run_id) LEFT JOIN model_runs r ON r.run_id = cm.run_id"""

# Logged predictions beside the employee's latest workbook row.
ATTACH_BY_KEY_SQL = """
WITH log AS (SELECT DISTINCT ON (run_id, EmployeeID) * FROM prediction_log),
latest AS (SELECT DISTINCT ON (EmployeeID) EmployeeID, Department, JobRole, Attrition, extracted_at
           FROM employee_records ORDER BY EmployeeID, extracted_at DESC)
SELECT l.run_id, l.EmployeeID, l.split, l.prediction_prob, l.observed_label,
       e.Department, e.JobRole, e.Attrition, e.extracted_at
FROM log l LEFT JOIN latest e ON l.EmployeeID = e.EmployeeID"""

# Runs with their visible parameters and latest metrics.
QUERY_RUN_RESULTS_SQL = """
WITH p AS (SELECT run_id, map_from_entries(list(struct_pack(k := param_key, v := param_value))) AS params
           FROM run_params WHERE param_value IS NOT NULL AND trim(param_value) <> 'None' GROUP BY run_id),
lm AS (SELECT DISTINCT ON (run_id, metric_key) run_id, metric_key, metric_value FROM run_metrics
       ORDER BY run_id, metric_key, step DESC, logged_at DESC, metric_value DESC),
m AS (SELECT run_id, map_from_entries(list(struct_pack(k := metric_key, v := metric_value))) AS metrics
      FROM lm GROUP BY run_id)
SELECT r.run_id, r.experiment_name, r.model_name, r.status, r.start_time, r.model_uri,
       coalesce(p.params, MAP {}::MAP(VARCHAR, VARCHAR)) AS params,
       coalesce(m.metrics, MAP {}::MAP(VARCHAR, DOUBLE)) AS metrics
FROM model_runs r LEFT JOIN p USING (run_id) LEFT JOIN m USING (run_id)"""


def _text_number(c):
    return f"CASE WHEN {c} = floor({c}) THEN CAST(CAST({c} AS BIGINT) AS VARCHAR) ELSE CAST({c} AS VARCHAR) END"


# The derived attrition features and 0/1 label for every cleaned row.
ENGINEER_FEATURES_SQL = "WITH cleaned AS (\n" + CLEANED_ROWS_SQL + "\n)," + f"""
role_mode AS (SELECT JobRole, arg_min(JobSatisfaction, (-n, JobSatisfaction)) AS m FROM
              (SELECT JobRole, JobSatisfaction, count(*) AS n FROM cleaned WHERE JobSatisfaction IS NOT NULL
               GROUP BY JobRole, JobSatisfaction) GROUP BY JobRole),
dept_mode AS (SELECT Department, arg_min(JobSatisfaction, (-n, JobSatisfaction)) AS m FROM
              (SELECT Department, JobSatisfaction, count(*) AS n FROM cleaned WHERE JobSatisfaction IS NOT NULL
               GROUP BY Department, JobSatisfaction) GROUP BY Department),
dept_ot AS (SELECT Department, avg(CASE WHEN OverTime = 'Yes' THEN 1.0 ELSE 0.0 END) AS r FROM cleaned
            GROUP BY Department),
q AS (SELECT quantile_cont(DistanceFromHome, 0.25) AS a, quantile_cont(DistanceFromHome, 0.5) AS b,
             quantile_cont(DistanceFromHome, 0.75) AS c FROM cleaned)
SELECT e.EmployeeID,
       CASE WHEN YearsAtCompany <> 0 THEN YearsInCurrentRole / YearsAtCompany END AS PercentOfYearsInCurrentRole,
       CASE WHEN YearsAtCompany <> 0 THEN YearsSinceLastPromotion / YearsAtCompany END
         AS YearsSincePromoOverTotalYearsRatio,
       CASE WHEN MonthlyIncome <> 0 THEN PercentSalaryHike / MonthlyIncome END AS SalaryHikeToIncome,
       CASE WHEN JobSatisfaction > rm.m THEN 'greater' WHEN JobSatisfaction = rm.m THEN 'equal' ELSE 'less' END
         AS SatisfactionToJobRoleAvg,
       CASE WHEN JobSatisfaction > dm.m THEN 'greater' WHEN JobSatisfaction = dm.m THEN 'equal' ELSE 'less' END
         AS SatisfactionToDepartmentAvg,
       ot.r AS DeptOvertimeRatio,
       CASE WHEN DistanceFromHome > 0 AND DistanceFromHome <= q.a THEN 'Close'
            WHEN DistanceFromHome > q.a AND DistanceFromHome <= q.b THEN 'Moderate'
            WHEN DistanceFromHome > q.b AND DistanceFromHome <= q.c THEN 'Far'
            WHEN DistanceFromHome > q.c THEN 'Very Far' END AS DistanceGroup,
       CASE WHEN Age > 0 AND Age <= 30 THEN 'Under 30' WHEN Age > 30 AND Age <= 40 THEN '30-40'
            WHEN Age > 40 AND Age <= 50 THEN '40-50' WHEN Age > 50 THEN '50+' END AS AgeGroup,
       MaritalStatus || '_' || Gender AS MaritalGenderInteraction,
       OverTime || '_' || {_text_number('JobSatisfaction')} AS OvertimeJobSatisfactionInteraction,
       {_text_number('PerformanceRating')} || '_' || {_text_number('JobSatisfaction')}
         AS PerformanceJobSatisfactionInteraction,
       YearsAtCompany * PerformanceRating AS YearsAtCompanyPerformanceInteraction,
       CAST(CASE WHEN Attrition = 'Yes' THEN 1 ELSE 0 END AS INTEGER) AS target
FROM cleaned e
LEFT JOIN role_mode rm ON e.JobRole = rm.JobRole
LEFT JOIN dept_mode dm ON e.Department = dm.Department
LEFT JOIN dept_ot ot ON e.Department = ot.Department, q
"""

# Equal-width histogram of DistanceFromHome before and after the robust band filter (threshold 3.5).
HISTOGRAM_SQL = """
WITH v AS (SELECT CAST(DistanceFromHome AS DOUBLE) AS x FROM employee_records
           WHERE DistanceFromHome IS NOT NULL AND NOT isnan(DistanceFromHome)),
r AS (SELECT quantile_cont(x, 0.5) AS m FROM v),
d AS (SELECT quantile_cont(abs(x - m), 0.5) AS d FROM v, r),
kept AS (SELECT x FROM v, r, d WHERE x BETWEEN m - 3.5 * d / 0.6745 AND m + 3.5 * d / 0.6745),
stages AS (SELECT 'before' AS stage, x FROM v UNION ALL SELECT 'after' AS stage, x FROM kept),
s AS (SELECT stage, count(*) AS n, min(x) AS lo, max(x) AS hi, quantile_cont(x, 0.25) AS p25,
             quantile_cont(x, 0.75) AS p75 FROM stages GROUP BY stage),
b AS (SELECT *, hi - lo AS r,
             CASE WHEN hi - lo <= 0 THEN 1 ELSE greatest(1, CAST(ceil((hi - lo) /
               (CASE WHEN p75 - p25 > 0
                     THEN least((hi - lo) / (log2(n) + 1), 2 * (p75 - p25) / pow(n, CAST(1 AS DOUBLE) / 3))
                     ELSE (hi - lo) / (log2(n) + 1) END)) AS BIGINT)) END AS bins
      FROM s),
g AS (SELECT stage, lo, hi, r, bins, unnest(range(0, bins)) AS i FROM b),
e AS (SELECT stage, i, bins, lo + i * r / bins AS lower, lo + (i + 1) * r / bins AS next_lower,
             CASE WHEN i = bins - 1 THEN hi ELSE lo + (i + 1) * r / bins END AS upper FROM g)
SELECT e.stage, CAST(e.i AS INTEGER) AS bin, e.lower, e.upper, count(s.x) AS count
FROM e LEFT JOIN stages s ON s.stage = e.stage AND s.x >= e.lower AND (e.i = e.bins - 1 OR s.x < e.next_lower)
GROUP BY e.stage, e.i, e.lower, e.upper
"""

# Gaussian kernel density of DistanceFromHome on 200 points, Scott bandwidth.
DENSITY_CURVE_SQL = """
WITH v AS (SELECT CAST(DistanceFromHome AS DOUBLE) AS x FROM employee_records
           WHERE DistanceFromHome IS NOT NULL AND NOT isnan(DistanceFromHome)),
s AS (SELECT count(*) AS n, stddev_samp(x) AS sd, min(x) AS lo, max(x) AS hi FROM v),
h AS (SELECT n, lo, sd * pow(n, -0.2) AS h, (hi - lo) / 199 AS step FROM s WHERE n >= 2 AND sd > 0),
g AS (SELECT unnest(range(0, 200)) AS j FROM h)
SELECT CAST(j AS INTEGER) AS point, lo + j * step AS x,
       sum(exp(-pow(lo + j * step - v.x, 2) / (2 * h * h))) / (n * h * sqrt(2 * pi())) AS density
FROM g, h, v GROUP BY j, lo, step, n, h
"""
