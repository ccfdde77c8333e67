-- Each month's scoring requests against the training records: null shares and the distance between the distributions.
WITH sides AS (
    SELECT DISTINCT NULL::DATE AS month, EmployeeID AS id, extracted_at AS at,
        Age, YearsAtCompany, MonthlyIncome, DistanceFromHome, JobLevel, PercentSalaryHike, PerformanceRating,
        YearsInCurrentRole, YearsSinceLastPromotion, YearsWithCurrManager, JobSatisfaction, Gender, Department,
        Education, MaritalStatus, JobRole, OverTime, BusinessTravel
    FROM employee_records
    UNION ALL BY NAME
    SELECT DISTINCT date_trunc('month', received_at)::DATE AS month, request_id AS id, received_at AS at,
        Age, YearsAtCompany, MonthlyIncome, DistanceFromHome, JobLevel, PercentSalaryHike, PerformanceRating,
        YearsInCurrentRole, YearsSinceLastPromotion, YearsWithCurrManager, JobSatisfaction, Gender, Department,
        Education, MaritalStatus, JobRole, OverTime, BusinessTravel
    FROM score_requests
), repaired AS (
    SELECT *, CASE WHEN regexp_full_match(JobSatisfaction, '-?[0-9]+(\.[0-9]+)?') THEN JobSatisfaction::DOUBLE
                WHEN regexp_full_match(trimmed, '-?[0-9]+(\.[0-9]+)?') AND trimmed::DOUBLE BETWEEN 1 AND 5 THEN trimmed::DOUBLE END AS satisfaction
    FROM (SELECT *, trim(trim(trim(JobSatisfaction, E' \t\n\r\f\v'), '"'), '''') AS trimmed FROM sides)
), numbers AS (
    UNPIVOT (SELECT month, Age::DOUBLE AS Age, YearsAtCompany::DOUBLE AS YearsAtCompany, MonthlyIncome::DOUBLE AS MonthlyIncome, DistanceFromHome::DOUBLE AS DistanceFromHome, JobLevel::DOUBLE AS JobLevel,
                    PercentSalaryHike::DOUBLE AS PercentSalaryHike, PerformanceRating::DOUBLE AS PerformanceRating, YearsInCurrentRole::DOUBLE AS YearsInCurrentRole, YearsSinceLastPromotion::DOUBLE AS YearsSinceLastPromotion, YearsWithCurrManager::DOUBLE AS YearsWithCurrManager,
                    satisfaction AS JobSatisfaction FROM repaired)
    ON COLUMNS(* EXCLUDE (month)) INTO NAME column_name VALUE v
), levels AS (
    UNPIVOT (SELECT month, Gender, Department, Education, MaritalStatus, JobRole, OverTime, BusinessTravel FROM repaired) ON COLUMNS(* EXCLUDE (month)) INTO NAME column_name VALUE v
), months AS (
    SELECT month, count(*) AS requests FROM repaired WHERE month IS NOT NULL GROUP BY month
), number_shares AS (
    SELECT m.month, n.column_name, n.v, sum((n.month IS NULL)::INT) AS old, sum((n.month IS NOT NULL)::INT) AS new
    FROM months m JOIN (SELECT * FROM numbers WHERE NOT isnan(v)) n ON n.month IS NULL OR n.month = m.month GROUP BY ALL
), level_shares AS (
    SELECT m.month, n.column_name, n.v, sum((n.month IS NULL)::INT) AS old, sum((n.month IS NOT NULL)::INT) AS new
    FROM months m JOIN levels n ON n.month IS NULL OR n.month = m.month GROUP BY ALL
), shifts AS (
    SELECT month, column_name, max(abs(upto_old / all_old - upto_new / all_new)) AS shift, any_value(all_old) AS old, any_value(all_new) AS new
    FROM (SELECT month, column_name, sum(old) OVER (w ORDER BY v) AS upto_old, sum(new) OVER (w ORDER BY v) AS upto_new,
                 nullif(sum(old) OVER w, 0) AS all_old, nullif(sum(new) OVER w, 0) AS all_new
          FROM number_shares WINDOW w AS (PARTITION BY month, column_name)) GROUP BY ALL
    UNION ALL
    SELECT month, column_name, sum(abs(old / all_old - new / all_new)) / 2, any_value(all_old), any_value(all_new)
    FROM (SELECT *, nullif(sum(old) OVER w, 0) AS all_old, nullif(sum(new) OVER w, 0) AS all_new
          FROM level_shares WINDOW w AS (PARTITION BY month, column_name)) GROUP BY month, column_name
)
SELECT month, column_name, requests, 1 - old / (SELECT count(*) FROM repaired WHERE month IS NULL) AS baseline_null_share,
       1 - new / requests AS null_share, shift
FROM shifts JOIN months USING (month)
