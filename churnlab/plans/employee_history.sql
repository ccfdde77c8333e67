-- Versions of each employee's record: a new one opens wherever any workbook column changes.
WITH records AS (
    SELECT DISTINCT * EXCLUDE (source_file) FROM employee_records
), marked AS (
    SELECT *, row_number() OVER w AS place, lag(state) OVER w IS DISTINCT FROM state AS opens
    FROM (SELECT r.*, struct_pack(
              a := Age, b := YearsAtCompany, c := MonthlyIncome, d := DistanceFromHome, e := JobLevel, f := PercentSalaryHike,
              g := PerformanceRating, h := YearsInCurrentRole, i := YearsSinceLastPromotion, j := YearsWithCurrManager,
              k := JobSatisfaction, l := Gender, m := Department, n := Education, o := MaritalStatus, p := JobRole, q := OverTime,
              r := BusinessTravel, s := ReviewComment, t := Attrition) AS state
          FROM records r)
    WINDOW w AS (PARTITION BY EmployeeID ORDER BY extracted_at)
), numbered AS (
    SELECT *, sum(opens::INT) OVER (PARTITION BY EmployeeID ORDER BY extracted_at) AS version FROM marked
), versions AS (
    SELECT EmployeeID, version::INT AS version, min(extracted_at) AS valid_from, count(*) AS records,
           arg_min(struct_pack(Department, JobRole, MonthlyIncome, JobSatisfaction, Attrition), place) AS first_record
    FROM numbered GROUP BY ALL
)
SELECT EmployeeID, version, valid_from, lead(valid_from) OVER w AS valid_to, lead(valid_from) OVER w IS NULL AS is_current, records,
       first_record.Department, first_record.JobRole, first_record.MonthlyIncome, first_record.JobSatisfaction, first_record.Attrition
FROM versions WINDOW w AS (PARTITION BY EmployeeID ORDER BY version)
