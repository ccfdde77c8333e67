-- Cleaned employee rows: sparse column dropped, satisfaction repaired, medians and modes
-- filled, range filter, robust outlier filter at 3.0, tenure consistency filter.
WITH rep AS (
  SELECT * EXCLUDE (ReviewComment) REPLACE (
    CASE WHEN regexp_full_match(JobSatisfaction, '-?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(JobSatisfaction AS DOUBLE)
         WHEN regexp_full_match(trim(trim(trim(JobSatisfaction), '"'), ''''), '-?[0-9]+(\.[0-9]+)?')
              AND TRY_CAST(trim(trim(trim(JobSatisfaction), '"'), '''') AS DOUBLE) BETWEEN 1 AND 5
         THEN TRY_CAST(trim(trim(trim(JobSatisfaction), '"'), '''') AS DOUBLE) END AS JobSatisfaction)
  FROM employee_records),
med AS (SELECT quantile_cont(Age, 0.5) AS Age, quantile_cont(YearsAtCompany, 0.5) AS YearsAtCompany, quantile_cont(MonthlyIncome, 0.5) AS MonthlyIncome, quantile_cont(DistanceFromHome, 0.5) AS DistanceFromHome, quantile_cont(JobLevel, 0.5) AS JobLevel, quantile_cont(PercentSalaryHike, 0.5) AS PercentSalaryHike, quantile_cont(PerformanceRating, 0.5) AS PerformanceRating, quantile_cont(YearsInCurrentRole, 0.5) AS YearsInCurrentRole, quantile_cont(YearsSinceLastPromotion, 0.5) AS YearsSinceLastPromotion, quantile_cont(YearsWithCurrManager, 0.5) AS YearsWithCurrManager, quantile_cont(JobSatisfaction, 0.5) AS JobSatisfaction FROM rep),
mode_Gender AS (SELECT Gender AS v FROM rep WHERE Gender IS NOT NULL GROUP BY Gender ORDER BY count(*) DESC, Gender LIMIT 1),
mode_Department AS (SELECT Department AS v FROM rep WHERE Department IS NOT NULL GROUP BY Department ORDER BY count(*) DESC, Department LIMIT 1),
mode_Education AS (SELECT Education AS v FROM rep WHERE Education IS NOT NULL GROUP BY Education ORDER BY count(*) DESC, Education LIMIT 1),
mode_MaritalStatus AS (SELECT MaritalStatus AS v FROM rep WHERE MaritalStatus IS NOT NULL GROUP BY MaritalStatus ORDER BY count(*) DESC, MaritalStatus LIMIT 1),
mode_JobRole AS (SELECT JobRole AS v FROM rep WHERE JobRole IS NOT NULL GROUP BY JobRole ORDER BY count(*) DESC, JobRole LIMIT 1),
mode_OverTime AS (SELECT OverTime AS v FROM rep WHERE OverTime IS NOT NULL GROUP BY OverTime ORDER BY count(*) DESC, OverTime LIMIT 1),
mode_BusinessTravel AS (SELECT BusinessTravel AS v FROM rep WHERE BusinessTravel IS NOT NULL GROUP BY BusinessTravel ORDER BY count(*) DESC, BusinessTravel LIMIT 1),
mode_Attrition AS (SELECT Attrition AS v FROM rep WHERE Attrition IS NOT NULL GROUP BY Attrition ORDER BY count(*) DESC, Attrition LIMIT 1),
imp AS (SELECT rep.EmployeeID, coalesce(CAST(rep.Age AS DOUBLE), med.Age) AS Age, coalesce(CAST(rep.YearsAtCompany AS DOUBLE), med.YearsAtCompany) AS YearsAtCompany, coalesce(CAST(rep.MonthlyIncome AS DOUBLE), med.MonthlyIncome) AS MonthlyIncome, coalesce(CAST(rep.DistanceFromHome AS DOUBLE), med.DistanceFromHome) AS DistanceFromHome, coalesce(CAST(rep.JobLevel AS DOUBLE), med.JobLevel) AS JobLevel, coalesce(CAST(rep.PercentSalaryHike AS DOUBLE), med.PercentSalaryHike) AS PercentSalaryHike, coalesce(CAST(rep.PerformanceRating AS DOUBLE), med.PerformanceRating) AS PerformanceRating, coalesce(CAST(rep.YearsInCurrentRole AS DOUBLE), med.YearsInCurrentRole) AS YearsInCurrentRole, coalesce(CAST(rep.YearsSinceLastPromotion AS DOUBLE), med.YearsSinceLastPromotion) AS YearsSinceLastPromotion, coalesce(CAST(rep.YearsWithCurrManager AS DOUBLE), med.YearsWithCurrManager) AS YearsWithCurrManager, coalesce(CAST(rep.JobSatisfaction AS DOUBLE), med.JobSatisfaction) AS JobSatisfaction, coalesce(rep.Gender, (SELECT v FROM mode_Gender)) AS Gender, coalesce(rep.Department, (SELECT v FROM mode_Department)) AS Department, coalesce(rep.Education, (SELECT v FROM mode_Education)) AS Education, coalesce(rep.MaritalStatus, (SELECT v FROM mode_MaritalStatus)) AS MaritalStatus, coalesce(rep.JobRole, (SELECT v FROM mode_JobRole)) AS JobRole, coalesce(rep.OverTime, (SELECT v FROM mode_OverTime)) AS OverTime, coalesce(rep.BusinessTravel, (SELECT v FROM mode_BusinessTravel)) AS BusinessTravel, coalesce(rep.Attrition, (SELECT v FROM mode_Attrition)) AS Attrition, rep.source_file, rep.extracted_at FROM rep, med),
rng AS (SELECT * FROM imp WHERE YearsAtCompany > 0 AND Age >= 18),
m AS (SELECT quantile_cont(Age, 0.5) AS Age_m, quantile_cont(YearsAtCompany, 0.5) AS YearsAtCompany_m, quantile_cont(MonthlyIncome, 0.5) AS MonthlyIncome_m, quantile_cont(DistanceFromHome, 0.5) AS DistanceFromHome_m, quantile_cont(JobLevel, 0.5) AS JobLevel_m, quantile_cont(PercentSalaryHike, 0.5) AS PercentSalaryHike_m, quantile_cont(PerformanceRating, 0.5) AS PerformanceRating_m, quantile_cont(YearsInCurrentRole, 0.5) AS YearsInCurrentRole_m, quantile_cont(YearsSinceLastPromotion, 0.5) AS YearsSinceLastPromotion_m, quantile_cont(YearsWithCurrManager, 0.5) AS YearsWithCurrManager_m, quantile_cont(JobSatisfaction, 0.5) AS JobSatisfaction_m FROM rng),
d AS (SELECT quantile_cont(abs(Age - Age_m), 0.5) AS Age_d, quantile_cont(abs(YearsAtCompany - YearsAtCompany_m), 0.5) AS YearsAtCompany_d, quantile_cont(abs(MonthlyIncome - MonthlyIncome_m), 0.5) AS MonthlyIncome_d, quantile_cont(abs(DistanceFromHome - DistanceFromHome_m), 0.5) AS DistanceFromHome_d, quantile_cont(abs(JobLevel - JobLevel_m), 0.5) AS JobLevel_d, quantile_cont(abs(PercentSalaryHike - PercentSalaryHike_m), 0.5) AS PercentSalaryHike_d, quantile_cont(abs(PerformanceRating - PerformanceRating_m), 0.5) AS PerformanceRating_d, quantile_cont(abs(YearsInCurrentRole - YearsInCurrentRole_m), 0.5) AS YearsInCurrentRole_d, quantile_cont(abs(YearsSinceLastPromotion - YearsSinceLastPromotion_m), 0.5) AS YearsSinceLastPromotion_d, quantile_cont(abs(YearsWithCurrManager - YearsWithCurrManager_m), 0.5) AS YearsWithCurrManager_d, quantile_cont(abs(JobSatisfaction - JobSatisfaction_m), 0.5) AS JobSatisfaction_d FROM rng, m),
kept AS (SELECT rng.* FROM rng, m, d WHERE abs(0.6745 * (Age - Age_m) / (CASE WHEN Age_d = 0 THEN 1e-10 ELSE Age_d END)) <= 3.0
  AND abs(0.6745 * (YearsAtCompany - YearsAtCompany_m) / (CASE WHEN YearsAtCompany_d = 0 THEN 1e-10 ELSE YearsAtCompany_d END)) <= 3.0
  AND abs(0.6745 * (MonthlyIncome - MonthlyIncome_m) / (CASE WHEN MonthlyIncome_d = 0 THEN 1e-10 ELSE MonthlyIncome_d END)) <= 3.0
  AND abs(0.6745 * (DistanceFromHome - DistanceFromHome_m) / (CASE WHEN DistanceFromHome_d = 0 THEN 1e-10 ELSE DistanceFromHome_d END)) <= 3.0
  AND abs(0.6745 * (JobLevel - JobLevel_m) / (CASE WHEN JobLevel_d = 0 THEN 1e-10 ELSE JobLevel_d END)) <= 3.0
  AND abs(0.6745 * (PercentSalaryHike - PercentSalaryHike_m) / (CASE WHEN PercentSalaryHike_d = 0 THEN 1e-10 ELSE PercentSalaryHike_d END)) <= 3.0
  AND abs(0.6745 * (PerformanceRating - PerformanceRating_m) / (CASE WHEN PerformanceRating_d = 0 THEN 1e-10 ELSE PerformanceRating_d END)) <= 3.0
  AND abs(0.6745 * (YearsInCurrentRole - YearsInCurrentRole_m) / (CASE WHEN YearsInCurrentRole_d = 0 THEN 1e-10 ELSE YearsInCurrentRole_d END)) <= 3.0
  AND abs(0.6745 * (YearsSinceLastPromotion - YearsSinceLastPromotion_m) / (CASE WHEN YearsSinceLastPromotion_d = 0 THEN 1e-10 ELSE YearsSinceLastPromotion_d END)) <= 3.0
  AND abs(0.6745 * (YearsWithCurrManager - YearsWithCurrManager_m) / (CASE WHEN YearsWithCurrManager_d = 0 THEN 1e-10 ELSE YearsWithCurrManager_d END)) <= 3.0
  AND abs(0.6745 * (JobSatisfaction - JobSatisfaction_m) / (CASE WHEN JobSatisfaction_d = 0 THEN 1e-10 ELSE JobSatisfaction_d END)) <= 3.0)
SELECT EmployeeID, Age, YearsAtCompany, MonthlyIncome, DistanceFromHome, JobLevel, PercentSalaryHike, PerformanceRating, YearsInCurrentRole, YearsSinceLastPromotion, YearsWithCurrManager, JobSatisfaction, Gender, Department, Education, MaritalStatus, JobRole, OverTime, BusinessTravel, Attrition, source_file, extracted_at FROM kept
WHERE YearsInCurrentRole <= YearsAtCompany AND YearsSinceLastPromotion <= YearsAtCompany
  AND YearsWithCurrManager <= YearsAtCompany
