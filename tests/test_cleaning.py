from churnlab.plans import cleaning_queries as q
from churnlab.plans.reference_sql import CLEANED_ROWS_SQL, DEPARTMENT_ATTRITION_SQL
from helpers import assert_same_rows


def test_department_attrition_matches_sql(spark, small):
    assert_same_rows(q.department_attrition_after_cleaning(spark, small), DEPARTMENT_ATTRITION_SQL, small)


def test_clean_table_matches_sql(spark, small):
    assert_same_rows(q.clean_table(spark, small), CLEANED_ROWS_SQL, small)
