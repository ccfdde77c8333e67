"""Employee histories, input drift and live monitoring: against reference SQL, and by hand on small invented rows."""

import datetime as dt

import pytest

from churnlab.operators import drift, history
from churnlab.plans import monitoring_queries as monitoring

JOBS = [(monitoring.employee_history, monitoring.EMPLOYEE_HISTORY_SQL), (monitoring.input_drift, monitoring.INPUT_DRIFT_SQL),
        (monitoring.monitor_live_predictions, monitoring.LIVE_PREDICTIONS_SQL), (monitoring.tenure_survival, monitoring.TENURE_SURVIVAL_SQL),
        (monitoring.audit_groups, monitoring.AUDIT_GROUPS_SQL), (monitoring.calibrate_scores, monitoring.CALIBRATED_SCORES_SQL)]


def test_versions_open_only_where_something_changed(spark):
    day = [dt.datetime(2024, 1, d) for d in range(1, 8)]
    nan = float("nan")
    rows = [(1, day[0], "Ann", 1.0), (1, day[1], "Ann", 1.0), (1, day[1], "Ann", 1.0),  # a repeated record
            (1, day[2], "ann", 1.0),  # text differs in case only
            (1, day[3], None, nan), (1, day[4], None, nan), (1, day[5], None, None), (1, day[6], "Ann", 1.0), (2, day[3], None, None)]
    df = spark.createDataFrame(rows, "id int, at timestamp_ntz, `full.name` string, pay double")
    got = history.version_intervals(df.repartition(3), "id", "at", ["full.name", "pay"]).orderBy("id", "version")
    assert [tuple(r)[:6] for r in got.collect()] == [
        (1, 1, day[0], day[2], False, 2), (1, 2, day[2], day[3], False, 1), (1, 3, day[3], day[5], False, 2),
        (1, 4, day[5], day[6], False, 1), (1, 5, day[6], None, True, 1), (2, 1, day[3], None, True, 1)]


def test_drift_is_zero_for_equal_and_one_for_disjoint_distributions(spark):
    schema = "month int, x double, y double, level string"
    old = spark.createDataFrame([(0, float(v), None, c) for v, c in zip(range(10), "aabbbccccc")], schema)
    new = spark.createDataFrame([(1, float(v), 1.0, c) for v, c in zip(range(10), "aabbbccccc")]
                                + [(2, 100.0, 1.0, "A"), (2, float("nan"), 1.0, None)], schema)
    got = {(r.month, r.column_name): (r.rows, r.baseline_null_share, r.null_share, r["shift"])
           for r in drift.distribution_drift(old, new, "month", ["x", "y"], ["level"]).collect()}
    assert got == {(1, "x"): (10, 0, 0, 0), (1, "y"): (10, 1, 0, None), (1, "level"): (10, 0, 0, 0),
                   (2, "x"): (2, 0, 0.5, 1), (2, "y"): (2, 1, 0, None), (2, "level"): (2, 0, 0.5, 1)}
