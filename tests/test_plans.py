"""Physical plans keep the properties the jobs rely on at scale."""

import os
import re

from tripwire.plans import reports


def _plan(df) -> str:
    jvm = df.sparkSession.sparkContext._jvm
    return jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")


def test_scan_history_pushes_filters(spark, data_dir):
    plan = _plan(reports.scan_history(spark, os.path.join(data_dir, "sf0.001")))
    assert "In(device_id" in plan
    assert "GreaterThanOrEqual(ts_ms" in plan and "LessThanOrEqual(ts_ms" in plan
