"""Every batch job with reference SQL returns the same rows as that SQL."""

import pytest

from cabflow.plans import batch
from cabflow.plans.reference_sql import available, reference_sql
from compare import assert_same_rows


@pytest.mark.parametrize("name", [n for n in available() if hasattr(batch, n)])
def test_job_matches_reference_sql(spark, sf_small, name):
    df = getattr(batch, name)(spark, sf_small)
    assert_same_rows(df, sf_small, reference_sql(name))


@pytest.mark.parametrize("job,sql_name", [("cell_activity_windows", "cell_activity_windows"),
                                          ("cell_activity_windows_late", "cell_activity_windows_late"),
                                          ("cab_status_stream", "cab_status_stream"),
                                          ("fraud_alert_stream", "fraud_alert_stream"),
                                          ("long_ride_alerts_stream", "long_ride_alerts"),
                                          ("rides_and_fares_stream", "rides_and_fares_job"),
                                          ("control_suppression_stream", "control_suppression_job"),
                                          ("hourly_tips_stream", "hourly_tips")])
def test_stream_matches_reference_sql(spark, sf_small, job, sql_name):
    from cabflow.streaming import jobs
    df = getattr(jobs, job)(spark, sf_small)
    assert_same_rows(df, sf_small, reference_sql(sql_name))
