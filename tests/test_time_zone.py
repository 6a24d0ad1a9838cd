"""Results that involve dates and points in time do not depend on the session time zone."""

from __future__ import annotations

import pytest

from lakeloom.plans import reference_sql
from tests.conftest import assert_same_rows, duck
from tests.jobs import job


@pytest.mark.parametrize("name", ["history_changes_per_day", "customer_as_of", "customer_history_intervals"])
def test_same_result_in_another_session_time_zone(spark, sf_small, name):
    previous = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/Sao_Paulo")
    try:
        assert_same_rows(job(name)(spark, sf_small), duck(sf_small), reference_sql.ALL[name])
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)
