"""Queries on a few rows whose results were worked out by hand."""

import datetime as dt

import pytest


def test_volume_weighted_by_hour_of_week(spark):
    from haulwise.plans.volume import build_curve_weighted_volume

    rows = [(dt.datetime(2024, 1, 1, 10, 30), 2.0), (dt.datetime(2024, 1, 8, 10, 10), None), (dt.datetime(2024, 1, 2, 11), 1.0)]
    freights = spark.createDataFrame(rows, "created_at timestamp_ntz, contract_days double")
    found = {r.date: (r.contracts, r.weight, r.weighted_days) for r in build_curve_weighted_volume(freights).collect()}
    assert found == {dt.date(2024, 12, 30): pytest.approx((1, 2 / 3, 4 / 3)), dt.date(2025, 1, 6): pytest.approx((1, 2 / 3, 0)),
                     dt.date(2024, 12, 31): pytest.approx((1, 1 / 3, 1 / 3))}
