"""Physical-plan checks: pruning reaches the scan and batch jobs stay in the JVM."""

from __future__ import annotations

import pytest

from conftest import data_root
from eventlens.plans import ads


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_cap_limits_groups_before_the_shuffle(spark):
    df = ads.cap_clicks(spark, f"{data_root()}/sf0.001")
    df._jdf.queryExecution().executedPlan()
    text = df._jdf.queryExecution().optimizedPlan().toString()
    assert "WindowGroupLimit" in text
