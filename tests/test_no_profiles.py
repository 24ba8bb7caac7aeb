"""Jobs that apply stored rule profiles, when none are stored."""

from __future__ import annotations

import os

from ratewatch.model import RULE_PROFILE_SCHEMA
from ratewatch.plans import request_events
from tests.helpers import events_df


def test_without_profiles_there_are_no_rows(spark, scratch):
    events_df(spark, [("a", 100)] * 30).write.parquet(os.path.join(scratch, "request_events.parquet"))
    spark.createDataFrame([], RULE_PROFILE_SCHEMA).write.parquet(os.path.join(scratch, "rule_profiles.parquet"))
    assert request_events.detect_bots_by_profile(spark, scratch).count() == 0
    assert request_events.active_bots_by_profile(spark, scratch).count() == 0
