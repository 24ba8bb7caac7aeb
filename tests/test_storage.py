"""The scratch folder of a session that names none, and results kept in it."""

from __future__ import annotations

import os
import subprocess
import sys

PLAIN_SESSION = """
from pyspark.sql import SparkSession
from ratewatch.sources.storage import durable, scratch_root
spark = SparkSession.builder.master("local[1]").config("spark.ui.enabled", "false").getOrCreate()
root = scratch_root(spark)
assert scratch_root(spark) == root
assert durable(spark.range(3)).count() == 3
print("kept")
"""


def test_plain_local_session_gets_a_private_folder():
    out = subprocess.run(
        [sys.executable, "-c", PLAIN_SESSION], capture_output=True, text=True, env=dict(os.environ)
    )
    assert "kept" in out.stdout, out.stderr[-2000:]


def test_durable_keeps_rows(spark):
    from ratewatch.sources.storage import durable

    assert sorted(r.id for r in durable(spark.range(5)).collect()) == [0, 1, 2, 3, 4]
