"""Jobs over web-form submissions (the `submissions` table: submission_id, ips,
submitted_at), each of which creates one click per listed IP."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ratewatch.model import SPEC, Rule
from ratewatch.operators import detect
from ratewatch.operators import events as ev
from ratewatch.sources.event_log import publish_events
from ratewatch.sources.storage import join_path, new_run_dir
from ratewatch.sources.tables import Source, read_table

# Tokens of each list, split on every comma with nothing trimmed or dropped.
_TOKENS = """
  SELECT submission_id, CAST(t.pos AS INTEGER) AS position, t.tok AS ip, 'click' AS action,
         CAST(floor(epoch(submitted_at)) AS BIGINT) AS epochSeconds
  FROM submissions,
       LATERAL (SELECT unnest(string_split(ips, ',')) AS tok,
                       generate_subscripts(string_split(ips, ','), 1) AS pos) AS t"""

EXPAND_SUBMISSIONS_SQL = _TOKENS


def _submissions(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "submissions")


def expand_submissions(spark: SparkSession, folder: str) -> DataFrame:
    """One click event per comma-separated IP token of every submission."""
    return ev.expand_submissions(_submissions(spark, folder))


DETECT_BOTS_FROM_SUBMISSIONS_SQL = f"""
SELECT to_timestamp(s) AS window_start, to_timestamp(s + 10) AS window_end, ip, count(*) AS count
FROM (SELECT ip, epochSeconds - k AS s FROM ({_TOKENS}) AS c, range(10) AS r(k)) AS w
GROUP BY s, ip
HAVING count(*) > 20"""


def detect_bots_from_submissions(spark: SparkSession, folder: str, rule: Rule = SPEC) -> DataFrame:
    """The core detection over the clicks that submissions create."""
    return detect.detect_bots(ev.expand_submissions(_submissions(spark, folder)), rule)


def submission_ingest_job(spark: SparkSession, folder: str, partitions: int = 6) -> DataFrame:
    """Append every submission's clicks to an event log folder as keyed JSON
    records (records of one IP in one log partition) and return them with their
    submission id and position, read back from the log."""
    log = join_path(new_run_dir(spark, "event-log"), "events")
    clicks = ev.expand_submissions(_submissions(spark, folder))
    records = ev.encode_events(clicks, keep=("submission_id", "position"))
    publish_events(records, Source.folder(log), partitions)
    written = spark.read.schema(
        "key BINARY, value BINARY, submission_id BIGINT, position INT, partition INT"
    ).parquet(log)
    return written.select("submission_id", "position", "key", "value")

