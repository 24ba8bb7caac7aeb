"""Jobs over the raw event log (the `event_log` table: key, value, topic,
partition, offset, timestamp), in batch and as streams.

Streaming jobs write their stores and checkpoints into a fresh folder under
the session's checkpoint folder and return what they wrote, read back.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratewatch.functions.times import to_date, to_epoch_seconds
from ratewatch.model import SPEC, Rule
from ratewatch.operators import audit, detect
from ratewatch.operators import events as ev
from ratewatch.plans.sql import DECODED_EVENT_LOG, spec_detections
from ratewatch.sources import stores
from ratewatch.sources.event_log import read_event_log as read_log
from ratewatch.sources.storage import join_path, new_run_dir
from ratewatch.sources.tables import Source, read_table
from ratewatch.streaming import jobs
from ratewatch.streaming.runs import finish, run_delivery, with_trigger


def _log(spark: SparkSession, folder: str, streaming: bool = False) -> DataFrame:
    return read_log(spark, Source.table(spark, folder, "event_log"), streaming)


# ------------------------------------------------------------------ reading

READ_EVENT_LOG_SQL = """
SELECT key, value, topic, "partition", "offset", "timestamp" FROM event_log"""


def read_event_log(spark: SparkSession, folder: str) -> DataFrame:
    """Every log record from the earliest, with the declared record schema."""
    return _log(spark, folder)


READ_EVENT_STREAM_SQL = READ_EVENT_LOG_SQL


def read_event_stream(spark: SparkSession, folder: str, timeout: float | None = None) -> DataFrame:
    """The log read as a stream from its earliest record, with no rate limit,
    landed in a Parquet sink whose checkpoint lets a rerun continue after the
    last record taken; returns what the stream wrote."""
    run = new_run_dir(spark, "event-stream")
    sink = join_path(run, "records")
    writer = (
        _log(spark, folder, streaming=True)
        .writeStream.format("parquet")
        .option("path", sink)
        .option("checkpointLocation", join_path(run, "checkpoint"))
    )
    finish(with_trigger(writer, None).start(), timeout)
    return read_log(spark, Source.folder(sink))


DECODE_EVENTS_SQL = f"SELECT ip, action, epochSeconds FROM ({DECODED_EVENT_LOG}) AS d"


def decode_events(spark: SparkSession, folder: str) -> DataFrame:
    """Every log record's JSON payload as ip, action, epochSeconds."""
    return ev.decode_events(_log(spark, folder))


_OUTCOME_SQL = """CASE
    WHEN ip IS NULL AND action IS NULL AND epochSeconds IS NULL THEN 'unparsable'
    WHEN ip IS NULL THEN 'no_ip'
    WHEN epochSeconds IS NULL THEN 'no_time'
    WHEN epochSeconds NOT BETWEEN -62135596800 AND 253402300799 THEN 'time_out_of_range'
  END"""

VALIDATE_EVENT_RECORDS_SQL = f"""
SELECT "partition", "offset", ip, action, epochSeconds, {_OUTCOME_SQL} AS reason
FROM ({DECODED_EVENT_LOG}) AS d"""


def validate_event_records(spark: SparkSession, folder: str) -> DataFrame:
    """Split decoded records into valid events and a quarantine of rejected
    records (with raw key, value and the reason), and return every record's
    position, decoded values and reason.

    One pass over the log writes both tables, into a fresh folder, as its two partitions:
    `status=valid` (the valid-event table) and `status=quarantine`. Each task
    writes its rows into both, so the payloads are parsed once and nothing is
    shuffled; raw bytes are kept only for quarantined records.
    """
    target = join_path(new_run_dir(spark, "validated"), "records")
    ev.split_valid_records(_log(spark, folder)).write.partitionBy("status").parquet(target)
    valid = spark.read.schema(ev.VALID_EVENT_SCHEMA).parquet(join_path(target, "status=valid"))
    rejected = spark.read.schema(ev.QUARANTINE_SCHEMA).parquet(join_path(target, "status=quarantine"))
    cols = ["partition", "offset", "ip", "action", "epochSeconds", "reason"]
    valid = valid.withColumn("reason", F.lit(None).cast("string"))
    return valid.select(cols).unionByName(rejected.select(cols))


DECODE_QUALITY_REPORT_SQL = f"""
SELECT coalesce({_OUTCOME_SQL}, 'valid') AS outcome, count(*) AS records
FROM ({DECODED_EVENT_LOG}) AS d
GROUP BY 1"""


def decode_quality_report(spark: SparkSession, folder: str) -> DataFrame:
    """Log records counted by decoding outcome."""
    return ev.decode_quality_report(_log(spark, folder))


DEDUPE_LOG_RECORDS_SQL = """
SELECT DISTINCT key, value, topic, "partition", "offset", "timestamp" FROM event_log"""


def dedupe_log_records(spark: SparkSession, folder: str) -> DataFrame:
    """One row per log position."""
    return ev.dedupe_log_records(_log(spark, folder))


KEY_PAYLOAD_MISMATCH_SQL = f"""
SELECT DISTINCT "partition", "offset", key_text, ip
FROM (SELECT *, TRY(decode(key)) AS key_text FROM ({DECODED_EVENT_LOG}) AS d) AS k
WHERE key IS NOT NULL AND ip IS NOT NULL AND key_text IS DISTINCT FROM ip"""


def key_payload_mismatch(spark: SparkSession, folder: str) -> DataFrame:
    """Records whose routing key differs from the IP in their payload."""
    return ev.key_payload_mismatch(_log(spark, folder))


# ---------------------------------------------------------------- detection

_DECODED_VALID = f"""(
  SELECT ip, epochSeconds AS e FROM ({DECODED_EVENT_LOG}) AS d
  WHERE epochSeconds BETWEEN -62135596800 AND 253402300799
) AS ev"""

DETECT_BOTS_FROM_LOG_SQL = f"""
SELECT to_timestamp(s) AS window_start, to_timestamp(s + 10) AS window_end, ip, n AS count
FROM ({spec_detections(_DECODED_VALID)}) AS det"""


def detect_bots_from_log(spark: SparkSession, folder: str, rule: Rule = SPEC) -> DataFrame:
    """The core detection in batch straight from the raw log."""
    return detect.detect_bots(ev.decode_events(_log(spark, folder)), rule)


# Events dated 2026-03-03 UTC: epoch seconds 1772496000 to 1772582399.
REPLAY_DAY_DETECTIONS_SQL = f"""
SELECT to_timestamp(s) AS window_start, to_timestamp(s + 10) AS window_end, ip, n AS count
FROM ({spec_detections(f'''(
  SELECT ip, epochSeconds AS e FROM ({DECODED_EVENT_LOG}) AS d
  WHERE epochSeconds >= 1772496000 AND epochSeconds < 1772582400
) AS ev''')}) AS det"""


def replay_day_detections(
    spark: SparkSession, folder: str, day: date | str = "2026-03-03", rule: Rule = SPEC
) -> DataFrame:
    """One day's detections rebuilt from the raw log, counting only events of
    that UTC date (windows across midnight count that day's events only)."""
    start = to_epoch_seconds(to_date(day))
    decoded = ev.decode_events(_log(spark, folder))
    on_day = decoded.where((F.col("epochSeconds") >= start) & (F.col("epochSeconds") < start + 86400))
    return detect.detect_bots(on_day, rule)


LATE_EVENT_AUDIT_SQL = f"""
WITH v AS (
  SELECT "timestamp" AS ts, "partition" AS p, "offset" AS o, epochSeconds AS e
  FROM ({DECODED_EVENT_LOG}) AS d
  WHERE epochSeconds BETWEEN -62135596800 AND 253402300799
), m AS (
  SELECT ts, e, max(e) OVER (ORDER BY ts, p, o ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prior
  FROM v
)
SELECT to_timestamp((epoch_us(ts) // 3600000000) * 3600) AS hour, count(*) AS records,
       count(*) FILTER (WHERE e < prior - 1) AS late
FROM m
GROUP BY 1"""


def late_event_audit(spark: SparkSession, folder: str, lateness: int = SPEC.delay) -> DataFrame:
    """Per arrival hour, log records and how many a global watermark
    (greatest earlier event time minus `lateness`) would call late."""
    return audit.late_event_audit(_log(spark, folder), lateness)


# ---------------------------------------------------------- streaming jobs

def _run_job(spark: SparkSession, folder: str, targets: jobs.Targets, rule: Rule, timeout: float | None) -> None:
    """Run the detection job over the log as one delivery until it is done."""
    source = Source.table(spark, folder, "event_log")
    begin = lambda width: jobs.run_bot_detection(spark, source, targets, rule, state_partitions=width)
    run_delivery(_log(spark, folder), begin, timeout)


def _detections_of(spark: SparkSession, run: str) -> DataFrame:
    return stores.read_emitted(spark, join_path(run, "detections"))


BOT_DETECTION_JOB_SQL = DETECT_BOTS_FROM_LOG_SQL


def bot_detection_job(
    spark: SparkSession, folder: str, rule: Rule = SPEC, timeout: float | None = None
) -> DataFrame:
    """Run the end-to-end job over the log as one delivery: the lookup and the
    history are written, and the detections it emitted are returned."""
    run = new_run_dir(spark, "bot-detection")
    targets = jobs.Targets(
        lookup=join_path(run, "lookup"),
        history=join_path(run, "history"),
        checkpoint=join_path(run, "checkpoint"),
        detections=join_path(run, "detections"),
    )
    _run_job(spark, folder, targets, rule, timeout)
    return _detections_of(spark, run)


ACTIVE_LOOKUP_INCREMENTAL_JOB_SQL = f"""
SELECT ip, to_timestamp(s) AS window_start, to_timestamp(s + 10) AS window_end, n AS count,
       to_timestamp(s + 610) AS expires_at
FROM (
  SELECT ip, s, n, row_number() OVER (PARTITION BY ip ORDER BY s DESC) AS rn
  FROM ({spec_detections(_DECODED_VALID)}) AS det
  WHERE ip IS NOT NULL
) AS ranked
WHERE rn = 1"""


def active_lookup_incremental_job(
    spark: SparkSession, folder: str, rule: Rule = SPEC, timeout: float | None = None
) -> DataFrame:
    """Stream the log's detections into the active-bot lookup (event-time
    expiry) and return the lookup."""
    run = new_run_dir(spark, "active-lookup")
    targets = jobs.Targets(
        lookup=join_path(run, "lookup"), history=None, checkpoint=join_path(run, "checkpoint")
    )
    _run_job(spark, folder, targets, rule, timeout)
    return stores.read_lookup(spark, targets.lookup)


def bot_detection_chosen_stores(
    spark: SparkSession,
    folder: str,
    lookup: tuple[str, dict[str, str]] = ("orc", {"compression": "zlib"}),
    history: tuple[str, dict[str, str]] = (
        "json",
        {"timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX", "compression": "gzip"},
    ),
    rule: Rule = SPEC,
) -> DataFrame:
    """Run the detection job with a format and options of its own for each
    result store, and return what both hold, told apart by `store`."""
    run = new_run_dir(spark, "chosen-stores")
    targets = jobs.Targets(
        lookup=stores.Store(join_path(run, "lookup"), *lookup),
        history=stores.Store(join_path(run, "history"), *history),
        checkpoint=join_path(run, "checkpoint"),
    )
    _run_job(spark, folder, targets, rule, None)
    listed = stores.read_lookup(spark, targets.lookup).withColumn("store", F.lit("lookup"))
    marks = stores.read_history(spark, targets.history).withColumn("store", F.lit("history"))
    return listed.unionByName(marks, allowMissingColumns=True).select(
        "store", "ip", "window_start", "window_end", "count", "expires_at", "marked_at"
    )


def active_lookup_snapshot_job(
    spark: SparkSession, folder: str, rule: Rule = SPEC, timeout: float | None = None
) -> DataFrame:
    """Stream the log's detections into a lookup that every batch overwrites
    whole, with a TTL from the write time, and return the lookup."""
    run = new_run_dir(spark, "snapshot-lookup")
    lookup = join_path(run, "lookup")
    source, checkpoint = Source.table(spark, folder, "event_log"), join_path(run, "checkpoint")
    begin = lambda width: jobs.run_snapshot_lookup(
        spark, source, lookup, checkpoint, rule, state_partitions=width
    )
    run_delivery(_log(spark, folder), begin, timeout)
    return stores.read_snapshot_lookup(spark, lookup)


def bot_history_job(spark: SparkSession, folder: str, rule: Rule = SPEC, timeout: float | None = None) -> DataFrame:
    """Load the stored history (`bot_marks`), stream the log's detections into
    it as new marks, and return the new marks."""
    run = new_run_dir(spark, "bot-history")
    history = join_path(run, "history")
    stores.import_history(read_table(spark, folder, "bot_marks"), history)
    targets = jobs.Targets(lookup=None, history=history, checkpoint=join_path(run, "checkpoint"))
    _run_job(spark, folder, targets, rule, timeout)
    return stores.read_history(spark, history, since_batch=0)


EVENT_ARCHIVE_JOB_SQL = f"""
SELECT ip, action, epochSeconds,
       CASE WHEN epochSeconds BETWEEN -62135596800 AND 253402300799
            THEN DATE '1970-01-01' + CAST((epochSeconds - (((epochSeconds % 86400) + 86400) % 86400)) // 86400 AS INTEGER)
       END AS event_date
FROM ({DECODED_EVENT_LOG}) AS d"""


def event_archive_job(spark: SparkSession, folder: str, timeout: float | None = None) -> DataFrame:
    """Stream every log record into the event archive (Parquet by event date)
    and return the archive."""
    run = new_run_dir(spark, "event-archive")
    archive = join_path(run, "archive")
    finish(
        jobs.run_event_archive(
            spark, Source.table(spark, folder, "event_log"), archive, join_path(run, "checkpoint")
        ),
        timeout,
    )
    return stores.read_archive(spark, archive)
