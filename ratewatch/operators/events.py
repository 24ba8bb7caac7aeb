"""The wire format: decoding log records into events, encoding events back into
keyed records, turning form submissions into events, and checks on the health
of the event feed.

All of it is per-row work done with built-in expressions (`from_json`,
`to_json`, `split`), so it runs inside generated code with no Python in the
path.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ratewatch.functions.columns import (
    decode_payload,
    encode_payload,
    parsed_payload,
    payload_fields,
    utc_date,
    valid_epoch,
)

# Decoding outcomes, in the order they are tested; "valid" when none applies.
OUTCOMES = ("unparsable", "no_ip", "no_time", "time_out_of_range")


def decode_events(records: DataFrame, value_col: str = "value", keep: tuple[str, ...] = ()) -> DataFrame:
    """Log records to events: ip, action, epochSeconds.

    One row per record, repeats included. Decoded text is kept exactly (no
    trimming, no case change). Columns named in `keep` (for example the log
    partition and offset) are carried in front.

    The parsed payload comes out of a generator (one row in, one row out), so
    neither its fields nor a later filter on them can repeat the parse: each
    payload is parsed once.
    """
    parsed = records.select(*keep, F.explode(F.array(parsed_payload(value_col))).alias("_parsed"))
    return parsed.select(*keep, *payload_fields(F.col("_parsed")))


def encode_events(events: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Events to keyed log records: key is the IP's UTF-8 bytes (null for a null
    IP) and value the event as UTF-8 JSON; the inverse of `decode_events`."""
    return events.select(
        *keep,
        F.col("ip").cast("binary").alias("key"),
        encode_payload("ip", "action", "epochSeconds").alias("value"),
    )


def expand_submissions(submissions: DataFrame, action: str = "click") -> DataFrame:
    """One click event per comma-separated token of each submission.

    Tokens are not trimmed and empty or repeated tokens are kept, so "a, b,,a,"
    gives "a", " b", "", "a", "" and an empty list gives one empty token. The
    event time is the post time cut to whole seconds. Returns submission_id,
    position (1-based), ip, action, epochSeconds.
    """
    tokens = submissions.select(
        "submission_id",
        F.unix_seconds(F.col("submitted_at")).alias("epochSeconds"),
        F.posexplode(F.split(F.col("ips"), ",", -1)).alias("_pos", "ip"),
    )
    return tokens.select(
        "submission_id",
        (F.col("_pos") + 1).cast("int").alias("position"),
        "ip",
        F.lit(action).alias("action"),
        "epochSeconds",
    )


def decode_outcome(ip: str = "ip", action: str = "action", epoch: str = "epochSeconds") -> Column:
    """Why a decoded record cannot be used, or null when it is a valid event.

    The first that applies: "unparsable" (nothing decoded), "no_ip", "no_time",
    "time_out_of_range" (outside years 1 to 9999). An empty IP, an unusual action
    or a far-future time are valid.
    """
    i, a, e = F.col(ip), F.col(action), F.col(epoch)
    return (
        F.when(i.isNull() & a.isNull() & e.isNull(), F.lit(OUTCOMES[0]))
        .when(i.isNull(), F.lit(OUTCOMES[1]))
        .when(e.isNull(), F.lit(OUTCOMES[2]))
        .when(~valid_epoch(e), F.lit(OUTCOMES[3]))
    )


def validate_event_records(records: DataFrame) -> DataFrame:
    """Decoded records with their log position, raw bytes and rejection reason
    (null when valid): partition, offset, key, value, ip, action, epochSeconds,
    reason."""
    decoded = decode_events(records, keep=("partition", "offset", "key", "value"))
    return decoded.withColumn("reason", decode_outcome())


# The two tables of `split_valid_records`: valid events keep their log position,
# quarantined records also keep their raw bytes and the reason.
VALID_EVENT_SCHEMA = "partition INT, offset BIGINT, ip STRING, action STRING, epochSeconds BIGINT"
QUARANTINE_SCHEMA = VALID_EVENT_SCHEMA + ", key BINARY, value BINARY, reason STRING"


def split_valid_records(records: DataFrame) -> DataFrame:
    """Validated records tagged for two tables: status "valid" or "quarantine".
    Raw key and value are kept for quarantined records only."""
    checked = validate_event_records(records)
    rejected = F.col("reason").isNotNull()
    return checked.select(
        "partition",
        "offset",
        "ip",
        "action",
        "epochSeconds",
        F.when(rejected, F.col("key")).alias("key"),
        F.when(rejected, F.col("value")).alias("value"),
        "reason",
        F.when(rejected, F.lit("quarantine")).otherwise(F.lit("valid")).alias("status"),
    )


def decode_quality_report(records: DataFrame) -> DataFrame:
    """Record counts per decoding outcome; the counts sum to the input rows."""
    decoded = decode_events(records)
    return decoded.groupBy(F.coalesce(decode_outcome(), F.lit("valid")).alias("outcome")).agg(
        F.count(F.lit(1)).alias("records")
    )


def dedupe_log_records(records: DataFrame) -> DataFrame:
    """One row per log position (topic, partition, offset).

    Rows that landed twice at one position are the same record. A payload the
    producer sent twice sits at two offsets and stays twice: those are two
    requests.
    """
    return records.dropDuplicates(["topic", "partition", "offset"])


def key_payload_mismatch(records: DataFrame) -> DataFrame:
    """Records whose routing key, read as UTF-8 text, differs from the IP inside
    their payload in any character. Records without a key or without a decoded
    IP are not reported. One row per (partition, offset)."""
    decoded = records.where(F.col("key").isNotNull()).select(
        "partition",
        "offset",
        F.col("key").cast("string").alias("key_text"),
        decode_payload("value").getField("ip").alias("ip"),
    )
    mismatched = decoded.where(F.col("ip").isNotNull() & (F.col("key_text") != F.col("ip")))
    return mismatched.dropDuplicates(["partition", "offset"])


def archive_rows(records: DataFrame) -> DataFrame:
    """Decoded records for the archive: ip, action, epochSeconds and event_date,
    the UTC date of the event time (null when missing or out of range). Nothing
    is filtered or deduplicated."""
    return decode_events(records).withColumn("event_date", utc_date("epochSeconds"))
