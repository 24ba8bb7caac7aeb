"""Schemas, detection rules and the named rule profiles.

Everything here is declared, never inferred from data: the event payload, the
log record as it lands from the event topic, and the shapes of the two result
stores (the active-bot lookup and the bot history).
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import types as T

# Epoch seconds of 0001-01-01 00:00:00 UTC and 9999-12-31 23:59:59 UTC: the
# instants a Spark timestamp can hold. Event times outside are treated as missing.
MIN_EPOCH_SECONDS = -62135596800
MAX_EPOCH_SECONDS = 253402300799

# The JSON payload of one event: who (ip), what (action) and when (epochSeconds).
EVENT_SCHEMA = T.StructType(
    [
        T.StructField("ip", T.StringType()),
        T.StructField("action", T.StringType()),
        T.StructField("epochSeconds", T.LongType()),
    ]
)

# One record of the event log: the IP as routing key, the JSON event as value,
# and the log's own metadata.
LOG_RECORD_SCHEMA = T.StructType(
    [
        T.StructField("key", T.BinaryType()),
        T.StructField("value", T.BinaryType()),
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("timestamp", T.TimestampType()),
    ]
)

SUBMISSION_SCHEMA = T.StructType(
    [
        T.StructField("submission_id", T.LongType()),
        T.StructField("ips", T.StringType()),
        T.StructField("submitted_at", T.TimestampType()),
    ]
)

WINDOW_STRUCT = T.StructType(
    [T.StructField("start", T.TimestampType()), T.StructField("end", T.TimestampType())]
)

# The key-value store that holds the active-bot lookup under "bots:<ip>" keys,
# shared with other users of the store.
LOOKUP_KV_SCHEMA = T.StructType(
    [
        T.StructField("kv_key", T.StringType()),
        T.StructField("window", WINDOW_STRUCT),
        T.StructField("count", T.LongType()),
        T.StructField("expires_at", T.TimestampType()),
        T.StructField("written_at", T.TimestampType()),
    ]
)

# The bot history: one row per (ip, marked_at) mark.
HISTORY_SCHEMA = T.StructType(
    [T.StructField("ip", T.StringType()), T.StructField("marked_at", T.TimestampType())]
)

RULE_PROFILE_SCHEMA = T.StructType(
    [
        T.StructField("profile", T.StringType()),
        T.StructField("window_seconds", T.IntegerType()),
        T.StructField("slide_seconds", T.IntegerType()),
        T.StructField("threshold", T.IntegerType()),
        T.StructField("ttl_seconds", T.IntegerType()),
        T.StructField("lateness_seconds", T.IntegerType()),
    ]
)

DETECTION_COLUMNS = ["window_start", "window_end", "ip", "count"]

BOT_KEY_PREFIX = "bots:"


@dataclass(frozen=True)
class Rule:
    """Flag an IP with more than `threshold` events in a `window`-second window
    that slides by `slide` seconds; list it until `ttl` seconds after its last
    violating window ends.

    `lateness` bounds how far behind the greatest event time a streamed event
    may be and still count; it defaults to the slide.
    """

    window: int = 10
    slide: int = 1
    threshold: int = 20
    ttl: int = 600
    lateness: int | None = None

    def __post_init__(self) -> None:
        for name in ("window", "slide"):
            value = getattr(self, name)
            if not isinstance(value, int) or value <= 0:
                raise ValueError(f"{name} must be a positive number of seconds, got {value!r}")
        if self.slide > self.window:
            raise ValueError(f"slide ({self.slide}s) must not exceed window ({self.window}s)")
        if not isinstance(self.threshold, int) or self.threshold < 0:
            raise ValueError(f"threshold must be a non-negative count, got {self.threshold!r}")
        if not isinstance(self.ttl, int) or self.ttl < 0:
            raise ValueError(f"ttl must be non-negative seconds, got {self.ttl!r}")
        if self.lateness is not None and (not isinstance(self.lateness, int) or self.lateness < 0):
            raise ValueError(f"lateness must be non-negative seconds, got {self.lateness!r}")

    @property
    def delay(self) -> int:
        """Watermark delay in seconds."""
        return self.slide if self.lateness is None else self.lateness

    @property
    def windows_per_event(self) -> int:
        """How many windows one event can fall into."""
        return -(-self.window // self.slide)

    def with_threshold(self, threshold: int) -> Rule:
        return Rule(self.window, self.slide, threshold, self.ttl, self.lateness)

    @classmethod
    def from_row(cls, row) -> Rule:
        return cls(
            window=int(row["window_seconds"]),
            slide=int(row["slide_seconds"]),
            threshold=int(row["threshold"]),
            ttl=int(row["ttl_seconds"]),
            lateness=int(row["lateness_seconds"]),
        )


# The documented rule: more than 20 requests in 10 s, released 10 minutes after.
SPEC = Rule(window=10, slide=1, threshold=20, ttl=600, lateness=1)
# The defaults the detector's code ships with.
CONFIG = Rule(window=10, slide=1, threshold=20, ttl=10, lateness=1)
# The values of the demo deployment.
DEPLOYED = Rule(window=10, slide=1, threshold=10, ttl=120, lateness=1)
# Sparse traffic (about two events per user a day): 10-hour windows every hour,
# more than 3 events, released after two quiet days.
SPARSE = Rule(window=36000, slide=3600, threshold=3, ttl=172800, lateness=3600)

PROFILES = {"spec": SPEC, "config": CONFIG, "deployed": DEPLOYED, "sparse": SPARSE}
