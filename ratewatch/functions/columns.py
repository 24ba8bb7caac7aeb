"""Column expressions for decoding events and for time arithmetic.

Time arithmetic is done on epoch seconds or microseconds, never through the
session time zone, so results are the same whatever `spark.sql.session.timeZone`
is set to.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ratewatch.model import MAX_EPOCH_SECONDS, MIN_EPOCH_SECONDS

# Strict JSON: single-quoted strings are not JSON. Field names are matched
# case-sensitively; a field of the wrong JSON type becomes null on its own while
# the other fields of the object are kept.
STRICT_JSON = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "mode": "PERMISSIVE",
}

# Strings are read as variants first: a string column would take any JSON value.
_PAYLOAD = "array<struct<ip: variant, action: variant, epochSeconds: bigint, checksum: bigint>>"

SECONDS_PER_DAY = 86400


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def with_end_mark(json: Column) -> tuple[Column, Column]:
    """A JSON array of the one value that a string should hold and an end mark,
    {"checksum": n}, with n as second result.

    Spark's parsers ignore what follows the end of a value. If the array has exactly
    two elements and the second holds n, the string is one JSON value: junk after it
    is an error or one more element, and a bracket in it ends the array too early.
    """
    checksum = F.xxhash64(json)
    mark = F.concat(F.lit(',{"checksum":'), checksum.cast("string"), F.lit("}]"))
    return F.concat(F.lit("["), json, mark), checksum


def parsed_payload(value: str | Column = "value") -> Column:
    """What UTF-8 JSON bytes hold, for `payload_fields`."""
    text, checksum = with_end_mark(_col(value).cast("string"))
    return F.struct(F.from_json(text, _PAYLOAD, STRICT_JSON).alias("values"), checksum.alias("checksum"))


def payload_fields(parsed: Column) -> list[Column]:
    """ip, action and epochSeconds of a `parsed_payload`. Each refers to it several times,
    so it should be a column that is computed already."""
    values = parsed["values"]
    event = F.get(values, F.lit(0))
    whole = (F.size(values) == 2) & (F.get(values, F.lit(1))["checksum"] == parsed["checksum"])
    string = lambda x: F.when(whole & (F.schema_of_variant(x) == "STRING"), F.try_variant_get(x, "$", "string"))
    return [
        string(event["ip"]).alias("ip"),
        string(event["action"]).alias("action"),
        F.when(whole, event["epochSeconds"]).alias("epochSeconds"),
    ]


def decode_payload(value: str | Column = "value") -> Column:
    """Parse UTF-8 JSON bytes into a struct of ip, action and epochSeconds.

    A null value, text that is not one JSON object, or an array gives a struct of
    three nulls; a missing, null or wrongly typed field gives null in that field.
    """
    once = F.array(parsed_payload(value))
    return F.get(F.transform(once, lambda parsed: F.struct(*payload_fields(parsed))), F.lit(0))


def encode_payload(
    ip: str | Column = "ip",
    action: str | Column = "action",
    epoch: str | Column = "epochSeconds",
) -> Column:
    """The event as UTF-8 JSON bytes; the inverse of `decode_payload`.

    Null fields are left out of the object, which decodes back to null.
    """
    body = F.struct(
        _col(ip).alias("ip"), _col(action).alias("action"), _col(epoch).alias("epochSeconds")
    )
    return F.to_json(body).cast("binary")


def valid_epoch(epoch: str | Column = "epochSeconds") -> Column:
    """True when the epoch seconds fall in years 1 to 9999; null stays null."""
    return _col(epoch).between(F.lit(MIN_EPOCH_SECONDS), F.lit(MAX_EPOCH_SECONDS))


def event_time(epoch: str | Column = "epochSeconds") -> Column:
    """Epoch seconds as a timestamp, or null when missing or out of range.

    The guard keeps a value such as 10^15 from failing the job.
    """
    return F.when(valid_epoch(epoch), F.timestamp_seconds(_col(epoch)))


def floor_to(x: str | Column, unit: int | Column) -> Column:
    """The greatest multiple of `unit` at or below x (exact integer arithmetic)."""
    c = _col(x)
    u = unit if isinstance(unit, Column) else F.lit(unit)
    return c - F.pmod(c, u)


def ceil_to_day(epoch: str | Column) -> Column:
    """Epoch seconds rounded up to the next 00:00:00 UTC, unchanged at midnight."""
    c = _col(epoch)
    return c + F.pmod(-c, F.lit(SECONDS_PER_DAY))


def utc_date(epoch: str | Column = "epochSeconds") -> Column:
    """The UTC calendar date of an epoch second, null when out of range."""
    days = (floor_to(epoch, SECONDS_PER_DAY) / SECONDS_PER_DAY).cast("int")
    return F.when(valid_epoch(epoch), F.date_from_unix_date(days))


def epoch_of_wallclock(ts: str | Column) -> Column:
    """A TIMESTAMP_NTZ read as UTC wall-clock time, in whole seconds since 1970.

    Built from the date and clock fields, so it does not depend on the session
    time zone; the fraction of a second is dropped.
    """
    c = _col(ts)
    return (
        F.unix_date(F.to_date(c)).cast("long") * SECONDS_PER_DAY
        + F.hour(c) * 3600
        + F.minute(c) * 60
        + F.second(c)
    ).cast("long")


def adapted_ip(user_id: str) -> Column:
    """A user id written as an address in 10.0.0.0/8, one address per user id
    (modulo 2^24); null when the user id is null."""
    u = f"`{user_id}`"
    return F.expr(
        f"concat('10.', {u} div 65536 % 256, '.', {u} div 256 % 256, '.', {u} % 256)"
    )
