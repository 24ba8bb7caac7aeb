"""Column expressions shared by the operators. All are built-in Spark functions,
so they stay inside whole-stage code generation."""

from ratewatch.functions.columns import (
    adapted_ip,
    ceil_to_day,
    decode_payload,
    encode_payload,
    epoch_of_wallclock,
    event_time,
    floor_to,
    utc_date,
    valid_epoch,
)

__all__ = [
    "adapted_ip",
    "ceil_to_day",
    "decode_payload",
    "encode_payload",
    "epoch_of_wallclock",
    "event_time",
    "floor_to",
    "utc_date",
    "valid_epoch",
]
