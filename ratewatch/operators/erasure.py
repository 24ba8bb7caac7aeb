"""Finding what the stores hold about given addresses, to erase it.

An address is found whatever its letter case and with spaces around it, but only as a
whole text: 172.16.8.210 isn't 172.16.8.21. In events it may stand anywhere in the JSON
payload, also written with escapes.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from ratewatch.functions.columns import STRICT_JSON, with_end_mark

#: A JSON string, with the colon after it if it names a field.
STRING = r'"(?:[^"\\]|\\.)*+"\s*+:?'


def is_one_of(text: Column, addresses: Sequence[str]) -> Column:
    """Whether a text is one of the addresses; false for null."""
    return F.coalesce(F.lower(F.trim(text)).isin([a.strip(" ").lower() for a in addresses]), F.lit(False))


def payload_names(value: Column, addresses: Sequence[str]) -> Column:
    """Whether any string value of a JSON document, at any depth, is one of the
    addresses. Text that is not UTF-8 or not one JSON value names nothing."""
    text = value.cast("string")
    # Only \u can hide a letter or digit of an address. Most payloads end here.
    worth_reading = text.contains("\\u") | F.lower(text).rlike(
        "|".join(rf"\Q{a.strip(' ').lower()}\E" for a in addresses)
    )
    wrapped, checksum = with_end_mark(text)
    parts = F.from_json(wrapped, "array<string>", STRICT_JSON)
    mark = F.concat(F.lit('{"checksum":'), checksum.cast("string"), F.lit("}"))
    valid = F.is_valid_utf8(text) & (F.size(parts) == 2) & (F.get(parts, F.lit(1)) == mark)
    strings = F.filter(F.regexp_extract_all(text, F.lit(STRING), F.lit(0)), lambda s: ~s.endswith(":"))
    plain = lambda s: F.get(F.from_json(F.concat(F.lit("["), s, F.lit("]")), "array<string>", STRICT_JSON), F.lit(0))
    named = F.exists(strings, lambda s: is_one_of(plain(s), addresses))
    return F.coalesce(F.when(worth_reading, valid & named), F.lit(False))


def event_names(addresses: Sequence[str]) -> Column:
    """Whether a log record is about one of the addresses, by its key or its payload."""
    return is_one_of(F.col("key").cast("string"), addresses) | payload_names(F.col("value"), addresses)


def entry_names(addresses: Sequence[str]) -> Column:
    """Whether a key of the shared lookup, prefix:address, is about one of them."""
    key = F.col("kv_key")
    return key.contains(":") & is_one_of(F.expr("substr(kv_key, instr(kv_key, ':') + 1)"), addresses)
