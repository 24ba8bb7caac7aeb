"""A person's deletion request: their addresses go from all stores."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratewatch.operators.erasure import entry_names, event_names, is_one_of
from ratewatch.sources.storage import join_path, new_run_dir
from ratewatch.sources.tables import read_table

ADDRESSES = ("172.16.8.21", "2001:db8:ffff::51")


def erase_addresses_job(
    spark: SparkSession, folder: str, addresses: Sequence[str] = ADDRESSES, target: str | None = None
) -> DataFrame:
    """Write the stored events, the bot history and the lookup anew without the rows about
    some addresses, as tables of the same names in a target folder, by default a new one.
    Per store: rows erased and kept.

    The stores given stay as they are until the caller switches to the new ones, so an
    interrupted run loses nothing and can be repeated with another target."""
    target = target or new_run_dir(spark, "erased")
    stores = {
        "events": ("event_log", event_names(addresses)),
        "history": ("bot_marks", is_one_of(F.col("ip"), addresses)),
        "lookup": ("kv_snapshot", entry_names(addresses)),
    }
    report = []
    for store, (table, named) in stores.items():
        rows = read_table(spark, folder, table)
        path = join_path(target, f"{table}.parquet")
        rows.where(~named).write.parquet(path)
        kept = spark.read.schema(rows.schema).parquet(path).count()
        report.append((store, rows.count() - kept, kept))
    return spark.createDataFrame(report, "store string, erased long, kept long")
