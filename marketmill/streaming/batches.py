"""Run a stream in micro-batches and upsert each batch into stored totals."""

from collections.abc import Callable
from typing import Protocol

from pyspark.sql import DataFrame

from marketmill.operators.joins import lookup
from marketmill.runtime import checkpoint, literal_table
from marketmill.sources.keyed_table import KeyedTable
from marketmill.sources.store import Store


class LiveTable(Protocol):
    table: KeyedTable

    def apply(self, batch_df: DataFrame, version: int, /) -> None:
        """Commit a micro-batch's changes as the given version. Batch versions start at 1."""


def run_micro_batches(
    sink: LiveTable,
    stream_df: DataFrame,
    store: Store,
    every_seconds: int | None = None,
) -> DataFrame:
    """Apply each micro-batch not yet processed for this store, and return the resulting table.

    Stops after processing the available files. With `every_seconds`, polls for new files until stopped.
    """
    trigger = (
        {"processingTime": f"{every_seconds} seconds"}
        if every_seconds
        else {"availableNow": True}
    )
    writer = stream_df.writeStream.foreachBatch(
        lambda batch_df, batch_id: sink.apply(batch_df, batch_id + 1)
    )
    query = (
        writer.option("checkpointLocation", store.path("_progress"))
        .trigger(**trigger)
        .start()
    )
    try:
        query.awaitTermination()
    finally:
        query.stop()
    if sink.table.next_version == 0:
        # No files have arrived yet, so apply an empty batch to initialize the table's schema.
        sink.apply(literal_table(store.spark, [], stream_df.schema.toDDL()), 0)
    return sink.table.read()


def upsert_totals(
    table: KeyedTable,
    version: int,
    batch_df: DataFrame,
    merge: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Upsert a batch into a table of running totals, and return the updated totals.

    `merge` aggregates rows with the table's schema to one row per key. It is applied to the batch, then to the
    union of that result and the stored totals for the same keys.
    """
    changes_df = merge(batch_df)
    if 0 < table.next_version <= version:
        changes_df = checkpoint(changes_df)
        stored_df = table.read(near=changes_df)
        matched_df = lookup(
            stored_df,
            changes_df.select(*table.key),
            table.key,
            "left_semi",
            match_nulls=table.key,
        )
        changes_df = merge(matched_df.unionByName(changes_df))
    return table.commit(version, changes_df)
