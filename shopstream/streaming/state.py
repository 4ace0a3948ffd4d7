"""The current state of every order, merged from the change feed as it arrives."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shopstream.operators.cdc import STATE_FIELDS, latest_state, present_state, state_changes
from shopstream.sinks.catalog import KeyedTable
from shopstream.streaming.common import start

STATE_COLUMNS = (", ".join(f"{f} string" for f in STATE_FIELDS)
                 + ", last_change_id bigint, last_pos int, last_exec_ms bigint, deleted boolean")


def state_table(name: str, fold_every: int = 50) -> KeyedTable:
    """The order state table, with a tombstone for every deleted order."""
    return KeyedTable(name, STATE_COLUMNS, latest_state, fold_every=fold_every)


def start_order_state(changes: DataFrame, table: KeyedTable, checkpoint: str,
                      trigger_seconds: float | None = 3.0):
    """Merge each batch of feed entries into ``table``.

    No watermark is needed: however late a change arrives, it only counts if it is the greatest of its id.
    """
    return start(changes, lambda df, batch_id: table.merge(state_changes(df), batch_id), checkpoint,
                 trigger_seconds, "order_state")


def read_order_state(spark: SparkSession, table: KeyedTable) -> DataFrame:
    """One row per order that exists now."""
    return present_state(table.read(spark))
