"""Streaming sources for input tables, and exactly-once micro-batch processing.

Rows may arrive late or be redelivered after any delay and results must stay exact, so no watermark
could safely evict streaming state. The jobs therefore store their state in warehouse tables, and
each micro-batch reads only the buckets for the keys it contains.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader, StreamingQuery

from termgrid.schema import TABLES
from termgrid.sources.warehouse import Load, Warehouse

POLL_INTERVAL = "5 seconds"

# Config key for the maximum bytes per micro-batch; a larger backlog is split across batches.
BATCH_SIZE_SETTING = "spark.termgrid.maxBytesPerTrigger"
_DEFAULT_BATCH_BYTES = 64 << 30

Handler = Callable[[Load, DataFrame], None]


def create_stream_reader(spark: SparkSession) -> DataStreamReader:
    """Create a file stream reader that limits the bytes read per trigger."""
    max_bytes = spark.conf.get(BATCH_SIZE_SETTING, str(_DEFAULT_BATCH_BYTES))
    return spark.readStream.option("maxBytesPerTrigger", max_bytes)


def read_feed(warehouse: Warehouse, table: str) -> DataFrame:
    """Read an input table's Parquet files as a stream."""
    folder, _, name = warehouse.feed_of(table).rpartition("/")
    # Use a glob pattern so the path can be either a single file or a folder.
    return (
        create_stream_reader(warehouse.spark)
        .schema(TABLES[table])
        .parquet(f"{folder}/{{{name}}}")
    )


def start(
    warehouse: Warehouse,
    stream_name: str,
    df: DataFrame,
    handler: Handler,
    interval: str | None,
) -> StreamingQuery:
    """Start a query that runs ``handler`` on each micro-batch in order and commits its writes.

    The query triggers every ``interval``; without one, it processes available data and stops.
    The batch ID is committed with the data, so a batch replayed after a crash is skipped.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        if batch_id > warehouse.last_stream_batch(stream_name):
            with warehouse.begin() as load:
                handler(load, batch_df)
                load.note_stream_batch(stream_name, batch_id)

    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    return (
        df.writeStream.foreachBatch(process_batch)
        .option("checkpointLocation", f"{warehouse.folder}/_streams/{stream_name}")
        .trigger(**trigger)
        .start()
    )
