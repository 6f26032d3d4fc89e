"""Read input tables as streams and apply a merge function to each micro-batch."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame

from threadtally.operators.parallel import ensure_parallelism
from threadtally.operators.reuse import cached
from threadtally.sources.inputs import SCHEMAS, Inputs
from threadtally.sources.warehouse import Warehouse
from threadtally.storage import short_lived_scratch


@dataclass(frozen=True)
class TriggerConfig:
    """Trigger and batch size settings for a streaming query.

    The query polls for new files every ``poll_seconds`` until it is stopped. If set to 0, it
    processes the available files and terminates, which suits scheduled jobs.
    """

    files_per_batch: int = 10_000
    poll_seconds: int = 0


AVAILABLE_NOW = TriggerConfig()


def read_stream(
    inputs: Inputs, table_name: str, trigger_config: TriggerConfig
) -> DataFrame:
    """Read an input table's files as a stream, using its declared schema."""
    # The streaming file source rejects a single-file path but accepts a glob matching only it.
    pattern = f"{inputs.data_dir}/{{{table_name}.parquet}}"
    reader = inputs.spark.readStream.schema(SCHEMAS[table_name])
    return reader.option("maxFilesPerTrigger", trigger_config.files_per_batch).parquet(
        pattern
    )


def run_stream(
    stream_df: DataFrame,
    merge_fn: Callable[[DataFrame, int], None],
    warehouse: Warehouse,
    checkpoint_name: str,
    trigger_config: TriggerConfig,
) -> None:
    """Call ``merge_fn`` with each micro-batch and its id, resuming from the named checkpoint.

    Spark replays an interrupted batch on restart, so ``merge_fn`` must be idempotent.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with short_lived_scratch(), cached(ensure_parallelism(batch_df)) as cached_df:
            merge_fn(cached_df, batch_id)

    writer = stream_df.writeStream.foreachBatch(process_batch)
    if trigger_config.poll_seconds:
        writer = writer.trigger(processingTime=f"{trigger_config.poll_seconds} seconds")
    else:
        writer = writer.trigger(availableNow=True)
    writer.start(
        checkpointLocation=warehouse.stream_checkpoint(checkpoint_name)
    ).awaitTermination()
