"""Start the stages of a streaming job and run them over a log.

The log is read where it lies; a stage keeps its place in it in a checkpoint
below ``run_dir``.  ``run_available`` consumes what the log holds now and
stops; run again with the same ``run_dir``, it goes on with what was added
since.  ``start_stages`` runs the same stages continuously.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

# A stage turns the log's stream into a sink that writes below the given folder.
Stage = Callable[[DataFrame, str], DataStreamWriter]
# The stages of a step don't need each other's output and run side by side.
Step = dict[str, Stage]


def _checkpointed(log: DataFrame, run_dir: str, name: str, stage: Stage) -> DataStreamWriter:
    return stage(log, run_dir).option("checkpointLocation", f"{run_dir}/checkpoints/{name}")


def run_available(log: DataFrame, run_dir: str, steps: list[Step]) -> None:
    """Resume every stage from its checkpoint, consume what is available, stop; one step after the other."""
    for step in steps:
        started = {name: _checkpointed(log, run_dir, name, stage).trigger(availableNow=True).start()
                   for name, stage in step.items()}
        for query in started.values():
            query.awaitTermination()


def start_stages(log: DataFrame, run_dir: str, steps: list[Step], trigger: str = "10 seconds") -> list[StreamingQuery]:
    """Run all stages continuously, each resuming from its checkpoint below ``run_dir``.

    A stage that reads another one's output picks it up on its next trigger.
    """
    return [_checkpointed(log, run_dir, name, stage).trigger(processingTime=trigger).start()
            for step in steps for name, stage in step.items()]
