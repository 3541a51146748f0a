"""Caching and checkpointing for the latest state of an iterative job."""

from pyspark import RDD, StorageLevel
from pyspark.sql import SparkSession

from quarterwatt.sinks.files import Location, get_checkpoint_dir

STATES_PER_CHECKPOINT = 25


class CheckpointChain:
    """A chain of cached RDDs, each derived from the previous one.

    Lost partitions are recomputed from the last checkpoint in the shared directory. An RDD is
    unpersisted once its successor is materialized, and a checkpoint written by this chain is
    deleted once a newer one exists.
    """

    def __init__(self, spark: SparkSession, first: RDD):
        get_checkpoint_dir(spark)
        self._spark = spark
        self._count = 0
        self._cached = []
        self._checkpointed = []
        self.extend(first)

    def newest(self) -> RDD:
        """Release older RDDs and return the latest, which must be materialized unless it is first."""
        self._release(keep=1)
        return self._cached[0]

    def extend(self, rdd: RDD) -> RDD:
        """Append an RDD, to be materialized and cached by the next action on it."""
        self._cached.append(rdd.persist(StorageLevel.MEMORY_AND_DISK))
        self._count += 1
        if self._count % STATES_PER_CHECKPOINT == 0:
            rdd.checkpoint()
            self._checkpointed.append(rdd)
        return rdd

    def close(self) -> None:
        """Unpersist all RDDs and delete their checkpoints."""
        self._release(keep=0)

    def _release(self, keep: int) -> None:
        while len(self._cached) > keep:
            self._cached.pop(0).unpersist()
        while len(self._checkpointed) > keep:
            if checkpoint_path := self._checkpointed.pop(0).getCheckpointFile():
                Location(self._spark, checkpoint_path).remove_own()
