"""Size thresholds at which an operator switches from its fast path to its distributed path.

Each threshold is a Spark config setting. It affects the execution strategy, never the result.
"""

from dataclasses import dataclass

from pyspark.sql import SparkSession


@dataclass(frozen=True)
class Limit:
    """An integer session setting with a default."""

    setting: str
    default: int

    def of(self, spark: SparkSession) -> int:
        """Return the session's configured value, or the default if unset."""
        return int(spark.conf.get(self.setting, str(self.default)))


# A join side is broadcast if Spark's size estimate is within the byte limit, or if its measured
# size is within both the byte and row limits.
BROADCAST_BYTES = Limit("spark.cohortrank.broadcastBytes", 10 * 1024 * 1024)
BROADCAST_ROWS = Limit("spark.cohortrank.broadcastRows", 500_000)

# Maximum number of rows ranked, linked or searched as a single chunk within a task.
TASK_ROWS = Limit("spark.cohortrank.taskRows", 50_000)
