"""Merging the many small folders that a stream writes into few large ones.

A stream with a trigger of five seconds leaves 17,280 batch folders a day in each of its
outputs.  `FolderMerger` copies the rows of finished batches into one folder under the
writer's name with `-merged` after it, and removes the small folders once readers that
began before have had time to finish.  Until then a row may be in both, so readers of such
an output must take equal rows as one.

Only folders that the same run of the stream has written are ever removed.  Those of a run
that ended before it merged them stay, and are read as before.
"""

import time
from dataclasses import dataclass, field

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from postlake.sources import folders

MERGED = "-merged"


def written_by(writer: str) -> Column:
    """Whether a row is a writer's, merged or not."""
    return F.col("writer").isin(writer, f"{writer}{MERGED}")


@dataclass
class FolderMerger:
    """Merges the batch folders of `outputs`, a schema for each path, while their stream runs."""

    outputs: dict[str, T.StructType]
    writer: str
    #: Batches that are merged at once.
    every: int = 720
    #: Seconds for which merged batches remain readable under their old paths.
    keep_seconds: float = 6 * 3600.0
    _written: list[int] = field(default_factory=list)
    _replaced: list[tuple[float, int]] = field(default_factory=list)

    def batch_written(self, spark: SparkSession, batch_id: int) -> None:
        """Note that this run has written a batch; merge and remove what is due.

        The last batch is never merged: the stream may yet write it again.
        """
        if batch_id not in self._written:
            self._written.append(batch_id)
        if len(self._written) > self.every:
            done, self._written = self._written[:-1], self._written[-1:]
            for path, schema in self.outputs.items():
                rows = spark.read.schema(schema).parquet(*[self._folder(path, batch) for batch in done])
                rows.write.mode("overwrite").parquet(f"{path}/writer={self.writer}{MERGED}/batch={done[-1]}")
            self._replaced += [(time.monotonic(), batch) for batch in done]
        while self._replaced and time.monotonic() - self._replaced[0][0] >= self.keep_seconds:
            batch = self._replaced.pop(0)[1]
            for path in self.outputs:
                folders.remove(spark, self._folder(path, batch))

    def _folder(self, path: str, batch: int) -> str:
        return f"{path}/writer={self.writer}/batch={batch}"
