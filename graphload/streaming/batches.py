"""Exactly-once outputs for `foreachBatch` sinks.

Structured Streaming may hand the same micro-batch to the sink again after a
restart.  `BatchLog` writes each batch's tables to fresh attempt folders and
then one commit record per batch id; a batch whose record exists is skipped,
and readers see committed batches only.  Nothing is overwritten or deleted.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.utils import AnalysisException

from graphload.sources import graph_store


class BatchLog:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def _marker(self, batch_id: int) -> str:
        return f"{self.root}/batch-{batch_id:012d}/_committed"

    def is_committed(self, batch_id: int) -> bool:
        return graph_store._exists(self.spark, self._marker(batch_id))

    def commit(self, batch_id: int, tables: dict[str, DataFrame]) -> None:
        """Write every table of the batch, then its commit record."""
        self.finish(batch_id, self.write(batch_id, tables))

    def write(self, batch_id: int, tables: dict[str, DataFrame]) -> dict[str, list[str]]:
        """Write tables of the batch; return their folders, which count once `finish` names them."""
        return {name: [graph_store.write_attempt(df, f"{self.root}/batch-{batch_id:012d}/{name}")]
                for name, df in tables.items()}

    def finish(self, batch_id: int, folders: dict[str, list[str]]) -> None:
        """Write the batch's commit record.  It may name folders of earlier batches, for tables that
        are read through `last_folders`."""
        graph_store.write_pointer(self.spark, self._marker(batch_id), folders)

    def last_folders(self) -> dict[str, list[str]]:
        """The folders that the last committed batch names, per table (empty before the first)."""
        files, markers = graph_store._file_system(self.spark, f"{self.root}/batch-*/_committed")
        found = files.globStatus(markers) or []
        return graph_store.read_pointer(self.spark, found[len(found) - 1].getPath().toString()) if len(found) else {}

    def folders(self, table: str) -> list[str]:
        try:
            rows = (
                self.spark.read.schema(graph_store.POINTER_SCHEMA).json(f"{self.root}/batch-*/_committed")
                .where(f"table = '{table}'").collect()
            )
        except AnalysisException:
            return []
        return sorted(r["path"] for r in rows)

    def read(self, table: str, schema) -> DataFrame:
        """All committed rows of one table (empty, typed, when none)."""
        return self.read_folders(self.folders(table), schema)

    def read_folders(self, paths: list[str] | None, schema) -> DataFrame:
        if not paths:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(*paths)

    def read_where_in(self, table: str, schema: T.StructType, column: str, values: list) -> DataFrame:
        """Committed rows whose `column` is in `values`.  Tables written clustered by that
        column let the filter skip Parquet row groups by their min/max statistics."""
        if not values:
            return self.spark.createDataFrame([], schema)
        return self.read(table, schema).where(F.col(column).isin(values))


def run_to_end(stream_df: DataFrame, handler, checkpoint: str) -> None:
    """Process everything available now through `handler(batch_df, batch_id)`, then stop.

    Progress is checkpointed, so a rerun resumes after the last finished batch.
    """
    query = (
        stream_df.writeStream.foreachBatch(handler)
        .option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    )
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
