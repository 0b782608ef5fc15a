"""Base class for streaming jobs, covering source setup, storage location and query execution."""

from abc import ABC, abstractmethod
from typing import ClassVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from labqc.schemas import table_ddl
from labqc.sources.workspace import ensure_checkpoint_dir

FILES_PER_BATCH = 1000


class StreamJob(ABC):
    """A streaming job that keeps its tables and checkpoints in ``folder``, on shared storage.

    A new instance using the same folder resumes from the last checkpoint.
    """

    source_table: ClassVar[str]

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    @abstractmethod
    def writer(self, stream: DataFrame) -> DataStreamWriter:
        """Build the job's writer for ``stream``, which may come from any streaming source."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the stored result as of the last completed batch."""

    def watch(
        self, landing_dir: str, files_per_batch: int = FILES_PER_BATCH
    ) -> DataFrame:
        """Stream the Parquet files under ``landing_dir`` using the source table's schema."""
        reader = self.spark.readStream.schema(table_ddl(self.source_table))
        reader = reader.options(
            maxFilesPerTrigger=files_per_batch, recursiveFileLookup=True
        )
        return reader.parquet(landing_dir)

    def start(self, stream: DataFrame, **trigger) -> StreamingQuery:
        """Start the streaming query, passing ``trigger`` to :meth:`DataStreamWriter.trigger`."""
        ensure_checkpoint_dir(self.spark)
        writer = self.writer(stream).option(
            "checkpointLocation", f"{self.folder}/checkpoint"
        )
        return (writer.trigger(**trigger) if trigger else writer).start()

    def catch_up(self, stream: DataFrame) -> DataFrame:
        """Process all available data, stop the query, and return the result."""
        query = self.start(stream, availableNow=True)
        try:
            query.awaitTermination()
        finally:
            query.stop()
        return self.result()
