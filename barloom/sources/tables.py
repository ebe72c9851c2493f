"""Typed batch and streaming readers for the Parquet tables in a data folder."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from barloom.schemas import INPUT_TABLES


@dataclass(frozen=True)
class Tables:
    """Reader for a folder's tables, each a file or directory named ``<table>.parquet``."""

    spark: SparkSession
    folder: str

    def __getitem__(self, name: str) -> DataFrame:
        """Read the table with its declared schema."""
        return self.spark.read.schema(INPUT_TABLES[name]).parquet(
            f"{self.folder}/{name}.parquet"
        )

    def stream(self, name: str, files_per_batch: int | None = None) -> DataFrame:
        """Stream the table's files, oldest first; by default, a batch takes all pending files."""
        # By default Spark ignores new files that are over a week older than the newest file.
        reader = self.spark.readStream.schema(INPUT_TABLES[name]).option(
            "maxFileAge", "36500d"
        )
        if files_per_batch:
            reader = reader.option("maxFilesPerTrigger", files_per_batch)
        # The streaming file source accepts a single file only if the path is a glob.
        return reader.parquet(f"{self.folder}/{{{name}.parquet}}")


def ensure_parallelism(df: DataFrame) -> DataFrame:
    """Repartition ``df`` across all cores if it has fewer partitions than cores."""
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(num_cores) if df.rdd.getNumPartitions() < num_cores else df
