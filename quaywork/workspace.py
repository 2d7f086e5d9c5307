"""Scratch storage that is shared by all executors and survives executor loss."""

import tempfile
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from quaywork import catalog, filesystem
from quaywork.sinks import tables
from quaywork.sources import parquet


def get_shared_root(spark: SparkSession) -> str:
    """The cluster's shared folder, `spark.checkpoint.dir`.

    Only a local session may leave it unset, and then gets a temporary folder.
    """
    context = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    if root:
        return root.rstrip("/")
    if not context.master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    context.setCheckpointDir(tempfile.mkdtemp(prefix="quaywork-"))
    return context.getCheckpointDir()


def materialize(df: DataFrame) -> DataFrame:
    """Write `df` to the shared folder as Parquet and read it back.

    This truncates the lineage and gives the planner accurate size statistics, which it needs to
    choose between a broadcast join and a shuffle join.
    """
    spark = df.sparkSession
    folder = f"{get_shared_root(spark)}/rows-{filesystem.unique_token()}"
    df.write.parquet(folder)
    return spark.read.schema(df.schema).parquet(folder)


@dataclass(frozen=True)
class Workspace:
    """An isolated dataset and folder for a run that must not modify existing tables."""

    spark: SparkSession
    dataset: str
    folder: str

    @classmethod
    def create(cls, spark: SparkSession) -> "Workspace":
        """Create an empty workspace in the shared folder."""
        dataset = f"work_{filesystem.unique_token()}"
        folder = filesystem.qualify_path(spark, f"{get_shared_root(spark)}/{dataset}")
        catalog.create_dataset(spark, dataset, f"{folder}/tables")
        return cls(spark, dataset, folder)

    def table(self, name: str) -> str:
        """Return the qualified name of a table in this workspace."""
        return f"{self.dataset}.{name}"

    def path(self, name: str) -> str:
        """Return the path of a file or folder in this workspace."""
        return f"{self.folder}/{name}"

    def attach(self, data_dir: str, *names: str, **aliases: str) -> "Workspace":
        """Register tables from `data_dir` without copying them. Never write to these tables."""
        for alias, source_name in ({name: name for name in names} | aliases).items():
            parquet.attach(
                self.spark,
                self.table(alias),
                parquet.get_table_path(data_dir, source_name),
            )
        return self

    def store(self, name: str, df: DataFrame) -> str:
        """Append `df` to a workspace table that jobs may modify; return its qualified name."""
        tables.append(df, self.table(name))
        return self.table(name)
