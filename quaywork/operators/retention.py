"""List the table versions left by safe replace operations, for use by a cleanup job."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, lit

from quaywork import catalog, filesystem
from quaywork.sinks import tables

VERSION_SCHEMA = (
    "table_name STRING, version_no INT, status STRING, row_count BIGINT, stored_bytes BIGINT, "
    "folder STRING"
)


def list_versions(spark: SparkSession, dataset: str, keep: int) -> DataFrame:
    """Return one row per version of each Parquet table in a dataset. This is read-only.

    `status` is `current` for a version in use, `retained` for a table's latest `keep` unused
    versions, and otherwise `deletable`. A deletable version's `folder` contains no files from any
    other version.
    """
    if keep < 0:
        raise ValueError("cannot keep fewer than 0 versions")
    version_stats = [spark.createDataFrame([], VERSION_SCHEMA).limit(0)]
    for name in catalog.list_tables(spark, dataset):
        table = f"{dataset}.{name}"
        if catalog.get_table_layout(spark, table).provider != "parquet":
            continue
        in_use = tables.versions(spark, table)
        retained = [folder for folder in reversed(in_use) if not in_use[folder]][:keep]
        for version_no, folder in enumerate(in_use, start=1):
            status = "retained" if folder in retained else "deletable"
            # Row counts come from the Parquet footers.
            df = spark.read.schema("unread INT").parquet(
                folder, recursiveFileLookup=True
            )
            version_stats.append(
                df.select(
                    *map(
                        lit, (name, version_no, "current" if in_use[folder] else status)
                    ),
                    count(lit(1)),
                    lit(filesystem.size_in_bytes(spark, folder)),
                    lit(folder),
                )
            )
    return reduce(DataFrame.union, version_stats)
