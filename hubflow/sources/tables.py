"""Reading the hub's tables.

Every table is one Parquet dataset under a folder.  Reads stay lazy so that
Catalyst can push filters and column selections into the scan.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def table_scan(spark: SparkSession, folder: str, name: str, columns: Sequence[str] | None = None) -> DataFrame:
    """Read table ``name`` from ``folder``, whole or projected to ``columns``."""
    df = spark.read.parquet(table_path(folder, name))
    return df.select(*columns) if columns else df


def table_stream(spark: SparkSession, folder: str, name: str, schema: StructType, files_per_batch: int = 64) -> DataFrame:
    """Read table ``name`` as a file stream, oldest files first.

    The pattern matches the dataset whether it is one Parquet file or a folder
    of them; ``files_per_batch`` bounds the size of a micro-batch.
    """
    pattern = f"{table_path(folder, name)}{{,/*.parquet}}"
    return (spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_batch)
            .option("latestFirst", "false").parquet(pattern))
