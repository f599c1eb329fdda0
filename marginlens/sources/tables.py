"""Read and write the shop's tables, each stored as one Parquet file or folder under a common data folder."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from marginlens.errors import MissingInputError
from marginlens.sources import files


def table_path(data_dir: str, name: str) -> str:
    """Return the path of the table ``name``."""
    return f"{str(data_dir).rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the table ``name``."""
    path = table_path(data_dir, name)
    if not files.exists(spark, path):
        raise MissingInputError(f"there is no table {name} at {path}")
    return spark.read.parquet(path)


def read_or_empty(
    spark: SparkSession, path: str, schema: StructType | str
) -> DataFrame:
    """Read a Parquet table with the given schema, or return an empty DataFrame if it does not exist."""
    if not files.exists(spark, path):
        return spark.createDataFrame([], schema).filter("false")
    return spark.read.schema(schema).parquet(path)


def store(rows: DataFrame, path: str, partition: str | None = None) -> DataFrame:
    """Create or overwrite a Parquet table, and return a DataFrame that reads it back."""
    rows.write.option("partitionOverwriteMode", "static").parquet(
        path, "overwrite", partition, "snappy"
    )
    return rows.sparkSession.read.schema(rows.schema).parquet(path)
