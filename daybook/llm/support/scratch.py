"""Materialize intermediate tables in the shared checkpoint directory so they survive executor loss."""

from pyspark.sql import DataFrame, SparkSession

from daybook.runtime import new_scratch_path, setting

# Without this setting, shuffle files stay on disk until the driver JVM runs garbage collection.
_SHUFFLE_CLEANUP_CONFIG_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


class Scratch:
    """Context manager for temporary tables that are deleted when the `with` block exits."""

    def __init__(self, spark: SparkSession, label: str):
        self._spark = spark
        self._folder = new_scratch_path(spark, label)
        self._tables = 0

    def __enter__(self) -> "Scratch":
        return self

    def __exit__(self, *error) -> None:
        path = self._spark._jvm.org.apache.hadoop.fs.Path(self._folder)
        path.getFileSystem(self._spark._jsc.hadoopConfiguration()).delete(path, True)

    def table(self, df: DataFrame, name: str) -> DataFrame:
        """Materialize `df` as Parquet and return a DataFrame that reads the written files."""
        self._tables += 1
        return _materialize_parquet(df, f"{self._folder}/{self._tables}-{name}")


def materialize_result(df: DataFrame, name: str) -> DataFrame:
    """Materialize `df` like `Scratch.table`, but keep the files because a returned DataFrame reads them."""
    return _materialize_parquet(df, new_scratch_path(df.sparkSession, name))


def _materialize_parquet(df: DataFrame, path: str) -> DataFrame:
    spark = df.sparkSession
    with setting(spark, _SHUFFLE_CLEANUP_CONFIG_KEY, "true"):
        df.write.parquet(path, compression="zstd")
    return spark.read.schema(df.schema).parquet(path)
