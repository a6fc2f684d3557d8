"""Reader for directory trees of Parquet files whose schema has evolved over time."""

from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from daybook import schemas
from daybook.operators.normalize import conform_to_schema
from daybook.runtime import create_local_table
from daybook.store.folders import HadoopFileSystem


def read_parquet_tree(
    spark: SparkSession,
    paths: Sequence[str],
    schema: StructType = schemas.BAR,
    glob_pattern: str = "*.parquet",
) -> DataFrame:
    """Recursively read all files under `paths` that match `glob_pattern` into one DataFrame.

    Schemas are merged by column name. The result has the columns of `schema`, followed by any extra
    columns in the files; columns missing from a file are null. Missing directories and temporary
    files from incomplete writes are ignored.
    """
    existing_paths = [
        path for path in paths if HadoopFileSystem(spark, path).exists(path)
    ]
    reader = spark.read.options(
        mergeSchema=True, recursiveFileLookup=True, pathGlobFilter=glob_pattern
    )
    try:
        df = reader.parquet(*existing_paths)
    except AnalysisException as error:
        if error.getCondition() != "UNABLE_TO_INFER_SCHEMA":
            raise
        return create_local_table(spark, [], schema)
    extra_fields = StructType(
        [field for field in df.schema if field.name not in schema.names]
    )
    return conform_to_schema(df, schemas.table(schema, extra_fields))
