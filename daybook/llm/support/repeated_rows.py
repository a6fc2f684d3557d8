"""Handle any number of rows with the same ID and text, such as duplicate documents with null IDs."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from daybook.llm.support.columns import ROW_KEY, alias_columns, row_key
from daybook.llm.support.joins import lookup
from daybook.llm.support.scratch import Scratch


def salt_source(column: str) -> Column:
    """Return a value for salting hot keys. Rows equal in `column` are spread by input partition."""
    return F.struct(column, F.spark_partition_id())


def deduplicate_keyed_texts(
    docs: DataFrame, id_column: str, text_column: str, max_copies: int, scratch: Scratch
) -> DataFrame:
    """Return each row's `ROW_KEY` and `text`, keeping at most `max_copies` of any duplicate row.

    This bounds per-key aggregates by the size of a single text. Only texts with duplicate IDs are
    shuffled, and Spark also applies the limit before the shuffle, so no task receives a whole group.
    """
    texts = docs.select(
        *alias_columns(row_key(id_column, text_column)),
        F.col(text_column).alias("text")
    )
    frequent_ids = (
        texts.groupBy("id_hash")
        .count()
        .filter(F.col("count") > max_copies)
        .drop("count")
    )
    frequent_ids = scratch.table(frequent_ids, "frequent-ids")
    if frequent_ids.isEmpty():
        return texts
    infrequent_rows, frequent_rows = (
        lookup(texts, frequent_ids, ["id_hash"], salt_source("text_hash"), how)
        for how in ("anti", "semi")
    )
    copy_number = F.row_number().over(Window.partitionBy(*ROW_KEY).orderBy("id_hash"))
    deduped_rows = (
        frequent_rows.withColumn("copy", copy_number)
        .filter(F.col("copy") <= max_copies)
        .drop("copy")
    )
    return infrequent_rows.unionByName(scratch.table(deduped_rows, "repeated-rows"))
