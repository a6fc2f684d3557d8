"""Skew-resistant joins that salt hot keys to keep partitions balanced."""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, DataType, StringType, StructType

from daybook.llm.support.columns import unique_column_name

BROADCAST_BYTES = 32 << 20

# The hot key threshold is about 1,000 rows: SAMPLED_ROWS_PER_SALT / SAMPLED_SHARE.
SAMPLED_SHARE = 1 / 64
SAMPLED_ROWS_PER_SALT = 16


def find_hot_keys(
    rows: DataFrame, keys: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Return the most frequent keys and the number of `salts` for each, with a broadcast hint.

    At most two keys per shuffle partition are returned, so any other key fills about half a
    partition at worst. Sampling is sufficient because hot keys affect partitioning, not results.
    """
    spark = rows.sparkSession
    max_hot_keys = 2 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    sample_count = F.col("sampled")
    counts = rows.sample(SAMPLED_SHARE, seed=0).groupBy(*keys)
    counts = counts.agg(F.count("*").alias("sampled"), *aggregates)
    top_keys = (
        counts.filter(sample_count >= SAMPLED_ROWS_PER_SALT)
        .orderBy(sample_count.desc())
        .limit(max_hot_keys)
    )
    collected = top_keys.toArrow()
    rows_per_salt = max(
        SAMPLED_ROWS_PER_SALT, sum(collected["sampled"].to_pylist()) / max_hot_keys
    )
    hot_keys = spark.createDataFrame(collected, top_keys.schema).withColumn(
        "salts", F.ceil(sample_count / rows_per_salt)
    )
    return F.broadcast(hot_keys.drop("sampled"))


def shuffled_join(
    rows: DataFrame,
    table: DataFrame,
    keys: Sequence[str],
    spread: Column | str | None = None,
    how: str = "inner",
) -> DataFrame:
    """Shuffle hash join `rows` with a `table` that has few rows per key. Both sides may be large.

    If the join keys in `rows` may be skewed, pass `spread`, a value that is hashed to salt hot keys.
    """
    if spread is None:
        return rows.join(table.hint("shuffle_hash"), list(keys), how)
    hash_column = unique_column_name(rows, "key_hash")
    salt_column = unique_column_name(rows, "key_salt")
    rows, table = (
        side.withColumn(hash_column, F.xxhash64(*keys)) for side in (rows, table)
    )
    hot_keys = find_hot_keys(rows.select(hash_column), [hash_column]).withColumnRenamed(
        "salts", salt_column
    )
    rows, table = (
        side.join(hot_keys, hash_column, "left").drop(hash_column)
        for side in (rows, table)
    )
    num_salts = F.coalesce(salt_column, F.lit(1))
    rows = rows.withColumn(salt_column, F.pmod(F.xxhash64(spread), num_salts))
    table = table.withColumn(
        salt_column, F.explode(F.sequence(F.lit(0), num_salts - 1))
    )
    return shuffled_join(rows, table, [*keys, salt_column], how=how).drop(salt_column)


def lookup(
    rows: DataFrame,
    table: DataFrame,
    keys: Sequence[str],
    spread: Column | str | None = None,
    how: str = "inner",
) -> DataFrame:
    """Join `rows` with a materialized lookup `table` that is often small even for a large corpus.

    Broadcasts the table if its estimated size is within `BROADCAST_BYTES`, and otherwise falls back
    to `shuffled_join`.
    """
    size_bytes = table.agg(
        F.sum(_estimate_size_bytes(F.struct("*"), table.schema))
    ).first()[0]
    if (size_bytes or 0) <= BROADCAST_BYTES:
        return rows.join(F.broadcast(table), list(keys), how)
    return shuffled_join(rows, table, keys, spread, how)


def enrich_with_lookup(
    rows: DataFrame,
    keys: Mapping[str, Column],
    table: DataFrame,
    build_outputs: Callable[[Column], Mapping[str, Column]],
    spread: Column | str | None = None,
    join_func: Callable[..., DataFrame] = lookup,
) -> DataFrame:
    """Left join `table` and add the columns from `build_outputs(match)`, avoiding name collisions.

    `keys` maps each join key of `table` to an expression over `rows`. `match` is a struct of the
    matching `table` row, or null if there is none. Outputs overwrite columns with the same name.
    """
    key_aliases = {key: unique_column_name(rows, key) for key in keys}
    match_column = unique_column_name(rows, "found")
    value_struct = F.struct(
        *(name for name in table.columns if name not in keys)
    ).alias(match_column)
    table = table.select(
        *(F.col(key).alias(name) for key, name in key_aliases.items()), value_struct
    )
    keyed_rows = rows.withColumns(
        {key_aliases[key]: column for key, column in keys.items()}
    )
    joined = join_func(keyed_rows, table, list(key_aliases.values()), spread, "left")
    return joined.withColumns(dict(build_outputs(F.col(match_column)))).drop(
        match_column, *key_aliases.values()
    )


def _estimate_size_bytes(value: Column, kind: DataType) -> Column:
    """Estimate the size of a value in Spark's row format, in bytes, rounding up."""
    content_bytes = F.lit(0).cast("long")
    if isinstance(kind, StringType | BinaryType):
        content_bytes += F.octet_length(value) + 8
    elif isinstance(kind, StructType):
        content_bytes += (
            sum(
                _estimate_size_bytes(value[field.name], field.dataType)
                for field in kind
            )
            + 8
        )
    elif isinstance(kind, ArrayType):
        content_bytes = F.aggregate(
            value,
            content_bytes + 16,
            lambda acc, x: acc + _estimate_size_bytes(x, kind.elementType),
        )
    return F.coalesce(content_bytes, F.lit(0)) + 8
