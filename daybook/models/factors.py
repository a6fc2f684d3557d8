"""Fit each market's common return factors: the top right singular vectors of its profile matrix.

The profile matrix `X` has one row per instrument and is never collected. Each pass multiplies `XᵀX`
by `block` new vectors per partition and sums the partial products to get the next vectors (block
Lanczos). The basis grows until the factors converge, at the latest when it spans all dates.
"""

from collections import defaultdict
from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.ml.functions import array_to_vector
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from daybook import schemas
from daybook.models.profiles import Profiles, split_by_market, to_list_array, to_matrix
from daybook.runtime import (
    run_concurrently,
    register_pickle_by_value,
    create_local_table,
)
from daybook.schemas import DATE, INSTRUMENT_KEY, INT, LONG, DOUBLE, STRING

register_pickle_by_value(__name__)

MIN_EXPLAINED_SHARE = 1e-6
# Maximum residual norm of a converged factor, as a fraction of total variance.
CONVERGENCE_TOLERANCE = 1e-7

_SUMMARY_SCHEMA = schemas.table(
    market=STRING,
    factor=INT,
    instruments=LONG,
    explained_share=DOUBLE,
    cumulative_share=DOUBLE,
)
_FACTOR_VALUE_SCHEMA = schemas.table(market=STRING, factor=INT, date=DATE, value=DOUBLE)


class FactorModel(NamedTuple):
    """Fitted factors for all markets.

    Attributes:
        summary: each factor's explained variance ratio within its market.
        values: each factor's value per date.
        profiles: the profiles table with `loadings`, an array with one entry per factor.
    """

    summary: DataFrame
    values: DataFrame
    profiles: DataFrame

    def save(self, output_dir: str) -> None:
        """Write the values and loadings (one row per instrument and factor) to a new directory."""
        loadings = self.profiles.select(
            *INSTRUMENT_KEY, F.posexplode("loadings").alias("factor", "loading")
        ).withColumn("factor", F.col("factor") + 1)
        run_concurrently(
            loadings.sparkSession,
            lambda: self.values.write.parquet(f"{output_dir}/values"),
            lambda: loadings.write.parquet(f"{output_dir}/loadings"),
        )


def fit_factors(profiles: Profiles, factors: int = 5, block: int = 48) -> FactorModel:
    """Fit up to `factors` factors per market, dropping those with negligible explained variance."""
    spark = profiles.table.sparkSession
    summary_rows, value_rows, vectors = [], [], {}
    for market, variance_ratios, components in _compute_principal_components(
        profiles, factors, block
    ):
        is_retained = variance_ratios >= MIN_EXPLAINED_SHARE
        vectors[market] = components[:, is_retained]
        cumulative_ratios = np.minimum(np.cumsum(variance_ratios), 1.0)
        num_instruments = profiles.counts[market]
        for index in range(is_retained.sum()):
            summary_rows.append(
                (
                    market,
                    index + 1,
                    num_instruments,
                    variance_ratios[index],
                    cumulative_ratios[index],
                )
            )
            values_by_date = zip(profiles.dates[market].tolist(), components[:, index])
            value_rows += [
                (market, index + 1, day, value) for day, value in values_by_date
            ]

    with_loadings = profiles.table.mapInArrow(
        partial(_project_onto_factors, vectors=vectors),
        schemas.table(profiles.table.schema, loadings=ArrayType(DOUBLE)),
    )
    return FactorModel(
        create_local_table(spark, summary_rows, _SUMMARY_SCHEMA),
        create_local_table(spark, value_rows, _FACTOR_VALUE_SCHEMA),
        with_loadings,
    )


def _compute_principal_components(
    profiles: Profiles, factors: int, block: int
) -> Iterator[tuple[str, np.ndarray, np.ndarray]]:
    """Yield each market with its explained variance ratios (descending) and components (columns)."""
    rng = np.random.default_rng(0)
    pending_blocks = {
        market: np.linalg.qr(
            rng.standard_normal((len(profiles.dates[market]), block))
        ).Q
        for market in sorted(profiles.counts)
    }
    bases = defaultdict(list)
    products = defaultdict(list)
    while pending_blocks:
        for market, block_product in _compute_gram_products(
            profiles.table, pending_blocks
        ).items():
            bases[market].append(pending_blocks.pop(market))
            products[market].append(block_product / profiles.counts[market])
            basis = np.hstack(bases[market])
            product = np.hstack(products[market])
            eigenvalues, eigenvectors = np.linalg.eigh(basis.T @ product)
            eigenvalues = eigenvalues[::-1][:factors]
            eigenvectors = eigenvectors[:, ::-1][:, :factors]
            components = basis @ eigenvectors
            residual = np.linalg.norm(
                product @ eigenvectors - components * eigenvalues, axis=0
            ).max()
            is_full_basis = basis.shape[1] == len(basis)
            if residual <= CONVERGENCE_TOLERANCE and (
                is_full_basis or len(eigenvalues) == factors
            ):
                yield market, np.minimum(eigenvalues, 1.0), components
            elif is_full_basis:
                raise ArithmeticError(
                    f"the factors of {market} stall at a residual of {residual}"
                )
            else:
                pending_blocks[market] = np.linalg.qr(
                    np.hstack([basis, block_product])
                ).Q[:, basis.shape[1] :]


def _compute_gram_products(
    profiles_df: DataFrame, bases: dict[str, np.ndarray]
) -> dict[str, np.ndarray]:
    """Multiply `XᵀX` by each market's basis, returning a matrix with one row per date."""
    summed = (
        profiles_df.filter(F.col("market").isin(list(bases)))
        .select("market", "profile")
        .mapInArrow(
            partial(_compute_partial_gram_products, bases=bases),
            "market string, row long, part array<double>",
        )
        .groupBy("market", "row")
        .agg(Summarizer.sum(array_to_vector("part")))
    )
    products = {market: np.zeros_like(basis) for market, basis in bases.items()}
    for market, row_index, row_vector in summed.collect():
        products[market][row_index] = row_vector.toArray()
    return products


def _compute_partial_gram_products(
    batches: Iterator[pa.RecordBatch], bases: dict[str, np.ndarray]
) -> Iterator[pa.RecordBatch]:
    partial_products = {}
    for market, batch in split_by_market(batches):
        matrix = to_matrix(batch)
        partial_products[market] = partial_products.get(market, 0) + matrix.T @ (
            matrix @ bases[market]
        )
    for market, product in partial_products.items():
        yield pa.record_batch(
            {
                "market": [market] * len(product),
                "row": np.arange(len(product)),
                "part": to_list_array(product),
            }
        )


def _project_onto_factors(
    batches: Iterator[pa.RecordBatch], vectors: dict[str, np.ndarray]
) -> Iterator[pa.RecordBatch]:
    for market, batch in split_by_market(batches):
        yield batch.append_column(
            "loadings", to_list_array(to_matrix(batch) @ vectors[market])
        )
