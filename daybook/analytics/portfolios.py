"""Portfolio returns and benchmark-relative statistics."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from daybook.analytics.returns import compute_valid_returns
from daybook.markets import US
from daybook.operators.series import SERIES_KEY, history_window
from daybook.operators.watchlists import (
    join_watchlists_by_ticker,
    cross_join_empty_watchlists,
    count_watchlist_members,
)
from daybook.runtime import broadcast_days
from daybook.schemas import INSTRUMENT_KEY

INDEX_BASE = 100.0


def compute_survivorship_index(bars: DataFrame, instruments: DataFrame) -> DataFrame:
    """Compute two equal-weight indices per market: all known instruments, and active ones only.

    The difference between the levels is the survivorship bias from excluding delisted instruments.
    """
    survivor_ret = F.when(F.col("is_active"), F.col("ret"))
    daily_df = (
        compute_valid_returns(bars)
        .join(instruments.select(*INSTRUMENT_KEY, "is_active"), SERIES_KEY)
        .groupBy("market", "date")
        .agg(
            F.count("*").alias("members"),
            F.count(survivor_ret).alias("survivors"),
            F.avg("ret").alias("mean_ret"),
            F.avg(survivor_ret).alias("survivor_ret"),
        )
    )

    def index_level(return_col: str) -> Column:
        cumulative_window = Window.partitionBy("market").orderBy("date")
        return INDEX_BASE * F.product(1 + F.zeroifnull(return_col)).over(
            cumulative_window
        )

    return daily_df.withColumns(
        {
            "index_level": index_level("mean_ret"),
            "survivor_level": index_level("survivor_ret"),
        }
    )


def compute_watchlist_returns(bars: DataFrame, watchlists: DataFrame) -> DataFrame:
    """Compute the daily equal-weight return of each US watchlist.

    An empty watchlist represents the whole market. The market aggregate is computed once and
    shared by all empty watchlists.
    """
    returns = compute_valid_returns(bars.filter(F.col("market") == US)).select(
        F.col("source_id").alias("ticker"), "date", "ret"
    )
    agg_exprs = [
        F.count("*").alias("priced"),
        F.count_if(F.col("ret") > 0).alias("advancers"),
        F.avg("ret").alias("mean_ret"),
    ]
    watchlist_df = (
        join_watchlists_by_ticker(returns, watchlists)
        .groupBy("list_name", "date")
        .agg(*agg_exprs)
        .join(count_watchlist_members(watchlists), "list_name")
    )
    market_df = cross_join_empty_watchlists(
        returns.groupBy("date").agg(*agg_exprs), watchlists
    )
    return watchlist_df.unionByName(market_df.withColumn("members", F.lit(0))).select(
        "list_name", "date", "members", "priced", "advancers", "mean_ret"
    )


def compute_benchmark_betas(
    bars: DataFrame, benchmark_id: str, min_pairs: int = 20, max_age_days: int = 7
) -> DataFrame:
    """Compute each instrument's beta and correlation against a US benchmark.

    US returns are joined to the benchmark return of the same date. Other markets close before the
    US opens, so they use the latest earlier benchmark return, up to `max_age_days` old. This as-of
    join is implemented by expanding the benchmark to one row per calendar day and broadcasting it.
    """
    day = F.col("date")
    valid_until = F.least(
        F.lead(day).over(history_window()), F.date_add(day, max_age_days)
    )
    benchmark = (
        compute_valid_returns(
            bars.filter((F.col("market") == US) & (F.col("source_id") == benchmark_id))
        )
        .withColumn("known_until", valid_until)
        .select(
            F.col("ret").alias("benchmark_ret"),
            F.posexplode(F.sequence(day, "known_until")).alias("age", "date"),
        )
        .select("benchmark_ret", "date", (F.col("age") == 0).alias("same_day"))
    )

    def has_variance(col_name: str) -> Column:
        return F.min(col_name) < F.max(col_name)

    covariance = F.covar_pop("ret", "benchmark_ret")
    slope = F.try_divide(covariance, F.var_pop("benchmark_ret"))
    correlation = F.try_divide(
        covariance, F.stddev_pop("ret") * F.stddev_pop("benchmark_ret")
    )
    return (
        compute_valid_returns(bars)
        .withColumn("same_day", F.col("market") == US)
        .join(broadcast_days(benchmark), ["date", "same_day"])
        .groupBy(*INSTRUMENT_KEY)
        .agg(
            F.count("*").alias("pairs"),
            F.when(
                has_variance("benchmark_ret"),
                F.when(has_variance("ret"), slope).otherwise(0.0),
            ).alias("beta"),
            F.when(
                has_variance("benchmark_ret") & has_variance("ret"), correlation
            ).alias("correlation"),
        )
        .filter(F.col("pairs") >= min_pairs)
    )
