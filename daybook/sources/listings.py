"""Daily instrument listings for both markets."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from daybook import schemas
from daybook.functions.columns import first_matching_label
from daybook.markets import CURRENCIES, KRX, MARKETS, US, get_currency
from daybook.operators.latest import keep_latest
from daybook.operators.normalize import conform_to_schema

# Supported asset types, as named by the US provider.
US_ASSET_TYPES = ("Stock", "ETF")


def exclusion_reason() -> Column:
    """Return the first reason a listing is excluded, or null if it is eligible.

    All KRX tickers are eligible; US listings must be active stocks or ETFs priced in USD.
    `end_date` is compared with the run date rather than the current date, so that a backfill keeps
    instruments that have since been delisted.
    """
    is_us = F.col("market") == US
    asset_type = F.coalesce("asset_type", F.lit(""))
    return first_matching_label(
        {
            "no_ticker": F.col("ticker").isNull(),
            "unknown_market": ~F.col("market").isin(*MARKETS),
            "other_asset_type": is_us & ~asset_type.isin(*US_ASSET_TYPES),
            "other_currency": is_us
            & ~F.col("price_currency").eqNullSafe(CURRENCIES[US]),
            "ended": is_us & (F.col("end_date") <= F.col("run_date")),
        }
    )


def deciding_listings(listings: DataFrame) -> DataFrame:
    """Deduplicate to the latest eligible and latest ineligible row per ticker and market-day.

    The result produces the same snapshots as the full input.
    """
    flagged_listings = listings.withColumn("eligible", exclusion_reason().isNull())
    dedup_key = ["ticker", "market", "run_date", "eligible"]
    return keep_latest(flagged_listings, dedup_key, by="seq").drop("eligible")


def build_snapshots(listings: DataFrame) -> DataFrame:
    """Build each market-day's universe: one active instrument per ticker, from its latest eligible row."""
    eligible_listings = listings.filter(exclusion_reason().isNull())
    latest_listings = keep_latest(
        eligible_listings, ["ticker", "market", "run_date"], by="seq"
    )
    market = F.col("market")
    snapshots = latest_listings.withColumns(
        {
            "source_id": F.col("ticker"),
            "asset_type": F.when(market == KRX, "stock").otherwise(
                F.lower("asset_type")
            ),
            "currency": get_currency(market),
            "is_active": F.lit(True),
            "first_seen": F.col("run_date"),
            "last_updated": F.col("run_date"),
        }
    )
    return conform_to_schema(snapshots, schemas.SNAPSHOT)
