"""Reconcile the provider's dividend and split notices with what its adjusted prices imply."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from daybook.functions.columns import first_matching_label, is_positive
from daybook.markets import KRX
from daybook.operators.corporate_actions import derive_dividends, derive_splits
from daybook.operators.latest import keep_latest
from daybook.operators.normalize import DIVIDEND_KIND, SPLIT_KIND
from daybook.schemas import INSTRUMENT_KEY

# A notice matches the prices if the ratio of notified to implied value is within this range.
MATCH_RATIO_RANGE = (0.95, 1.05)

_EVENT_KEY = [*INSTRUMENT_KEY, "kind", "ex_date"]


def audit_notices(
    bars: DataFrame, notices: DataFrame, start: date, end: date
) -> DataFrame:
    """Compare `notified` and `implied` values for events with an ex-date from `start` to `end`.

    Values are the split ratio (new shares per old share) or the dividend per share. The latest
    notice for each event is used. `state` is `no_notice`, `not_in_prices`, `incomplete` (the notice
    has no usable value), `differs` or `confirmed`. All `bars` should have been fetched together.
    Korean dividends are excluded, because those prices are adjusted for splits only.
    """
    notified = F.col("notified")
    implied = F.col("implied")
    is_derivable = (F.col("market") != KRX) | (F.col("kind") == SPLIT_KIND)
    in_scope = F.col("ex_date").between(start, end) & is_derivable
    state = first_matching_label(
        {
            "no_notice": F.col("seq").isNull(),
            "not_in_prices": implied.isNull(),
            "incomplete": notified.isNull(),
            "confirmed": F.try_divide(notified, implied).between(*MATCH_RATIO_RANGE),
        }
    ).otherwise("differs")
    joined = _get_notified_events(notices.filter(in_scope)).join(
        _derive_implied_events(bars).filter(in_scope), _EVENT_KEY, "full"
    )
    return joined.select(*_EVENT_KEY, notified, implied, state.alias("state"))


def _get_notified_events(notices: DataFrame) -> DataFrame:
    def positive_or_null(name: str) -> Column:
        return F.when(is_positive(F.col(name)), F.col(name))

    kind = F.col("kind")
    split_ratio = F.when(
        kind == SPLIT_KIND,
        positive_or_null("ratio_to") / positive_or_null("ratio_from"),
    )
    relevant_notices = notices.filter(
        kind.isin(SPLIT_KIND, DIVIDEND_KIND) & F.col("source_id").isNotNull()
    )
    events = relevant_notices.select(
        *_EVENT_KEY,
        "seq",
        split_ratio.otherwise(positive_or_null("amount")).alias("notified")
    )
    return keep_latest(events, _EVENT_KEY, by="seq")


def _derive_implied_events(bars: DataFrame) -> DataFrame:
    splits = derive_splits(bars).select(
        *INSTRUMENT_KEY, F.lit(SPLIT_KIND), "date", "ratio_to"
    )
    dividends = derive_dividends(bars)
    dividends = dividends.select(
        *INSTRUMENT_KEY, F.lit(DIVIDEND_KIND), "ex_date", "amount"
    )
    return splits.union(dividends).toDF(*_EVENT_KEY, "implied")
