"""Column builders: typed parsing of feed text and the derived business columns."""

from claimlake.functions.derived import (
    as_of_date,
    as_of_timestamp,
    elapsed_days,
    elapsed_years,
    exact_flag,
    full_address,
    full_name,
    is_valid_amount,
    money_mean,
    money_sum,
    text_is_blank,
)
from claimlake.functions.parsing import feed_amount, feed_date, instant_order_key

__all__ = [
    "as_of_date",
    "as_of_timestamp",
    "elapsed_days",
    "elapsed_years",
    "exact_flag",
    "feed_amount",
    "feed_date",
    "full_address",
    "full_name",
    "instant_order_key",
    "is_valid_amount",
    "money_mean",
    "money_sum",
    "text_is_blank",
]
