"""Funnel and revenue measures, defined once for consistency across tables and reports."""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql import functions as F

from assayline.schemas import ADD_TO_CART, PAGE_VIEW, PURCHASE

_MICROS = 1_000_000
_MICROS_PER_CENT = 10_000
# Amounts below this limit fit in 64 bits when expressed in micros (millionths).
_LARGEST_EXACT_AMOUNT = 1e12

# 2**14 registers: at most 16 KB per sketch, with a standard error below 1%.
_HLL_LG_CONFIG_K = 14


def is_view() -> Column:
    """Return whether the row is a page view."""
    return F.col("event_type") == PAGE_VIEW


def is_cart() -> Column:
    """Return whether the row is an add-to-cart event."""
    return F.col("event_type") == ADD_TO_CART


def is_purchase() -> Column:
    """Return whether the row is a purchase."""
    return F.col("event_type") == PURCHASE


def normalized_event_type() -> Column:
    """Return the event type, trimmed and lowercased."""
    # ASCII only: Unicode case mapping could make a homoglyph match a known event type.
    return F.translate(F.trim("event_type"), ascii_uppercase, ascii_lowercase)


def has_session() -> Column:
    """Return whether the row has a session ID. Null and empty IDs do not identify a session."""
    return F.col("session_id") != ""


def is_finite(value: Column) -> Column:
    """Return whether a double is neither infinite nor NaN. Spark orders NaN above infinity."""
    return (value > float("-inf")) & (value < float("inf"))


def funnel_step_counts() -> list[Column]:
    """Return the row count aggregates ``page_views``, ``add_to_carts`` and ``purchases``."""
    return [
        F.count_if(is_view()).alias("page_views"),
        F.count_if(is_cart()).alias("add_to_carts"),
        F.count_if(is_purchase()).alias("purchases"),
    ]


def user_sketch() -> Column:
    """Aggregate user IDs into a mergeable HyperLogLog sketch."""
    # Hash first, because the sketch would ignore an empty ID.
    user_hash = F.when(F.col("user_id").isNotNull(), F.xxhash64("user_id"))
    return F.hll_sketch_agg(user_hash, _HLL_LG_CONFIG_K)


def conversion_rate(numerator: str, denominator: str) -> Column:
    """Return the ratio of two counts, rounded to four decimals, or null if the denominator is 0."""
    return F.round(F.try_divide(numerator, denominator), 4)


def percentage(numerator: str, denominator: str) -> Column:
    """Return one count as an unrounded percentage of another, or null if the denominator is 0."""
    return F.try_divide(F.col(numerator) * 100, F.col(denominator))


def amount() -> Column:
    """Return price times quantity, or null if either is null."""
    return F.col("price") * F.col("quantity")


def finite_amount() -> Column:
    """Return the row's amount, replacing null, NaN and infinite values with 0."""
    return F.when(is_finite(amount()), amount()).otherwise(0.0)


def money_sum() -> Column:
    """Sum amounts in fixed point. Read the result with ``money_total`` or ``money_mean``.

    Floating-point sums are order-dependent, which can make an average round to a different cent
    between runs. Amounts are therefore summed as integer micros where possible. The rest (NaN,
    infinite, too large, or with more than six decimal places) are summed as doubles.
    """
    price = F.col("price")
    price_micros = F.rint(price * _MICROS)
    fits_in_micros = (price_micros / _MICROS == price) & (
        F.greatest(F.abs(price), F.abs(amount())) < _LARGEST_EXACT_AMOUNT
    )
    amount_micros = F.when(fits_in_micros, price_micros).cast("long") * F.col(
        "quantity"
    )
    return F.struct(
        F.sum(amount_micros.cast("decimal(20,0)")).alias("micros"),
        F.sum(F.when(~fits_in_micros, amount())).alias("others"),
    )


def money_total(sum_struct: Column) -> Column:
    """Convert a ``money_sum`` to a double, or null if there were no non-null amounts."""
    fixed_point_total = (sum_struct["micros"] / _MICROS).cast("double")
    return F.coalesce(
        fixed_point_total + sum_struct["others"],
        fixed_point_total,
        sum_struct["others"],
    )


def money_mean(sum_struct: Column, count: Column) -> Column:
    """Divide a ``money_sum`` by ``count`` and round to cents, with ties away from zero."""
    mean_micros = F.call_function("div", sum_struct["micros"], count)
    mean_cents = F.call_function(
        "div", F.round(mean_micros, -4), F.lit(_MICROS_PER_CENT)
    )
    return F.when(sum_struct["others"].isNull(), mean_cents / 100).otherwise(
        F.round(money_total(sum_struct) / count, 2)
    )
