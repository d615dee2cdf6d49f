"""Row-level data quality validation between Bronze and Silver.

Rules are declarative and compile to a single per-row projection or filter, so the same rules
work for batch and streaming input and never cause a shuffle.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from assayline.schemas import EVENT_TYPES


@dataclass(frozen=True)
class Rule:
    """A rule that rejects a row with ``reason`` if its SQL condition is true; null passes."""

    reason: str
    broken_when: str


# Rule order determines the order of a row's reject reasons.
ROW_RULES = (
    Rule("missing_event_id", "event_id IS NULL"),
    Rule("missing_user_id", "user_id IS NULL"),
    Rule("invalid_event_type", f"event_type NOT IN {EVENT_TYPES}"),
    Rule("negative_price", "price < 0"),
    Rule("non_positive_quantity", "quantity < 1"),
)

# Opt-in rules that also require the other columns a Silver row should have.
STRICT_RULES = (
    *ROW_RULES,
    Rule("missing_event_type", "event_type IS NULL"),
    Rule("missing_session_id", "session_id IS NULL"),
    Rule("missing_event_ts", "event_ts IS NULL"),
)


def any_violation_sql(rules: Sequence[Rule]) -> str:
    """Return a SQL condition that is true when at least one rule is violated."""
    return " OR ".join(f"({rule.broken_when})" for rule in rules)


def is_valid(rules: Sequence[Rule] = ROW_RULES) -> Column:
    """Return a condition that is true when a row violates no rule. It is never null."""
    return ~F.expr(any_violation_sql(rules)).eqNullSafe(True)


def reject_reasons(rules: Sequence[Rule] = ROW_RULES) -> Column:
    """Return an array of a row's reject reasons in rule order; empty for a valid row."""
    reasons = [F.when(F.expr(rule.broken_when), F.lit([rule.reason])) for rule in rules]
    return F.concat(*(reason.otherwise(F.array()) for reason in reasons))


def apply_quality_rules(
    events: DataFrame, rules: Sequence[Rule] = ROW_RULES
) -> DataFrame:
    """Add ``_reject_reasons`` and ``_is_valid`` without dropping rows or changing other columns."""
    return events.withColumns(
        {"_reject_reasons": reject_reasons(rules), "_is_valid": is_valid(rules)}
    )


def filter_valid_rows(
    events: DataFrame, rules: Sequence[Rule] = ROW_RULES
) -> DataFrame:
    """Return the rows that pass every rule, with the schema unchanged."""
    return events.filter(is_valid(rules))


def filter_rejected_rows(
    events: DataFrame, rules: Sequence[Rule] = ROW_RULES
) -> DataFrame:
    """Return invalid rows with ``_reject_reasons`` and ``_is_valid``, using predicate pushdown."""
    return apply_quality_rules(events.filter(any_violation_sql(rules)), rules)
