"""Declarative table-level data quality expectations, evaluated on Spark.

All row-level checks share one scan. Each cross-row check adds one aggregation on its key.
Only counts leave the executors.
"""

from abc import ABC, abstractmethod
from collections.abc import Sequence
from dataclasses import KW_ONLY, dataclass
from decimal import Decimal
from functools import reduce
from operator import and_
from typing import ClassVar

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType, NumericType

from assayline.functions.measures import percentage
from assayline.operators.dedup import anti_join
from assayline.operators.ordered import top_n_per_group
from assayline.operators.skew import lookup_join
from assayline.schemas import EVENT_TYPES
from assayline.sources.scratch import materialize

EXAMPLES_PER_CHECK = 20


@dataclass(frozen=True)
class Expectation(ABC):
    """A data quality check on the column, or tuple of columns, named by ``on``.

    ``mostly`` is the minimum fraction of considered rows that must pass for the check to succeed.
    """

    kind: ClassVar[str]

    on: str | tuple[str, ...]
    _: KW_ONLY
    mostly: float = 1.0
    name: str | None = None

    @property
    def columns(self) -> list[str]:
        """The names of the checked columns."""
        return [self.on] if isinstance(self.on, str) else list(self.on)

    @property
    def check_name(self) -> str:
        """The name under which the check is reported."""
        return self.name or "_".join([*self.columns, self.kind])

    def present(self, df: DataFrame) -> Column:
        """Return a condition that is true when none of the checked columns is null or NaN."""
        conditions = [F.col(name).isNotNull() for name in self.columns]
        for name in self.columns:
            if isinstance(df.schema[name].dataType, DoubleType | FloatType):
                conditions.append(~F.isnan(name))
        return reduce(and_, conditions)

    def considers(self, df: DataFrame) -> Column:
        """Return a condition that is true for rows the check applies to."""
        return self.present(df)

    def labels(self) -> list[Column]:
        """Return the literal columns that identify the check in a result."""
        return [
            F.lit(self.check_name).alias("check_name"),
            F.lit(self.kind).alias("expectation"),
            F.lit(", ".join(self.columns)).alias("column_name"),
        ]

    def value_columns(self, df: DataFrame) -> list[Column]:
        """Return the checked value as ``text_value`` or ``number_value``; both null if missing."""
        text = F.concat_ws(", ", *self.columns)
        number = F.lit(None)
        if isinstance(self.on, str) and isinstance(
            df.schema[self.on].dataType, NumericType
        ):
            text, number = F.lit(None), F.col(self.on)
        return [
            F.when(self.present(df), text).cast("string").alias("text_value"),
            F.when(self.present(df), number).cast("double").alias("number_value"),
        ]

    @abstractmethod
    def offenders(self, df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
        """Return the values that fail the check and their row ``count``, grouped by ``by``."""

    def unexpected_rows(self, df: DataFrame) -> DataFrame:
        """Return the rows that fail the check."""
        return lookup_join(
            df, materialize(self.offenders(df)), self.columns, "left_semi"
        )


class RowExpectation(Expectation):
    """A check that evaluates each row independently."""

    @abstractmethod
    def unexpected(self, df: DataFrame) -> Column:
        """Return a condition that is true for considered rows that fail the check."""

    def offenders(self, df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
        return self.unexpected_rows(df).groupBy(*by, *self.columns).count()

    def unexpected_rows(self, df: DataFrame) -> DataFrame:
        return df.filter(self.unexpected(df))


class NotNull(RowExpectation):
    """Expect no null or NaN values."""

    kind = "not_null"

    def considers(self, df: DataFrame) -> Column:
        return F.lit(True)

    def unexpected(self, df: DataFrame) -> Column:
        return ~self.present(df)


@dataclass(frozen=True)
class InSet(RowExpectation):
    """Expect every value to be one of ``values``."""

    kind = "in_set"

    values: tuple

    def unexpected(self, df: DataFrame) -> Column:
        return self.present(df) & ~F.col(self.on).isin(*self.values)


@dataclass(frozen=True)
class Between(RowExpectation):
    """Expect every value to be between ``low`` and ``high``, inclusive."""

    kind = "between"

    low: float
    high: float

    def unexpected(self, df: DataFrame) -> Column:
        return self.present(df) & ~F.col(self.on).between(self.low, self.high)


class Unique(Expectation):
    """Expect unique keys. All rows with a duplicated key count as unexpected."""

    kind = "unique"

    def offenders(self, df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
        keys = dict.fromkeys([*by, *self.columns])
        return (
            df.filter(self.present(df))
            .groupBy(*keys)
            .count()
            .filter(F.col("count") > 1)
        )


@dataclass(frozen=True)
class ExistsIn(Expectation):
    """Expect every key to exist in ``targets``, whose columns are matched by position."""

    kind = "exists_in"

    targets: DataFrame

    def offenders(self, df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
        keys = dict.fromkeys([*by, *self.columns])
        key_counts = df.filter(self.present(df)).groupBy(*keys).count()
        return anti_join(
            key_counts, self.targets.toDF(*self.columns).distinct(), self.columns
        )


# Expectations that Silver must pass before Gold is built from it.
SILVER_SUITE = (
    NotNull("event_id"),
    NotNull("user_id"),
    NotNull("event_ts"),
    NotNull("product_id"),
    Unique("event_id"),
    InSet("event_type", EVENT_TYPES),
    Between("price", 0, 100_000, mostly=0.99),
    Between("quantity", 1, 50, mostly=0.99),
)


def considered_count_column(index: int) -> str:
    """Return the metric column name for the number of rows the check at ``index`` considers."""
    return f"considered_{index}"


def unexpected_count_column(index: int) -> str:
    """Return the metric column name for the number of rows that fail the check at ``index``."""
    return f"unexpected_{index}"


def compute_row_metrics(
    df: DataFrame, suite: Sequence[Expectation], by: Sequence[str] = ()
) -> DataFrame:
    """Compute all row-level counts in a single scan, returning one row per group."""
    counts = [F.count("*").alias("element_count")]
    for index, check in enumerate(suite):
        counts.append(
            F.count_if(check.considers(df)).alias(considered_count_column(index))
        )
        if isinstance(check, RowExpectation):
            counts.append(
                F.count_if(check.unexpected(df)).alias(unexpected_count_column(index))
            )
    return df.groupBy(*by).agg(*counts)


def sum_metrics(metrics: Sequence[DataFrame], by: Sequence[str] = ()) -> DataFrame:
    """Sum metric DataFrames, each of which may have only some of the count columns."""
    unioned = reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), metrics
    )
    count_cols = [name for name in unioned.columns if name not in by]
    return (
        unioned.groupBy(*by)
        .agg(*(F.sum(name).alias(name) for name in count_cols))
        .fillna(0, count_cols)
    )


def build_validation_results(
    metrics: DataFrame, suite: Sequence[Expectation], by: Sequence[str] = ()
) -> DataFrame:
    """Convert a suite's complete metrics into one result row per group and check."""
    results, success_flags = [], []
    for index, check in enumerate(suite):
        considered = F.col(considered_count_column(index))
        unexpected = F.col(unexpected_count_column(index))
        # Use decimal arithmetic so that exactly 1% unexpected rows still satisfies mostly=0.99.
        success = unexpected <= considered * F.lit(1 - Decimal(str(check.mostly)))
        success_flags.append(success)
        results.append(
            F.struct(
                *check.labels(),
                F.col("element_count"),
                considered.alias("considered_count"),
                unexpected.alias("unexpected_count"),
                percentage(
                    unexpected_count_column(index), considered_count_column(index)
                ).alias("unexpected_percent"),
                success.alias("success"),
            )
        )
    suite_passed = reduce(and_, success_flags).alias("suite_passed")
    return metrics.select(*by, F.inline(F.array(*results)), suite_passed)


def evaluate_suite(
    df: DataFrame, suite: Sequence[Expectation], by: Sequence[str] = ()
) -> DataFrame:
    """Run every check on ``df``, returning one row per check and optional ``by`` group."""
    metrics = [compute_row_metrics(df, suite, by)]
    for index, check in enumerate(suite):
        if not isinstance(check, RowExpectation):
            unexpected = F.col("count").alias(unexpected_count_column(index))
            metrics.append(check.offenders(df, by).select(*by, unexpected))
    return build_validation_results(sum_metrics(metrics, by), suite, by)


def get_failure_examples(
    df: DataFrame, suite: Sequence[Expectation], limit: int = EXAMPLES_PER_CHECK
) -> DataFrame:
    """Return each check's most frequent unexpected values, breaking ties by lowest value."""

    def get_check_examples(check: Expectation) -> DataFrame:
        occurrences = F.col("count").alias("occurrences")
        return check.offenders(df).select(
            *check.labels(), *check.value_columns(df), occurrences
        )

    examples = reduce(DataFrame.unionByName, map(get_check_examples, suite))
    order_by = [F.desc("occurrences"), "text_value", "number_value"]
    return top_n_per_group(examples, ["check_name"], order_by, limit)
