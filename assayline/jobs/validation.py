"""Run data quality checks on a table and report the results."""

import logging
from collections.abc import Sequence
from dataclasses import dataclass, replace
from functools import reduce

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from assayline.operators.expectations import (
    SILVER_SUITE,
    Expectation,
    evaluate_suite,
    get_failure_examples,
)
from assayline.schemas import KAFKA_POSITION_COLUMNS

log = logging.getLogger(__name__)

SAMPLE_SEED = 42
_MAX_DISPLAY_LENGTH = 60


@dataclass(frozen=True)
class ValidationReport:
    """Suite results: one row per check and, optionally, the most frequent failing values."""

    checks: tuple[Row, ...]
    offenders: tuple[Row, ...] = ()

    @property
    def rows(self) -> int:
        """The number of rows that were validated."""
        return self.checks[0].element_count

    @property
    def failed(self) -> list[str]:
        """The names of the checks that failed."""
        return [check.check_name for check in self.checks if not check.success]

    @property
    def passed(self) -> bool:
        """Whether every check succeeded."""
        return not self.failed

    def __str__(self) -> str:
        lines = [f"Validation {'PASSED' if self.passed else 'FAILED'}"]
        for check in self.checks:
            if check.success:
                lines.append(f"  ok      {check.check_name}")
            else:
                lines.append(
                    f"  failed  {check.check_name}: {check.unexpected_count} of "
                    f"{check.considered_count} rows ({check.unexpected_percent:.3g}%)"
                )
            lines += [
                _format_offender(row)
                for row in self.offenders
                if row.check_name == check.check_name
            ]
        return "\n".join(lines)


def _format_offender(example: Row) -> str:
    value = example.number_value if example.text_value is None else example.text_value
    text = "no value" if value is None else repr(value)[:_MAX_DISPLAY_LENGTH]
    return f"            {example.occurrences} x {text}"


class ValidationError(RuntimeError):
    """Raised when a table fails checks that are required for the job to continue."""

    def __init__(self, report: ValidationReport):
        super().__init__(str(report))
        self.report = report


def build_report(results: DataFrame) -> ValidationReport:
    """Collect the small ``evaluate_suite`` result into a report and log it."""
    report = ValidationReport(tuple(results.collect()))
    log.info("%s", report)
    return report


def validate(
    df: DataFrame,
    suite: Sequence[Expectation] = SILVER_SUITE,
    *,
    fail_on_error: bool = False,
    with_offenders: bool = False,
) -> ValidationReport:
    """Run every check in the suite, then raise if any failed and ``fail_on_error`` is set.

    ``with_offenders`` adds example values for each failed check, at no cost if all checks pass.
    """
    report = ValidationReport(tuple(evaluate_suite(df, suite).collect()))
    if with_offenders and not report.passed:
        failed_checks = [check for check in suite if check.check_name in report.failed]
        examples = get_failure_examples(df, failed_checks).collect()
        report = replace(
            report, offenders=tuple(sorted(examples, key=lambda row: row.place))
        )
    log.info("%s", report)
    if fail_on_error and not report.passed:
        raise ValidationError(report)
    return report


def get_failing_rows(
    df: DataFrame,
    report: ValidationReport,
    output_columns: Sequence[str],
    suite: Sequence[Expectation] = SILVER_SUITE,
) -> DataFrame:
    """Return ``output_columns`` for rows that violate a failed check, with that check's counts."""
    results = {result.check_name: result for result in report.checks}

    def get_rows_for_check(check: Expectation) -> DataFrame:
        result = results[check.check_name]
        count_columns = ("considered_count", "unexpected_count")
        return (df.limit(0) if result.success else check.unexpected_rows(df)).select(
            *check.labels(),
            *output_columns,
            *check.value_columns(df),
            *(F.lit(result[name]).cast("long").alias(name) for name in count_columns),
        )

    return reduce(DataFrame.unionByName, map(get_rows_for_check, suite))


def sample_events(
    events: DataFrame, fraction: float, seed: int = SAMPLE_SEED
) -> DataFrame:
    """Sample each event with probability ``fraction``; a fraction of 1 returns all rows.

    Sampling uses a seeded hash of the event ID and Kafka position. Unlike ``DataFrame.sample``,
    it is deterministic across scans, clusters and file splits.
    """
    if not 0 < fraction <= 1:
        raise ValueError(
            f"The sample fraction must be above 0 and at most 1, not {fraction}."
        )
    if fraction == 1:
        return events
    normalized_hash = (
        F.xxhash64(F.lit(seed), "event_id", *KAFKA_POSITION_COLUMNS) / 2.0**64 + 0.5
    )
    return events.filter(normalized_hash < fraction)
