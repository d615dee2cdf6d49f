"""Row-level quality rules and table-level expectations."""

from pyspark.sql import DataFrame, SparkSession

from assayline.jobs.validation import build_report, sample_events
from assayline.operators.expectations import (
    SILVER_SUITE,
    Between,
    ExistsIn,
    InSet,
    NotNull,
    Unique,
    evaluate_suite,
    get_failure_examples,
)
from assayline.operators.gate import apply_quality_rules
from assayline.plans.rehearsal import allocate_scratch_paths
from assayline.reports.rejects import (
    count_daily_reject_reasons,
    build_hourly_reject_alerts,
    find_strict_rejects,
)
from assayline.schemas import KAFKA_POSITION_COLUMNS
from assayline.sources.scratch import materialize
from assayline.sources.snapshot import Snapshot
from assayline.streaming.runner import AVAILABLE_NOW, supervise
from assayline.streaming.validation import (
    get_latest_validation_results,
    start_validation,
    verdicts_table,
)

SAMPLE_FRACTION = 0.2

_CHECK_COLUMNS = ("expectation", "column_name")
_RESULT_COLUMNS = ("considered_count", "unexpected_count", "success")


def quality_gate_flags(spark: SparkSession, folder: str) -> DataFrame:
    """Flag each Bronze row with all the row-level rules it fails.

    No rows are dropped or modified, so this shows exactly which rows a load would accept or reject.
    """
    flagged_df = apply_quality_rules(Snapshot(spark, folder).bronze.read())
    return flagged_df.select(
        *KAFKA_POSITION_COLUMNS, "event_id", "_reject_reasons", "_is_valid"
    )


def quality_gate_required_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Return the Bronze rows rejected in strict mode, flagging those that would otherwise pass.

    Strict mode also requires an event type, session ID and event timestamp. Use this to assess the
    impact of enabling it.
    """
    return find_strict_rejects(Snapshot(spark, folder).bronze.read())


def reject_reason_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Count the rows rejected by each rule per ingest date.

    Rows that fail only one rule are also counted separately, since fixing that one issue would
    recover them.
    """
    return count_daily_reject_reasons(Snapshot(spark, folder).bronze.read())


def reject_rate_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """Compare each hour's reject rate with the baseline rate of the preceding 24 hours.

    An hour with at least five rejects and more than four times the baseline rate triggers an alert,
    which usually indicates a faulty producer release.
    """
    return build_hourly_reject_alerts(Snapshot(spark, folder).bronze.read())


def silver_validation_gate(spark: SparkSession, folder: str) -> DataFrame:
    """Run the Silver expectation suite on the full table and include the overall pass/fail status.

    The suite checks what row-level rules cannot: that IDs are unique and nearly all prices and
    quantities are in range. Every check runs even if others fail.
    """
    return _run_validation(Snapshot(spark, folder).silver.read()).drop("check_name")


def silver_validation_sampled(spark: SparkSession, folder: str) -> DataFrame:
    """Run the Silver expectation suite on a seeded 20% sample of the table.

    This is a cheaper, reproducible check for very large tables. Counts refer to the sample only,
    and rare issues such as a single duplicate ID can be missed.
    """
    sample_df = sample_events(Snapshot(spark, folder).silver.read(), SAMPLE_FRACTION)
    return _run_validation(sample_df).select(
        *_CHECK_COLUMNS, "element_count", *_RESULT_COLUMNS
    )


def validation_by_ingest_date(spark: SparkSession, folder: str) -> DataFrame:
    """Run the Silver expectation suite per ingest date to identify the loads that fail it.

    Each date is validated independently, so table-wide tolerances cannot mask a bad load.
    """
    results = evaluate_suite(
        Snapshot(spark, folder).silver.read(), SILVER_SUITE, by=["ingest_date"]
    )
    return results.select("ingest_date", *_CHECK_COLUMNS, *_RESULT_COLUMNS)


def validation_failure_examples(spark: SparkSession, folder: str) -> DataFrame:
    """Return the 20 most frequent unexpected values in Bronze per check, excluding null checks.

    The values help diagnose why a check failed, such as a producer repeating one ID or sending
    prices in cents.
    """
    suite = [check for check in SILVER_SUITE if not isinstance(check, NotNull)]
    examples = get_failure_examples(Snapshot(spark, folder).bronze.read(), suite)
    return examples.select(
        *_CHECK_COLUMNS, "place", "text_value", "number_value", "occurrences"
    )


def validation_any_table(spark: SparkSession, folder: str) -> DataFrame:
    """Validate an order lines table, including its composite key and its foreign key to orders.

    This demonstrates that a suite is a plain list of checks that works on any table, not just
    events.
    """
    order_keys = spark.read.parquet(f"{folder}/orders.parquet").select("o_orderkey")
    suite = [
        NotNull("l_shipdate", name="ship_date_present"),
        Unique(("l_orderkey", "l_linenumber"), name="line_unique"),
        InSet("l_returnflag", ("A", "N", "R"), name="flag_known"),
        Between("l_quantity", 1, 50, mostly=0.99, name="quantity_range"),
        Between("l_extendedprice", 0, 100_000, mostly=0.99, name="price_range"),
        ExistsIn("l_orderkey", order_keys, name="order_exists"),
    ]
    order_lines = spark.read.parquet(f"{folder}/lineitem.parquet")
    return evaluate_suite(order_lines, suite).select("check_name", *_RESULT_COLUMNS)


def stream_validation_running(spark: SparkSession, folder: str) -> DataFrame:
    """Run the expectation suite incrementally on a Bronze stream and return the latest results.

    Counts accumulate across micro-batches, so a failure appears within one trigger. If an ID is
    duplicated in a later batch, its first row also counts as unexpected.
    """
    results_path, checkpoint_path = allocate_scratch_paths(
        spark, "verdicts", "checkpoint"
    )
    results_table = verdicts_table(spark, results_path)
    bronze = Snapshot(spark, folder).bronze.stream()
    supervise(start_validation(bronze, results_table, checkpoint_path, AVAILABLE_NOW))
    return get_latest_validation_results(results_table).select(
        *_CHECK_COLUMNS, *_RESULT_COLUMNS
    )


def _run_validation(silver: DataFrame) -> DataFrame:
    results = materialize(evaluate_suite(silver, SILVER_SUITE))
    build_report(results)
    return results
