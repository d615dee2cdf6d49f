"""DuckDB SQL fragments shared by the expected-result queries."""

EVENT_COLUMNS = """event_id, event_type, user_id, session_id, product_id, category, price,
    quantity, country, device, event_ts"""

HAS_VALID_TIME = "event_ts BETWEEN -62135596800000 AND 253402300799999"
EVENT_TIME = f"epoch_ms(CASE WHEN {HAS_VALID_TIME} THEN event_ts END)"
EVENT_DATE = f"CAST({EVENT_TIME} AS DATE)"
EVENT_WEEK = f"CAST(date_trunc('week', {EVENT_DATE}) AS DATE)"

REJECT_REASONS = """list_filter([
    CASE WHEN event_id IS NULL THEN 'missing_event_id' END,
    CASE WHEN user_id IS NULL THEN 'missing_user_id' END,
    CASE WHEN event_type NOT IN ('page_view', 'add_to_cart', 'purchase')
         THEN 'invalid_event_type' END,
    CASE WHEN price < 0 THEN 'negative_price' END,
    CASE WHEN quantity < 1 THEN 'non_positive_quantity' END], lambda reason: reason IS NOT NULL)"""
IS_VALID = f"len({REJECT_REASONS}) = 0"

FUNNEL_STEP_COUNTS = """count(*) FILTER (event_type = 'page_view') AS page_views,
    count(*) FILTER (event_type = 'add_to_cart') AS add_to_carts,
    count(*) FILTER (event_type = 'purchase') AS purchases"""

QUARANTINED_MESSAGES = """(
    SELECT * FROM quarantine_history
    QUALIFY row_number() OVER (
        PARTITION BY kafka_partition, kafka_offset ORDER BY quarantined_ts, bronze_load_ts) = 1)"""


def deduplicated_events_sql(
    source: str, order_by: str = "kafka_offset, kafka_partition, bronze_load_ts"
) -> str:
    """Return a subquery that selects the first valid row for each event ID."""
    return f"""(
    SELECT * FROM {source} WHERE {IS_VALID}
    QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY {order_by}) = 1)"""


NEW_EVENTS = f"""(
    SELECT * FROM {deduplicated_events_sql("bronze_events")} ANTI JOIN silver_history USING (event_id))"""


def to_utc(timestamp_expr: str) -> str:
    """Return SQL that converts to a naive UTC timestamp, regardless of the session time zone."""
    return f"make_timestamp(epoch_us({timestamp_expr}))"


def rounded_ratio(numerator: str, denominator: str, digits: int) -> str:
    """Return SQL for the ratio of two counts, rounded half up using integer arithmetic."""
    scale = 10**digits
    return f"CAST((2 * {scale} * {numerator} + {denominator}) // (2 * nullif({denominator}, 0)) AS DOUBLE) / {scale}"


def suite_results_sql(source: str, group_key: str = "NULL") -> str:
    """Return a subquery running Silver's eight checks on ``source`` per ``group_key`` (``grp``)."""
    checks = [
        ("not_null", "event_id", "true", "event_id IS NULL"),
        ("not_null", "user_id", "true", "user_id IS NULL"),
        ("not_null", "event_ts", "true", "event_ts IS NULL"),
        ("not_null", "product_id", "true", "product_id IS NULL"),
        ("unique", "event_id", "event_id IS NOT NULL", "copies > 1"),
        (
            "in_set",
            "event_type",
            "event_type IS NOT NULL",
            "event_type NOT IN ('page_view', 'add_to_cart', 'purchase')",
        ),
        ("between", "price", "NOT isnan(price)", "price NOT BETWEEN 0 AND 100000"),
        (
            "between",
            "quantity",
            "quantity IS NOT NULL",
            "quantity NOT BETWEEN 1 AND 50",
        ),
    ]
    group_by_clause = "" if group_key == "NULL" else f"GROUP BY {group_key}"
    counts_sql = " UNION ALL ".join(
        f"""
        SELECT {group_key} AS grp, '{expectation}' AS expectation, '{column}' AS column_name,
               count(*) AS element_count, count(*) FILTER ({is_considered}) AS considered_count,
               count(*) FILTER ({is_considered} AND {is_unexpected}) AS unexpected_count
        FROM counted {group_by_clause}"""
        for expectation, column, is_considered, is_unexpected in checks
    )
    return f"""(
    WITH counted AS (SELECT *, count(*) OVER (PARTITION BY {group_key}, event_id) AS copies FROM {source})
    SELECT *, 100 * unexpected_count <= IF(expectation = 'between', considered_count, 0) AS success
    FROM ({counts_sql}))"""
