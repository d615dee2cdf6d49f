"""Data profiling and drift detection, for issues that row-level validation cannot catch."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from assayline.functions import payload
from assayline.functions.measures import is_finite
from assayline.operators.ordered import add_cumulative_counts, contains_median
from assayline.operators.parsing import parse_events
from assayline.operators.skew import never_broadcast
from assayline.schemas import DOUBLE, EVENT_SCHEMA, STRING

CATEGORICAL_COLUMNS = ("event_type", "category", "country", "device")


def profile_payload_fields(messages: DataFrame) -> DataFrame:
    """Profile the field names and JSON types in payloads, flagging fields declared in the schema.

    Messages that are not a complete JSON object are grouped into one row of type ``unreadable``.
    Messages are pre-aggregated by shape, so only the few distinct shapes are exploded.
    """
    json_text = F.make_valid_utf8(F.col("msg_value").cast("string"))
    first_chars = F.transform(
        F.map_values("members"), lambda value: F.substring(value, 1, 1)
    )
    shape_counts = (
        messages.withColumn("members", payload.parse_tagged_map(json_text))
        .select(
            F.map_keys("members").alias("names"),
            first_chars.alias("initials"),
            "msg_timestamp",
        )
        .groupBy("names", "initials")
        .agg(
            F.count("*").alias("messages"),
            F.min("msg_timestamp").alias("first"),
            F.max("msg_timestamp").alias("last"),
        )
    )
    tagged_name = F.col("marked_name")
    index = F.col("index")
    is_last_occurrence = (
        F.size("names") - F.array_position(F.reverse("names"), tagged_name) == index
    )
    first_char = F.col("initials")[index]
    field_type = F.when(tagged_name.isNull(), "unreadable").otherwise(
        payload.json_type(first_char)
    )
    return (
        shape_counts.select(
            "*", F.posexplode_outer("names").alias("index", "marked_name")
        )
        .filter(F.col("names").isNull() | is_last_occurrence)
        .groupBy(
            F.substr(tagged_name, F.lit(2)).alias("field_name"),
            field_type.alias("json_type"),
        )
        .agg(
            F.sum("messages").alias("message_count"),
            F.min("first").alias("first_seen"),
            F.max("last").alias("last_seen"),
        )
        .withColumn(
            "declared", F.col("field_name").isin(EVENT_SCHEMA.names).eqNullSafe(True)
        )
    )


def count_parse_differences(bronze: DataFrame) -> DataFrame:
    """Count the rows that re-parsing the payload would change, per ingest date and event column.

    A value is gained if only the re-parsed value is non-null, lost if only the stored value is
    non-null, and changed if both are non-null and differ.
    """

    def count_differences(column_name: str) -> Column:
        stored = F.col("stored")[column_name]
        reparsed = F.col(column_name)
        return F.struct(
            F.lit(column_name).alias("column_name"),
            F.count("*").alias("row_count"),
            F.count_if(stored.isNull() & reparsed.isNotNull()).alias("gained_rows"),
            F.count_if(stored.isNotNull() & reparsed.isNull()).alias("lost_rows"),
            F.count_if(stored != reparsed).alias("changed_rows"),
        )

    stored_rows = bronze.select(
        "ingest_date", "event_raw", F.struct(*EVENT_SCHEMA.names).alias("stored")
    )
    return (
        parse_events(stored_rows)
        .groupBy("ingest_date")
        .agg(F.array(*map(count_differences, EVENT_SCHEMA.names)).alias("columns"))
        .select("ingest_date", F.inline("columns"))
    )


def profile_columns(bronze: DataFrame) -> DataFrame:
    """Profile event columns per ingest date: null and exact distinct counts, min, max, max length.

    All columns share a single scan and a single aggregation by distinct value.
    """

    def build_value_struct(column_name: str) -> Column:
        data_type = EVENT_SCHEMA[column_name].dataType
        value_field = {STRING: "text", DOUBLE: "real"}.get(data_type, "whole")
        # Integers get their own field: casting to double would collapse distinct large values.
        field_types = {"text": "string", "real": "double", "whole": "long"}
        return F.struct(
            F.lit(column_name).alias("column_name"),
            *(
                (F.col(column_name) if field == value_field else F.lit(None))
                .cast(field_type)
                .alias(field)
                for field, field_type in field_types.items()
            ),
        )

    value_counts = (
        bronze.select(
            "ingest_date",
            F.inline(F.array(*map(build_value_struct, EVENT_SCHEMA.names))),
        )
        .groupBy("ingest_date", "column_name", "text", "real", "whole")
        .count()
    )
    is_null = F.col("text").isNull() & F.col("real").isNull() & F.col("whole").isNull()
    numeric_value = F.coalesce(
        F.when(~F.isnan("real"), F.col("real")), F.col("whole").cast("double")
    )
    return value_counts.groupBy("ingest_date", "column_name").agg(
        F.sum("count").alias("row_count"),
        F.sum(F.when(is_null, F.col("count")).otherwise(0)).alias("null_count"),
        F.count_if(~is_null).alias("distinct_count"),
        F.min(numeric_value).alias("min_number"),
        F.max(numeric_value).alias("max_number"),
        F.max(F.length("text")).alias("max_length"),
    )


def compute_categorical_drift(
    current: DataFrame,
    baseline: DataFrame,
    columns: Sequence[str] = CATEGORICAL_COLUMNS,
    threshold: float = 0.1,
) -> DataFrame:
    """Compute the total variation distance from ``baseline`` per ingest date and column.

    The distance equals the sum of the increases in relative frequency over the baseline, so
    values found only in the baseline can be skipped. The sum uses exact integer arithmetic.
    """

    def count_values(
        df: DataFrame, group_keys: list[str], count_column: str
    ) -> DataFrame:
        return (
            df.groupBy(*group_keys, *columns)
            .count()
            .unpivot([*group_keys, "count"], list(columns), "column_name", "value")
            # Wrap the join key in a struct to make the join null-safe.
            .groupBy(*group_keys, F.struct("column_name", "value").alias("cell"))
            .agg(F.sum("count").cast("decimal(18,0)").alias(count_column))
        )

    daily_counts = current.groupBy("ingest_date").agg(F.count("*").alias("row_count"))
    joined_counts = (
        count_values(current, ["ingest_date"], "seen")
        .join(never_broadcast(count_values(baseline, [], "usual")), "cell", "left")
        .join(daily_counts, "ingest_date")
        .withColumn(
            "baseline_rows",
            baseline.select(F.greatest(F.count("*"), F.lit(1))).scalar(),
        )
    )
    scaled_diff = F.col("seen") * F.col("baseline_rows") - F.zeroifnull(
        "usual"
    ) * F.col("row_count")
    denominator = F.col("row_count").cast("double") * F.max("baseline_rows")
    return (
        joined_counts.groupBy(
            "ingest_date", F.col("cell.column_name").alias("column_name"), "row_count"
        )
        .agg(
            (
                F.sum(F.greatest(scaled_diff, F.lit(0))).cast("double") / denominator
            ).alias("distance"),
            F.count_if(F.col("usual").isNull()).alias("new_values"),
        )
        .withColumn("drifted", F.col("distance") > threshold)
    )


def compute_price_drift(current: DataFrame, baseline: DataFrame) -> DataFrame:
    """Compute the exact Kolmogorov-Smirnov distance between two tables' prices, per category.

    Only finite, non-negative prices are included. The same pass yields each table's lower median.
    """
    datasets = ["baseline", "current"]

    def select_valid_prices(df: DataFrame, dataset: str) -> DataFrame:
        is_valid_price = is_finite(F.col("price")) & (F.col("price") >= 0)
        return df.filter(is_valid_price).select(
            "category", "price", F.lit(1).alias(dataset)
        )

    def empirical_cdf(dataset: str) -> Column:
        return F.try_divide(
            F.col(f"{dataset}_before") + F.col(dataset), f"{dataset}_overall"
        )

    histogram = (
        select_valid_prices(baseline, "baseline")
        .unionByName(select_valid_prices(current, "current"), allowMissingColumns=True)
        .groupBy("category", "price")
        .agg(*(F.count(dataset).alias(dataset) for dataset in datasets))
    )
    medians = [
        F.max(F.when(contains_median(dataset), F.col("price"))).alias(
            f"{dataset}_median"
        )
        for dataset in datasets
    ]
    return (
        add_cumulative_counts(histogram, ["category"], "price", datasets)
        .groupBy("category")
        .agg(
            *(F.sum(dataset).alias(f"{dataset}_rows") for dataset in datasets),
            F.max(F.abs(empirical_cdf("baseline") - empirical_cdf("current"))).alias(
                "distance"
            ),
            *medians,
        )
        .filter(F.col("distance").isNotNull())
    )
