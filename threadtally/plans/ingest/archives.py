"""Extraction, validation and profiling of the landed JSON lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    inline,
    lit,
    posexplode_outer,
    struct,
    transform,
    unix_seconds,
    when,
)
from pyspark.sql.types import StructType

from threadtally.functions.dates import in_week
from threadtally.functions.json_values import (
    get_array_field,
    get_integer_field,
    json_type,
    object_to_map,
    get_string_field,
)
from threadtally.functions.posts import is_post_id
from threadtally.intervals import Interval
from threadtally.modes import get_mode
from threadtally.operators.ranking import first_per_group
from threadtally.operators.reuse import materialize
from threadtally.operators.summaries import join_summary
from threadtally.sources.inputs import SCHEMAS, Inputs, lake_table_name
from threadtally.sources.json_lines import (
    POST_KEY,
    filter_valid,
    validate_lines,
    json_lines_table,
    get_latest_lines,
    parse_lines,
    with_json_object,
    with_rejection_reason,
)
from threadtally.sources.warehouse import Warehouse

_OPTIONAL_STRING_FIELDS = ("link_flair_text", "link_id", "parent_id")


def extract_interval(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    subreddit: str = "stocks",
    mode: str = "submission",
    start: str = "2022-03-13T00:00:00+00:00",
    end: str = "2022-03-20T00:00:00+00:00",
) -> DataFrame:
    """Export the raw posts of one subreddit, mode and time range as JSON lines.

    Posts are filtered by creation time, regardless of which file they landed in. The latest line
    for each post is exported verbatim.
    """
    interval = Interval.parse(start, end)
    lines = Inputs(spark, data_dir).raw("archive_lines")
    lines = lines.filter(
        (lines.subreddit == subreddit) & (lines.post_mode == get_mode(mode).name)
    )
    lines = lines.filter(interval.may_be_written_in("json_text"))
    in_range = parse_lines(lines).filter(
        is_post_id("id") & interval.contains("created_utc")
    )
    posts = materialize(
        get_latest_lines(in_range).select("id", "created_utc", "line_id", "json_text")
    )

    partition = {
        "post_mode": lit(mode),
        "subreddit": lit(subreddit),
        "span": lit(str(interval)),
    }
    partition_ddl = [f"{column} STRING" for column in partition]
    extracts = json_lines_table(
        warehouse or Warehouse.scratch(spark), "extracts", partition_ddl
    )
    extracts.replace(
        spark.range(1).withColumns(partition).drop("id"), posts.withColumns(partition)
    )
    return posts


def captures_from_archive(
    spark: SparkSession, data_dir: str, mode: str = "submission"
) -> DataFrame:
    """Convert valid lines to captures, using the schema of the lake table that the reports read.

    The API renamed ``retrieved_on`` to ``retrieved_utc``; a line with neither falls back to its
    landing time. Lines are deduplicated by id and capture time, keeping the latest.
    """
    inputs = Inputs(spark, data_dir)
    post_mode = get_mode(mode)
    lines = inputs.raw("archive_lines").filter(col("post_mode") == post_mode.name)
    retrieval_times = [
        get_integer_field("object", key) for key in ("retrieved_utc", "retrieved_on")
    ]
    optional_fields = {
        key: get_string_field("object", key) for key in _OPTIONAL_STRING_FIELDS
    }
    captures = filter_valid(with_rejection_reason(parse_lines(lines))).withColumns(
        {
            "retrieved_utc": coalesce(*retrieval_times, unix_seconds("landed_at")),
            **optional_fields,
        }
    )
    columns = StructType.fromDDL(SCHEMAS[lake_table_name(post_mode)]).names
    return first_per_group(captures, ["id", "retrieved_utc"], [desc("line_id")]).select(
        columns
    )


def validate_archive_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign a validation status to every landed line, so corrupt files can be fetched again.

    An invalid line gets the first rejection reason that applies. A valid one is ``superseded`` if
    its post has a newer valid line, else ``outside_week`` if it is in the wrong file, else ``ok``.
    """
    validated = validate_lines(Inputs(spark, data_dir).raw("archive_lines"))
    line_columns = ["line_id", "subreddit", "post_mode", "file_week"]
    validated = materialize(
        validated.select(*line_columns, "id", "created_utc", "reason", "missing_keys")
    )
    duplicates = (
        filter_valid(validated)
        .groupBy(*POST_KEY)
        .agg(F.max("line_id").alias("newest"), count("*").alias("lines"))
        .filter("lines > 1")
    )
    valid_line_status = (
        when(col("line_id") < col("newest"), "superseded")
        .when(in_week("created_utc", "file_week"), "ok")
        .otherwise("outside_week")
    )
    return join_summary(validated, duplicates, POST_KEY, "left").select(
        *line_columns,
        coalesce("reason", valid_line_status).alias("verdict"),
        "missing_keys",
    )


def archive_field_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track schema drift by profiling the API's top-level fields and their JSON types per week.

    ``line_share`` is relative to all of the week's objects, which reveals fields being phased out.
    """
    group_keys = ["post_mode", "file_week"]
    objects = with_json_object(
        Inputs(spark, data_dir).raw("archive_lines"), "json_text"
    )
    fields = objects.filter("object IS NOT NULL").select(
        *group_keys,
        posexplode_outer(object_to_map("object")).alias(
            "position", "field_name", "value"
        ),
    )
    # Count each object once: on its first field, or on the null row emitted for an empty object.
    is_first_field = coalesce("position", lit(0)) == 0
    counts = materialize(
        fields.groupBy(
            *group_keys, "field_name", json_type("value").alias("json_type")
        ).agg(count("*").alias("line_count"), count_if(is_first_field).alias("objects"))
    )
    totals = counts.groupBy(*group_keys).agg(F.sum("objects").alias("lines"))
    return (
        counts.filter("field_name IS NOT NULL")
        .join(totals, group_keys)
        .withColumn("line_share", col("line_count") / col("lines"))
        .drop("objects", "lines")
    )


def award_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate awards, which appear only in the raw JSON, by subreddit, mode and award name.

    Uses the latest line for each post. A missing or non-integer price counts as zero coins.
    """
    posts = parse_lines(Inputs(spark, data_dir).raw("archive_lines")).filter(
        is_post_id("id")
    )
    awards = transform(
        get_array_field("object", "all_awardings"),
        lambda award: struct(
            get_string_field(award, "name").alias("award_name"),
            get_integer_field(award, "count").alias("given"),
            coalesce(get_integer_field(award, "coin_price"), lit(0)).alias("price"),
        ),
    )
    return (
        get_latest_lines(posts.select(*POST_KEY, "line_id", awards.alias("awards")))
        .select(*POST_KEY, inline("awards"))
        .filter("award_name IS NOT NULL AND given > 0")
        .groupBy("subreddit", "post_mode", "award_name")
        .agg(
            count_distinct("id").alias("posts"),
            F.sum("given").alias("awards"),
            F.sum(col("given") * col("price")).alias("coins"),
        )
    )
