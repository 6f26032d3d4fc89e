"""Parse recorded responses from the forum's paginated search API."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_max, col, posexplode, transform, when

from threadtally.functions.dates import iso_to_epoch
from threadtally.functions.json_values import get_array_field, get_string_field
from threadtally.functions.posts import id_number, is_post_id
from threadtally.operators.reuse import with_column_no_pushdown
from threadtally.sources.json_lines import with_json_object, with_post_fields

HTTP_OK = 200


def with_bounds(pulls: DataFrame) -> DataFrame:
    """Add each pull's ``start_utc`` and ``end_utc``; null where the timestamp can't be parsed."""
    return pulls.withColumns(
        {
            "start_utc": iso_to_epoch("interval_start"),
            "end_utc": iso_to_epoch("interval_end"),
        }
    )


def with_elements(pages: DataFrame) -> DataFrame:
    """Add ``elements``, the page's data array; null for failed or truncated responses."""
    body = when(col("status_code") == HTTP_OK, col("response_text"))
    parsed = with_json_object(pages.withColumn("response_text", body), "response_text")
    return with_column_no_pushdown(
        parsed, "elements", get_array_field("object", "data")
    ).drop("object")


def explode_page_posts(pages: DataFrame) -> DataFrame:
    """Return one row per post on a valid page, with ``position``, ``object`` and post fields."""
    elements = with_elements(pages).select(
        "pull_id", "request_id", posexplode("elements").alias("position", "object")
    )
    return with_post_fields(elements).filter(is_post_id("id"))


def extract_page_ids(pages: DataFrame, *extra_cols: Column) -> DataFrame:
    """Return each page's valid ``ids`` in order and their numeric maximum, ``highest``.

    Both are null for invalid pages. ``extra_cols`` are additional columns to compute from the
    page's ``elements``.
    """
    all_ids = transform("elements", lambda element: get_string_field(element, "id"))
    page_ids = with_elements(pages).select(
        "pull_id", "request_id", F.filter(all_ids, is_post_id).alias("ids"), *extra_cols
    )
    return page_ids.withColumn("highest", array_max(transform("ids", id_number)))
