"""Render conversations as training text with loss masks, preventing control token injection.

Each rendered text is parsed and compared with its source, and only turns that fail this round trip
are escaped (see ``chat_grammar``). Long conversations are rendered in parts across multiple tasks.
Concatenate the parts in order, without a separator, to get the full text.
"""

from __future__ import annotations

import hashlib
from collections.abc import Collection, Iterable, Iterator
from functools import partial
from itertools import chain, count, groupby, islice
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, isnotnull, lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from threadtally.llm.chat_grammar import INSTRUCTION_TEMPLATE, ChatTemplate, unescape
from threadtally.llm.documents import null_to_empty
from threadtally.operators.reuse import materialize

MAX_TURNS_PER_PART = 256

_ROWS_PER_BATCH = 200
_CONTENT_SCHEMA = (
    "conv_id BIGINT, part STRUCT<band: BIGINT, piece: BIGINT>, text STRING,"
    " loss_spans ARRAY<STRUCT<start: INT, end: INT>>"
)
_PARTS_SCHEMA = f"{_CONTENT_SCHEMA}, n_escaped BIGINT, is_whole BOOLEAN"
_DIGESTS_SCHEMA = (
    "conv_id BIGINT, n_turns BIGINT, turns_sha256 STRING, loss_chars BIGINT, loss_sha256 STRING,"
    " formatted_chars BIGINT"
)


def format_chats(
    turns_df: DataFrame,
    template: ChatTemplate = INSTRUCTION_TEMPLATE,
    loss_roles: Collection[str] = ("assistant",),
    part_turns: int = MAX_TURNS_PER_PART,
) -> DataFrame:
    """Render rows of ``conv_id``, ``turn``, ``role`` and ``text`` into one row per ``part``.

    Each part's ``text`` holds at most ``part_turns`` turns. ``loss_spans`` locates the content from
    ``loss_roles`` as zero-based, end-exclusive code point offsets. ``n_escaped`` counts the escaped
    turns, and ``is_whole`` is true if the conversation has only one part.

    Null texts and roles become empty strings. Null turn numbers sort last, ties are broken by role
    and then text, and duplicate rows are kept. Rows with a null ID form a single conversation.
    Other columns are ignored.
    """
    df = turns_df.select(
        col("conv_id").cast("bigint"),
        coalesce(expr(f"turn DIV {part_turns:d}"), lit(2**63 - 1)).alias("band"),
        null_to_empty("role").alias("role"),
        null_to_empty("text").alias("text"),
        "turn",
    )
    # Flag each single-part conversation with a null-role sentinel row that sorts before its turns.
    sentinels_df = (
        df.groupBy("conv_id")
        .agg(
            F.min("band").alias("band"),
            F.max("band").alias("last"),
            F.count("*").alias("turns"),
        )
        .where((col("band") == col("last")) & (col("turns") <= part_turns))
    )
    df = df.unionByName(
        sentinels_df.select("conv_id", "band"), allowMissingColumns=True
    )
    sorted_df = df.repartition("conv_id", "band").sortWithinPartitions(
        "conv_id", "band", "turn", "role", "text"
    )
    return _map_rows(
        sorted_df,
        partial(_render_parts, template, set(loss_roles), part_turns),
        _PARTS_SCHEMA,
    )


def audit_formatted_chats(
    parts_df: DataFrame, template: ChatTemplate = INSTRUCTION_TEMPLATE
) -> DataFrame:
    """Compute audit counts and digests for each formatted conversation's text and loss mask.

    ``turns_sha256`` hashes each parsed turn's role and text, each followed by a newline.
    ``loss_sha256`` hashes the unescaped text within the loss spans. Single-part conversations are
    processed without a shuffle. Hashing is order-dependent, so the parts of a longer conversation
    are streamed sequentially through a single task.
    """
    df = parts_df.select("is_whole", "conv_id", "part", "text", "loss_spans")
    first_pass_schema = (
        f"done STRUCT<{_DIGESTS_SCHEMA}>, rest STRUCT<{_CONTENT_SCHEMA}>"
    )
    first_pass_df = materialize(
        _map_rows(df, partial(_digest_single_part_chats, template), first_pass_schema)
    )
    digests_df, multipart_df = (
        first_pass_df.where(isnotnull(name)).select(f"{name}.*")
        for name in first_pass_df.columns
    )
    sorted_df = multipart_df.repartition("conv_id").sortWithinPartitions(
        "conv_id", "part"
    )
    return digests_df.union(
        _map_rows(sorted_df, partial(_digest_conversations, template), _DIGESTS_SCHEMA)
    )


def _render_parts(
    template: ChatTemplate, loss_roles: set[str], part_turns: int, rows: Iterable[tuple]
) -> Iterator[tuple]:
    for (conv_id, band), band_rows in groupby(rows, itemgetter(0, 1)):
        first_row, piece_ids = next(band_rows), count()
        is_whole = first_row[2] is None
        turn_rows = band_rows if is_whole else chain([first_row], band_rows)
        while turns := [row[2:4] for row in islice(turn_rows, part_turns)]:
            text, spans, n_escaped = template.render(turns)
            loss_spans = [
                span for (role, _), span in zip(turns, spans) if role in loss_roles
            ]
            yield conv_id, (
                band,
                next(piece_ids),
            ), text, loss_spans, n_escaped, is_whole


def _digest_single_part_chats(
    template: ChatTemplate, rows: Iterable[tuple]
) -> Iterator[tuple]:
    for row in rows:
        is_whole, part = row[0], row[1:]
        yield (
            (next(_digest_conversations(template, [part])), None)
            if is_whole
            else (None, part)
        )


def _digest_conversations(
    template: ChatTemplate, rows: Iterable[tuple]
) -> Iterator[tuple]:
    for conv_id, parts in groupby(rows, itemgetter(0)):
        turns_hash = hashlib.sha256()
        loss_hash = hashlib.sha256()
        n_turns = loss_chars = formatted_chars = 0
        for _, _, text, spans in parts:
            turns, _ = template.parse(text)
            loss_text = "".join(
                unescape(text[span["start"] : span["end"]]) for span in spans
            )
            turns_hash.update(
                "".join(f"{role}\n{content}\n" for role, content in turns).encode()
            )
            loss_hash.update(loss_text.encode())
            n_turns += len(turns)
            loss_chars += len(loss_text)
            formatted_chars += len(text)
        yield conv_id, n_turns, turns_hash.hexdigest(), loss_chars, loss_hash.hexdigest(), formatted_chars


def _map_rows(rows: DataFrame, partition_fn: partial, ddl: str) -> DataFrame:
    """Apply a generator function to each partition's row tuples, emitting small Arrow batches."""
    schema = StructType.fromDDL(ddl)
    row_type = pa.struct(to_arrow_schema(schema))

    def map_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        results = partition_fn(
            row for batch in batches for row in zip(*batch.to_pydict().values())
        )
        while chunk := list(islice(results, _ROWS_PER_BATCH)):
            yield pa.RecordBatch.from_struct_array(pa.array(chunk, row_type))

    return rows.mapInArrow(map_partition, schema)
