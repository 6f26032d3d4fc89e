"""Field definitions for the two post types, submissions and comments."""

from __future__ import annotations

from dataclasses import dataclass

FIELD_TYPES = {
    "id": "STRING",
    "title": "STRING",
    "body": "STRING",
    "author": "STRING",
    "created_utc": "BIGINT",
    "num_comments": "BIGINT",
    "total_awards_received": "BIGINT",
}
COUNTERS = ("num_comments", "total_awards_received")


@dataclass(frozen=True)
class PostMode:
    """A post type. ``fields`` lists its required keys in flat-file column order."""

    name: str
    fields: tuple[str, ...]
    text_column: str

    @property
    def date_column(self) -> str:
        """The partition column of this mode's warehouse tables."""
        return f"{self.name}_date"

    @property
    def counters(self) -> tuple[str, ...]:
        """The fields that hold engagement counts."""
        return tuple(field for field in self.fields if field in COUNTERS)

    @property
    def fact_fields(self) -> tuple[str, ...]:
        """The post fields stored in the fact table alongside the date column."""
        return tuple(field for field in self.fields if field != "created_utc")


SUBMISSION = PostMode(
    name="submission",
    fields=(
        "id",
        "title",
        "author",
        "created_utc",
        "num_comments",
        "total_awards_received",
    ),
    text_column="title",
)
COMMENT = PostMode(
    name="comment",
    fields=("id", "author", "created_utc", "body", "total_awards_received"),
    text_column="body",
)
MODES = (SUBMISSION, COMMENT)


def get_mode(name: str) -> PostMode:
    """Return the mode with the given ``name``, or raise ``ValueError`` if it is unknown."""
    for mode in MODES:
        if mode.name == name:
            return mode
    raise ValueError(
        f"Unknown mode {name!r}; use one of {[mode.name for mode in MODES]}"
    )


def fields_schema(fields: tuple[str, ...]) -> str:
    """Return the DDL schema string for the given post fields."""
    return ", ".join(f"{field} {FIELD_TYPES[field]}" for field in fields)
