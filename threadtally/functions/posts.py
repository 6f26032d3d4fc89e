"""Column expressions for post IDs, authors and counters."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    conv,
    greatest,
    length,
    lit,
    lower,
    substr,
    when,
)

from threadtally.functions import ColumnOrName, as_column

# The moderation bot's username and the placeholder author for deleted accounts.
BOT_NAME = "AutoModerator"
DELETED_AUTHOR = "[deleted]"

# Type prefixes indicating whether link_id and parent_id reference a submission or a comment.
SUBMISSION_PREFIX = "t3_"
COMMENT_PREFIX = "t1_"

# Twelve base-36 digits is the maximum length guaranteed to fit in a BIGINT.
_POST_ID = r"\A[0-9a-z]{1,12}\z"


def is_post_id(text: ColumnOrName) -> Column:
    """Check whether the text is a lowercase base-36 ID. Return false for null."""
    return coalesce(as_column(text).rlike(_POST_ID), lit(False))


def id_number(text: ColumnOrName) -> Column:
    """Decode a base-36 ID to BIGINT, returning null for invalid IDs."""
    return when(is_post_id(text), conv(text, 36, 10).cast("bigint"))


def id_text(number: ColumnOrName) -> Column:
    """Encode a number as a base-36 ID."""
    return lower(conv(as_column(number).cast("string"), 10, 36))


def id_sort_keys(text: ColumnOrName = "id") -> list[Column]:
    """Return sort keys that order valid IDs numerically and malformed IDs deterministically."""
    return [length(text), as_column(text)]


def extract_linked_id(link: ColumnOrName, prefix: str) -> Column:
    """Return the ID that a link references, or null if the prefix does not match."""
    return when(as_column(link).startswith(prefix), substr(link, lit(len(prefix) + 1)))


def is_bot(author: ColumnOrName = "author", bot_name: str = BOT_NAME) -> Column:
    """Check whether the author name contains ``bot_name``. Return false for null."""
    return as_column(author).isNotNull() & as_column(author).contains(bot_name)


def is_person(author: ColumnOrName = "author") -> Column:
    """Check whether the author is an identifiable user: not missing, deleted or a bot."""
    name = as_column(author)
    return name.isNotNull() & ~name.isin("", DELETED_AUTHOR) & ~name.contains(BOT_NAME)


def known_count(counter: ColumnOrName) -> Column:
    """Return the counter, or null if the forum reported a negative placeholder."""
    return when(as_column(counter) >= 0, as_column(counter))


def count_or_zero(counter: ColumnOrName) -> Column:
    """Replace null and negative counter values with 0."""
    return greatest(counter, lit(0))
