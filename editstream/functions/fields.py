"""Column expressions that map source fields to the edit schema."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    concat,
    lit,
    nullif,
    replace,
    substring,
    try_subtract,
    when,
)


def coalesce_empty(col: Column | str) -> Column:
    return coalesce(col, lit(""))


def coalesce_zero(col: Column | str) -> Column:
    return coalesce(col, lit(0))


def wiki_to_language(wiki: Column | str) -> Column:
    """Derive the language code by removing every "wiki" substring, defaulting to "en" if empty."""
    code = replace(wiki, lit("wiki"), lit(""))
    return when(code == "", "en").otherwise(code)


def language_to_wiki(language: Column | str) -> Column:
    return concat(language, lit("wiki"))


def byte_delta(new_size: Column | str, old_size: Column | str) -> Column:
    """Return the signed size change, or null on 32-bit overflow. Null sizes are treated as 0."""
    return try_subtract(coalesce_zero(new_size), coalesce_zero(old_size))


def truncate_comment(comment: Column | str, max_length: int) -> Column:
    """Truncate an edit summary to `max_length` code points for the edits table."""
    return substring(coalesce_empty(comment), 1, max_length)


def is_new_page(change_type: Column) -> Column:
    return change_type.eqNullSafe("new")


def has_bot_flag(flags: Column | str) -> Column:
    """Check whether a polled change's flags (plain text or a JSON array string) contain "bot"."""
    flags = coalesce_empty(flags)
    return flags.contains(when(flags.startswith("["), '"bot"').otherwise("bot"))


def normalize_editor_name(user_name: Column | str = "user_name") -> Column:
    """Return the user name, or null if it is hidden or empty."""
    return nullif(user_name, lit(""))


def edit_size(delta_bytes: str = "delta_bytes") -> Column:
    """Return the absolute size change, cast to bigint so the minimum int does not overflow."""
    return F.abs(F.col(delta_bytes).cast("bigint"))
