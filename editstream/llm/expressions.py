"""Column expressions shared by the text operators."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    greatest,
    lit,
    regexp_extract_all,
    size,
    transform,
)

WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def coalesce_empty(text: Column | str) -> Column:
    return coalesce(text, lit(""))


def split_words(text: Column | str) -> Column:
    """Split text into words on ASCII whitespace. Null text produces an empty array."""
    return regexp_extract_all(coalesce_empty(text), lit(WORD_PATTERN), 0)


def bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return `func(value)`, evaluating `value` only once.

    An expression referenced directly inside an array function is re-evaluated for every element.
    """
    return transform(array(value), lambda x: func(x))[0]


def map_sliding_windows(
    items: Column, window_size: int, func: Callable[..., Column]
) -> Column:
    """Apply `func(a, b, ...)` to each sliding window of an array bound with `bind_once`.

    Returns an empty array if `items` is shorter than `window_size`.
    """
    first_items = F.slice(items, 1, greatest(size(items) - (window_size - 1), lit(0)))
    return transform(
        first_items,
        lambda x, i: func(x, *(items[i + offset] for offset in range(1, window_size))),
    )
