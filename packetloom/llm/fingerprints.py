"""Threshold-scaled sketches of documents (FracMinHash; Irber et al., 2022), in built-in functions only.

A sketch keeps every shingle hash in the lowest ``fraction`` of the hash range. All documents thus keep the same
shingles, however unequal their lengths: the share of one sketch that lies in another estimates how much of the one
text the other contains, and the union of sketches is the sketch of the union.

A fingerprint is a struct of two ascending arrays: the ``sketch``, and ``spare`` hashes. The sketch of a short text
says too little, so its next hashes above the threshold make up the number to ``LEAST_HASHES``. Long texts have none.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_intersect,
    array_join,
    array_max,
    coalesce,
    concat,
    explode,
    lit,
    lower,
    regexp_extract_all,
    size,
    sort_array,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
)

from packetloom.functions.columns import let, named
from packetloom.llm.columns import (
    WORD_PATTERN,
    sanitize_text,
    window_hashes,
    with_struct_fields,
)

SHINGLE_WORDS = 5
FRACTION = 1 / 8
MIN_HASHES = 16


def _with_spare_hashes(sketch: Column, above_threshold: Column) -> Column:
    def fields(kept: Column) -> Column:
        room = MIN_HASHES - size(kept)
        spare = when(
            room > 0, F.slice(sort_array(array_distinct(above_threshold)), 1, room)
        )
        return struct(kept.alias("sketch"), spare.otherwise(array()).alias("spare"))

    return let(sort_array(array_distinct(sketch)), fields)


def _all_hashes(value: Column) -> Column:
    return concat(value["sketch"], value["spare"])


def fingerprint(
    text: Column, shingle_words: int = SHINGLE_WORDS, fraction: float = FRACTION
) -> Column:
    """The fingerprint of a whole text, whatever its case and spacing. Fewer words make one shingle; null makes none."""
    if not 0 < fraction <= 1:
        raise ValueError("fraction must lie above 0 and be at most 1")
    greatest_kept = int(fraction * 2**64) - 2**63 - 1

    def scaled(hashes: Column) -> Column:
        kept = F.filter(hashes, lambda value: value <= greatest_kept)
        return _with_spare_hashes(
            kept, F.filter(hashes, lambda value: value > greatest_kept)
        )

    words = regexp_extract_all(lower(coalesce(text, lit(""))), lit(WORD_PATTERN), 0)
    return let(
        window_hashes(transform(words, lambda word: xxhash64(word)), shingle_words),
        scaled,
    )


def with_fingerprints(
    docs: DataFrame,
    text: str = "text",
    shingle_words: int = SHINGLE_WORDS,
    fraction: float = FRACTION,
) -> DataFrame:
    """Add the column ``fingerprint``, or replace it. Each row stands alone, and none is dropped or shuffled."""
    return with_struct_fields(
        docs,
        struct(
            fingerprint(sanitize_text(text), shingle_words, fraction).alias(
                "fingerprint"
            )
        ),
    )


def containment(part: Column, whole: Column) -> Column:
    """The estimated share, from 0 to 1, of the shingles behind the fingerprint ``part`` that ``whole`` has too.

    Spare hashes count as far as ``whole`` is known to list all of its own, so two short texts are compared exactly.
    With no hash to go by, the share is 1 if neither text has a word, and otherwise 0.
    """
    listed = _all_hashes(whole)
    listed_up_to = when(size(listed) < MIN_HASHES, 2**63 - 1).otherwise(
        array_max(whole["spare"])
    )
    sample = concat(
        part["sketch"], F.filter(part["spare"], lambda value: value <= listed_up_to)
    )
    both_empty = size(listed) + size(_all_hashes(part)) == 0
    shared = size(array_intersect(sample, listed))
    return coalesce(try_divide(shared, size(sample)), both_empty.cast("double"))


def merge(left: Column, right: Column) -> Column:
    """The fingerprint of all shingles of two texts."""
    return _with_spare_hashes(
        concat(left["sketch"], right["sketch"]), concat(left["spare"], right["spare"])
    )


def merge_sketches_by(fingerprinted: DataFrame, keys: Sequence[str]) -> DataFrame:
    """The merged sketch of each group, as one row per ``sketch_hash``, so that a group may be of any size."""
    return fingerprinted.select(
        *map(named, keys), explode("fingerprint.sketch").alias("sketch_hash")
    ).distinct()


def format_fingerprint(value: Column) -> Column:
    """The hashes in hexadecimal, joined by dots. A text without words gives ``-``."""
    hashes = _all_hashes(value)
    text = lower(array_join(transform(hashes, lambda number: F.hex(number)), "."))
    return when(size(hashes) > 0, text).otherwise("-")
