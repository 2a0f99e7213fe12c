"""Words and runs of words, as SQL expressions.

``separators`` is a string of ASCII characters, and a word is a run of other characters.
A span is a struct of ``start`` and ``end``: it covers the words from start up to, but without, end, counted from 0.
"""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase, whitespace

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_append,
    array_prepend,
    coalesce,
    concat_ws,
    flatten,
    get,
    lit,
    regexp_extract,
    regexp_extract_all,
    size,
    sort_array,
    struct,
    translate,
    when,
    zip_with,
)

from creditloom.llm.frames import let

SPANS = "array<struct<start: int, end: int>>"


def lower_ascii(text: Column) -> Column:
    """The text with A-Z lower-cased and every other character as it is."""
    return translate(text, ascii_uppercase, ascii_lowercase)


def split_words(text: Column, separators: str = whitespace) -> Column:
    """The words of a text; null has none."""
    return regexp_extract_all(
        coalesce(text, lit("")), lit(f"[^{_char_class_body(separators)}]++"), 0
    )


def count_words(text: Column, separators: str = whitespace) -> Column:
    """How many words a text has."""
    return size(split_words(text, separators)).cast("long")


def merge_spans(spans: Column) -> Column:
    """The fewest spans that cover the same words as a non-empty array of spans, in order.

    With starts and ends sorted separately, there is a gap exactly where a start exceeds the end before it.
    """

    def merged(bounds: Column) -> Column:
        starts, ends = bounds["starts"], bounds["ends"]
        opening = F.filter(
            starts, lambda start, i: coalesce(start > get(ends, i - 1), lit(True))
        )
        closing = F.filter(
            ends, lambda end, i: coalesce(get(starts, i + 1) > end, lit(True))
        )
        return zip_with(
            opening,
            closing,
            lambda start, end: struct(start.alias("start"), end.alias("end")),
        )

    return let(
        struct(
            sort_array(spans["start"]).alias("starts"),
            sort_array(spans["end"]).alias("ends"),
        ),
        merged,
    )


def count_covered_words(spans: Column) -> Column:
    """How many words lie in spans that do not overlap."""
    return aggregate(
        spans,
        lit(0).cast("long"),
        lambda total, span: total + span["end"] - span["start"],
    )


def cut_spans(text: Column, spans: Column, separators: str = whitespace) -> Column:
    """The text without the words of ordered spans and the separators that follow them. All else stays as it is."""

    def between_spans(pieces: Column) -> Column:
        starts = array_prepend(spans["end"], 0)
        ends = array_append(spans["start"], size(pieces))
        return flatten(
            zip_with(
                starts, ends, lambda start, end: F.slice(pieces, start + 1, end - start)
            )
        )

    listed = _char_class_body(separators)
    kept = let(
        regexp_extract_all(text, lit(f"[^{listed}]++[{listed}]*+"), 0), between_spans
    )
    leading = regexp_extract(text, f"^[{listed}]*+", 0)
    return when(size(spans) > 0, concat_ws("", leading, kept)).otherwise(text)


def _char_class_body(separators: str) -> str:
    """The inside of a character class. Java looks single characters up in a table, but tries ranges one by one."""
    return "".join(f"\\x{ord(character):02X}" for character in separators)
