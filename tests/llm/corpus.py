"""Synthetic test documents and reference text-processing helpers for verifying results."""

import random
import re
import string
from collections import Counter

DOCUMENT_SCHEMA = "doc_id bigint, text string"

_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
_SYLLABLES = "ba ko ri tu ne sa mi lo é ña zü".split()


def prose(words, seed):
    """Generate synthetic sentences. Texts generated from different seeds share no long passages."""
    rng = random.Random(seed)
    tokens = [
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4))) for _ in range(words)
    ]
    sentences = (
        " ".join(tokens[start : start + 9]).capitalize() + "."
        for start in range(0, words, 9)
    )
    return "".join(sentence + rng.choice("  \n") for sentence in sentences).rstrip()


def junk(words, seed):
    """Generate low-quality text by applying one of four corruptions, selected by ``seed``."""
    clean_words = split_words(prose(words, seed))
    corrupted_variants = (
        [word.upper() + "!!" for word in clean_words],
        [word + "$$$" for word in clean_words],
        [word + " |" for word in clean_words],
        [clean_words[i // 20] for i in range(words)],
    )
    return " ".join(corrupted_variants[seed % 4])


SHARED_PASSAGE = prose(70, "shared")


def edge_case_documents():
    """Return rows with nulls, blanks, a very long text and word, duplicate rows and ids, and unusual characters."""
    return [
        (1, None),
        (2, ""),
        (3, " \t\n\x0b\x0c\r"),
        (4, "One"),
        (5, f"{prose(30, 5)} {SHARED_PASSAGE}"),
        (5, f"{prose(30, 5)} {SHARED_PASSAGE}"),
        (5, prose(60, 55)),
        (None, f"\n{SHARED_PASSAGE}\t{prose(8, 6)}"),
        (None, None),
        (-7, "ÉCOLE école K\u212a a\u00a0b a\x1cb a\x85b 😀 x\x00y #*$%&|<> 日本語"),
        (2**62, f"{prose(40_000, 8)} {SHARED_PASSAGE}"),
        (9, "x" * 20_000),
        (10, "same line\n\nsame line\n \nsame line\r\n \nla la la la"),
        (11, prose(60, 55).replace(" ", "\t ").replace("k", "K")),
    ]


def labelled_documents(count):
    """Return document rows and label rows. Every fourth document is low quality and labelled 0."""
    texts = [
        (junk if i % 4 == 0 else prose)(60 + i % 90, i // 4 if i % 4 == 0 else -i)
        for i in range(count)
    ]
    return list(enumerate(texts)), [(i, int(i % 4 != 0)) for i in range(count)]


def split_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def lower_ascii(text):
    return (text or "").translate(_LOWER)


def row_multiset(df, *columns):
    """Collect the given columns into a multiset of rows, converting arrays and structs to tuples."""

    def to_hashable(value):
        return (
            tuple(map(to_hashable, value)) if isinstance(value, list | tuple) else value
        )

    return Counter(to_hashable(row) for row in df.select(*columns).collect())


def assert_passes_through(result_df, input_df, *changed_cols):
    """Assert that each input row appears exactly once, with all columns except ``changed_cols`` unchanged."""
    unchanged_cols = [
        f"`{name}`" for name in input_df.columns if name not in changed_cols
    ]
    assert result_df.columns[: len(input_df.columns)] == input_df.columns
    assert len(set(result_df.columns)) == len(result_df.columns)
    assert row_multiset(result_df, *unchanged_cols) == row_multiset(
        input_df, *unchanged_cols
    )
