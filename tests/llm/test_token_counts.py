import os
from functools import cache

import pyarrow as pa
import pytest
import sentencepiece
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.functions import lit
from tokenizers import Tokenizer, models, pre_tokenizers

from creditloom.llm.batches import to_large_strings
from creditloom.llm.jobs import TOKENIZER_FILE
from creditloom.llm.token_counts import Trie, UnigramVocabulary, count_tokens
from tests.llm.corpus import assert_passes_through, edge_case_documents, prose

PIECES = {
    "▁": -2.0,
    "a": -2.0,
    "b": -2.5,
    "▁a": -4.0,
    "ab": -3.0,
    "bab": -4.0,
    "▁abba": -12.0,
    "éa": -1.5,
}


@pytest.fixture(scope="module")
def model_file():
    return os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)


def brute_force_token_counts(text, byte_fallback):
    @cache
    def find_min_cost(suffix):
        """Return the minimum (cost, token count) over all segmentations of the suffix."""
        steps = [
            (piece, -score, 1)
            for piece, score in PIECES.items()
            if suffix.startswith(piece)
        ]
        steps += [
            (character, 22.0, len(character.encode()) if byte_fallback else 1)
            for character in suffix[:1]
        ]
        candidates = (
            (cost, tokens, find_min_cost(suffix[len(piece) :]))
            for piece, cost, tokens in steps
        )
        return min(
            ((cost + tail[0], tokens + tail[1]) for cost, tokens, tail in candidates),
            default=(0.0, 0),
        )

    word_results = (
        [find_min_cost("▁" + word) for word in text.replace("▁", " ").split(" ")]
        if text
        else []
    )
    total_cost = sum(cost for cost, _ in word_results)
    total_tokens = sum(tokens for _, tokens in word_results)
    return {
        "n_pretokens": len(word_results),
        "n_tokens": total_tokens,
        "log_probability": -total_cost,
    }


@given(
    st.lists(st.text("aab é😀\n▁", max_size=25), min_size=1, max_size=8), st.booleans()
)
def test_counts_match_brute_force_segmentation(texts, byte_fallback):
    actual = UnigramVocabulary.of(PIECES, byte_fallback).measure(
        to_large_strings(pa.array(texts))
    )
    assert actual.to_pylist() == [
        brute_force_token_counts(text, byte_fallback) for text in texts
    ]


@given(st.lists(st.text("abc", min_size=1, max_size=6), min_size=1, unique=True))
def test_trie_has_one_node_per_distinct_prefix(strings):
    trie = Trie.of(pa.array(strings, pa.large_string()))
    prefixes = [""]
    for parent, symbol in zip(trie.parents[1:], trie.symbols[1:]):
        prefixes.append(prefixes[parent] + chr(symbol))
    assert sorted(prefixes) == sorted(
        {string[:end] for string in strings for end in range(len(string) + 1)}
    )
    assert [prefixes[node] for node in trie.terminals] == strings


def test_counts_match_an_independent_unigram_tokenizer(model_file):
    model = sentencepiece.SentencePieceProcessor(model_file=model_file)
    pieces = [(model.id_to_piece(i), -5 - i / 4096) for i in range(len(model))]
    tokenizer = Tokenizer(models.Unigram(pieces, unk_id=0, byte_fallback=True))
    tokenizer.pre_tokenizer = pre_tokenizers.Metaspace()
    texts = [prose(300, seed) for seed in range(20)] + [
        "Hello,  wörld!\n\t日本語 😀 12345 internationalisation"
    ]
    normal_pieces = {
        piece: score
        for i, (piece, score) in enumerate(pieces)
        if i > 2 and not model.is_byte(i)
    }
    counts = (
        UnigramVocabulary.of(normal_pieces)
        .measure(to_large_strings(pa.array(texts)))
        .field("n_tokens")
        .to_pylist()
    )
    assert counts == [len(encoding) for encoding in tokenizer.encode_batch(texts)]


def test_edge_case_counts_approximately_match_sentencepiece(odd, documents, model_file):
    vocabulary = UnigramVocabulary.from_sentencepiece(model_file)
    docs = odd.withColumn("n_tokens", lit("old"))
    counts_df = count_tokens(docs, vocabulary)
    assert_passes_through(counts_df, docs, "n_tokens")
    assert {row.n_tokens for row in counts_df.filter("doc_id IN (1, 2)").collect()} == {
        0
    }
    model = sentencepiece.SentencePieceProcessor(model_file=model_file)
    expected_total = sum(
        len(model.encode(text or "")) for _, text in edge_case_documents()
    )
    assert counts_df.agg(F.sum("n_tokens")).first()[0] == pytest.approx(
        expected_total, rel=0.05
    )
    assert count_tokens(documents([]), vocabulary).collect() == []
