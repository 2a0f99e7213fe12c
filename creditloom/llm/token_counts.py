"""Count the tokens of a unigram tokenizer without materialising them.

A unigram tokenizer segments each pre-token (a space and the text up to the next space) into its most likely pieces.
The best score of a prefix does not depend on what follows it, so each task inserts the distinct pre-tokens of a batch
of texts into a trie, computes the forward score once per node, and reads each pre-token's count from its terminal node.
"""

from __future__ import annotations

from collections.abc import Mapping
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame

from creditloom.columns import column
from creditloom.llm.batches import encode, sizes_to_offsets, per_text, raw_bytes

SPACE_MARK = "\N{LOWER ONE EIGHTH BLOCK}"

# SentencePiece scores an unknown character this far below the rarest piece.
_UNKNOWN_PENALTY = 10.0

_RESULT_TYPES = {
    "n_pretokens": "bigint",
    "n_tokens": "bigint",
    "log_probability": "double",
}


class Trie(NamedTuple):
    """A trie of UTF-8 bytes stored as parallel arrays. Nodes are numbered breadth-first from the root, node 0.

    ``levels`` holds the first node at each depth starting from 1, followed by the node count. String i ends at
    ``terminals[i]``.
    """

    parents: np.ndarray
    symbols: np.ndarray
    levels: np.ndarray
    terminals: np.ndarray

    @classmethod
    def of(cls, strings: pa.Array) -> Trie:
        """Build a trie of non-empty strings. Once sorted, each adds nodes past its common prefix with the previous."""
        order = pc.sort_indices(strings).to_numpy()
        data, offsets = raw_bytes(strings.take(order))
        lengths = np.diff(offsets)
        position = np.arange(len(data))
        string_start = np.repeat(offsets[:-1], lengths)
        depth = position - string_start
        prev_length = np.repeat(np.append(0, lengths[:-1]), lengths)
        mismatches = sizes_to_offsets(
            (depth >= prev_length) | (data != data[position - prev_length])
        )
        is_new = mismatches[1:] > mismatches[string_start]
        level_order = np.argsort(depth, kind="stable")
        node = np.empty(len(data), np.int64)
        node[level_order] = np.cumsum(is_new[level_order])
        new_idx = level_order[is_new[level_order]]
        terminals = np.empty(len(strings), np.int64)
        terminals[order] = node[offsets[1:] - 1]
        parents = np.append(0, np.where(depth[new_idx] > 0, node[new_idx - 1], 0))
        return cls(
            parents,
            np.append(0, data[new_idx]),
            1 + sizes_to_offsets(np.bincount(depth[new_idx])),
            terminals,
        )


class UnigramVocabulary(NamedTuple):
    """Pieces and their costs (negative log probabilities), stored as a trie of the reversed pieces.

    Edge i is ``parent * 256 + byte`` and leads to node i + 1. Non-terminal nodes have an infinite cost.
    """

    edges: np.ndarray
    costs: np.ndarray
    unknown_cost: float
    byte_fallback: bool

    @classmethod
    def of(
        cls, log_probabilities: Mapping[str, float], byte_fallback: bool = True
    ) -> UnigramVocabulary:
        """Build a vocabulary. An unknown character is one token per byte, or one token without ``byte_fallback``."""
        reversed_pieces = [
            piece.replace(SPACE_MARK, " ").encode()[::-1] for piece in log_probabilities
        ]
        trie = Trie.of(pa.array(reversed_pieces, pa.large_binary()))
        costs = np.full(len(trie.parents), np.inf)
        # Single-precision costs sum exactly, so equally likely segmentations tie regardless of piece order.
        costs[trie.terminals] = -np.array(list(log_probabilities.values()), np.float32)
        unknown_cost = float(costs[trie.terminals].max()) + _UNKNOWN_PENALTY
        return cls(
            (trie.parents * 256 + trie.symbols)[1:], costs, unknown_cost, byte_fallback
        )

    @classmethod
    def from_sentencepiece(cls, path: str) -> UnigramVocabulary:
        """Load the vocabulary from a SentencePiece model file. Executors do not need access to the file.

        A BPE model stores ranks instead of log probabilities. Its pieces are assigned probabilities using Zipf's law,
        so the resulting counts only approximate those of the BPE tokenizer.
        """
        model = sentencepiece.SentencePieceProcessor(model_file=str(path))
        special_checks = (
            model.is_control,
            model.is_unknown,
            model.is_unused,
            model.is_byte,
        )
        ids = [
            i
            for i in range(len(model))
            if not any(is_special(i) for is_special in special_checks)
        ]
        scores = np.array([model.get_score(i) for i in ids])
        if np.all(scores == np.round(scores)):
            zipf = 1 / np.arange(1, len(ids) + 1)
            scores = np.log(zipf / zipf.sum())
        return cls.of(
            dict(zip(map(model.id_to_piece, ids), scores)),
            any(map(model.is_byte, range(len(model)))),
        )

    def measure(self, texts: pa.Array) -> pa.StructArray:
        """Return the pre-token count, token count and log probability of each text."""
        texts = pc.if_else(
            pc.equal(texts, ""), None, pc.replace_substring(texts, SPACE_MARK, " ")
        )
        pretokens = pc.split_pattern(texts, " ")
        codes, distinct = encode(pretokens.flatten())
        best = np.zeros(0, complex)
        if len(distinct):
            trie = Trie.of(pc.binary_replace_slice(distinct, 0, 0, " "))
            best = self.forward_scores(trie)[trie.terminals][codes]
        text_idx = pc.list_parent_indices(pretokens).to_numpy()
        n_pretokens, n_tokens, costs = (
            np.bincount(text_idx, w, len(texts)) for w in (None, best.imag, best.real)
        )
        return pa.StructArray.from_arrays(
            [n_pretokens, n_tokens.astype(np.int64), 0.0 - costs], list(_RESULT_TYPES)
        )

    def forward_scores(self, trie: Trie) -> np.ndarray:
        """Return the Viterbi score of each node's prefix, encoded as ``cost + tokens * 1j``.

        NumPy orders complex numbers by real part first, so the minimum has the lowest cost, then the fewest tokens.
        """
        ends, starts, piece_scores = self._last_pieces(trie)
        offsets = np.searchsorted(ends, np.arange(len(trie.parents) + 1))
        scores = np.zeros(len(trie.parents), complex)
        for low, high in pairwise(trie.levels.tolist()):
            level = slice(offsets[low], offsets[high])
            candidate_scores = scores[starts[level]] + piece_scores[level]
            scores[low:high] = np.minimum.reduceat(
                candidate_scores, offsets[low:high] - level.start
            )
        return scores

    def _last_pieces(self, trie: Trie) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the end node, start node and score of every piece that can end a prefix, sorted by end node."""
        end = np.arange(1, len(trie.parents))
        starts_character = trie.symbols[end] & 0xC0 != 0x80
        unknown_scores = self.unknown_cost * starts_character + 1j * (
            starts_character | self.byte_fallback
        )
        matches = [(end, trie.parents[end], unknown_scores)]
        start, state = end, np.zeros_like(end)
        while len(end):
            edge = state * 256 + trie.symbols[start]
            edge_idx = np.minimum(
                np.searchsorted(self.edges, edge), len(self.edges) - 1
            )
            can_extend = (self.edges[edge_idx] == edge) & (start > 0)
            end = end[can_extend]
            start = trie.parents[start[can_extend]]
            state = edge_idx[can_extend] + 1
            is_piece = np.isfinite(self.costs[state])
            matches.append(
                (end[is_piece], start[is_piece], self.costs[state[is_piece]] + 1j)
            )
        ends, starts, piece_scores = map(np.concatenate, zip(*matches))
        order = np.argsort(ends, kind="stable")
        return ends[order], starts[order], piece_scores[order]


def count_tokens(
    docs: DataFrame, vocabulary: UnigramVocabulary, text_column: str = "text"
) -> DataFrame:
    """Add ``n_pretokens``, ``n_tokens`` and ``log_probability`` for each text's best segmentation, without a shuffle.

    A space is prepended to the text, which is not otherwise normalised, and no special tokens are added or recognised.
    Ties between equally likely segmentations go to the one with the fewest tokens. Null and empty texts get zeros, and
    texts and pre-tokens are never truncated. All rows are kept, including duplicates, and empty input gives empty
    output. Result columns overwrite input columns of the same name.
    """
    result_type = ", ".join(
        f"{name} {data_type}" for name, data_type in _RESULT_TYPES.items()
    )
    token_stats = per_text(vocabulary.measure, column(text_column), result_type)
    return docs.withColumns({name: token_stats[name] for name in _RESULT_TYPES})
