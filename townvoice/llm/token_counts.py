"""Token counting for a unigram tokenizer that segments each distinct word only once.

A unigram tokenizer splits a text into the pieces with the highest total score. The best score up to
a character depends only on the preceding characters. Each task therefore builds a trie of its
distinct pre-tokens and runs the Viterbi forward pass once per node, regardless of how many words
share that prefix.
"""

import math
import os
from collections.abc import Mapping
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from townvoice.llm import arrays
from townvoice.llm.words import map_texts
from townvoice.operators.distribution import spread

SPACE_MARK = "▁"
# As in SentencePiece, an unknown character scores this much less than the rarest piece.
UNKNOWN_PENALTY = 10.0

_CODE_POINT_BITS = 21
# Scores are rounded to multiples of 1/_SCORE_STEPS, which makes their sums and ties exact.
_SCORE_STEPS = 1 << 20
_TRIE_TEXT_BYTES = 8 << 20
# A trie level with fewer words than this is not worth the vectorization overhead.
_FEW_WORDS = 8


@dataclass(frozen=True)
class UnigramVocabulary:
    """An automaton over scored pieces. Each state is a piece prefix, and 0 is the start state.

    `prices` encodes each cost as the complex number ``-score + tokens * 1j``. NumPy compares real
    parts first, so the minimum total cost has the best score, with ties broken by fewest tokens.
    """

    moves: dict[int, int]
    edges: np.ndarray
    targets: np.ndarray
    prices: np.ndarray
    joinable: np.ndarray
    unknown_cost: float
    byte_fallback: bool

    @classmethod
    def of(
        cls, scores: Mapping[str, float], byte_fallback: bool = True
    ) -> "UnigramVocabulary":
        """Build a vocabulary from the log-probability of each piece.

        An unknown character counts as one token, or one per UTF-8 byte with `byte_fallback`.
        """
        transitions: dict[int, int] = {}
        costs: dict[int, float] = {}
        joinable = np.zeros((256, 256), bool)
        joinable[:, 0x80:0xC0] = True
        for piece, score in scores.items():
            piece, state = piece.replace(SPACE_MARK, " "), 0
            for char in piece:
                state = transitions.setdefault(
                    state << _CODE_POINT_BITS | ord(char), len(transitions) + 1
                )
            costs[state] = round(-score * _SCORE_STEPS) / _SCORE_STEPS
            for pair in pairwise(piece.encode()):
                joinable[pair] = True
        state_costs = np.full(len(transitions) + 1, complex(math.inf))
        state_costs[list(costs)] = np.array(list(costs.values())) + 1j
        edges, targets = np.array(sorted(transitions.items())).T.copy()
        unknown_cost = max(costs.values()) + UNKNOWN_PENALTY
        return cls(
            transitions,
            edges,
            targets,
            state_costs,
            joinable.ravel(),
            unknown_cost,
            byte_fallback,
        )

    def step(self, states: np.ndarray, code_points: np.ndarray) -> np.ndarray:
        """Advance each state by one character, returning 0 where there is no transition."""
        edge_keys = states << _CODE_POINT_BITS | code_points
        indices = np.minimum(
            np.searchsorted(self.edges, edge_keys), len(self.edges) - 1
        )
        return np.where(self.edges[indices] == edge_keys, self.targets[indices], 0)

    def unknown_prices(self, code_points: np.ndarray) -> np.ndarray:
        """Return each character's out-of-vocabulary cost. A space is encoded as `SPACE_MARK`."""
        escaped = np.where(code_points == ord(" "), ord(SPACE_MARK), code_points)
        utf8_bytes = 1 + np.searchsorted([0x80, 0x800, 0x10000], escaped, "right")
        return self.unknown_cost + 1j * np.where(self.byte_fallback, utf8_bytes, 1)

    def finish(
        self, states: np.ndarray, base_costs: np.ndarray, code_points: np.ndarray
    ) -> int:
        """Extend one word's active matches over its remaining `code_points` and count its tokens."""
        matches = [
            (s, base.real, base.imag)
            for s, base in zip(states.tolist(), base_costs.tolist())
        ]
        unknown_costs = self.unknown_prices(code_points).tolist()
        for code_point, unknown in zip(code_points.tolist(), unknown_costs):
            best = (matches[0][1] + unknown.real, matches[0][2] + unknown.imag)
            active = []
            for state, cost, num_tokens in matches:
                if state := self.moves.get(state << _CODE_POINT_BITS | code_point):
                    piece_cost = self.prices.item(state)
                    best = min(
                        best, (cost + piece_cost.real, num_tokens + piece_cost.imag)
                    )
                    active.append((state, cost, num_tokens))
            matches = [(0, *best), *active]
        return int(matches[0][2])


def read_piece_scores(model_file: str) -> tuple[dict[str, float], bool]:
    """Read a SentencePiece model's non-special piece scores and whether it uses byte fallback.

    A unigram model's scores are used unchanged. A BPE model stores integer merge ranks instead, so
    its pieces are assigned log-probabilities from their order using Zipf's law.

    Requires the ``sentencepiece`` package.
    """
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_file=os.fspath(model_file))
    special_checks = (
        model.is_control,
        model.is_unknown,
        model.is_unused,
        model.is_byte,
    )
    ids = [
        n for n in range(len(model)) if not any(check(n) for check in special_checks)
    ]
    scores = np.array([model.get_score(n) for n in ids])
    if (scores == np.round(scores)).all():
        zipf_weights = 1 / np.arange(1, len(ids) + 1)
        scores = np.log(zipf_weights / zipf_weights.sum())
    byte_fallback = any(map(model.is_byte, range(len(model))))
    return (
        dict(zip(model.id_to_piece(ids), scores.tolist(), strict=True)),
        byte_fallback,
    )


def _terminal_counts(pre_tokens: pa.Array, vocabulary: UnigramVocabulary) -> np.ndarray:
    """Count the tokens in each pre-token by trie traversal. Input must be sorted and distinct.

    The trie is built and scored one level at a time. Each node tracks its active matches: pieces
    that start at an ancestor, with the best cost up to that ancestor. Matches that end at a node
    are the candidates for its best cost. A node's first match is always the one that starts there.
    """
    pre_tokens = pre_tokens.cast(pa.large_string())
    encoded = (
        arrays.from_binary_array(pre_tokens)[0].tobytes().decode().encode("utf-32-le")
    )
    code_points = np.frombuffer(encoded, np.int32)
    offsets = arrays.sizes_to_offsets(pc.utf8_length(pre_tokens).to_numpy())
    counts = np.zeros(len(pre_tokens), np.int64)

    words = np.arange(len(counts))
    cursors = offsets[:-1]
    nodes = np.zeros(len(counts), np.int64)
    match_offsets = np.arange(2)
    states = np.zeros(1, np.int64)
    base_costs = np.zeros(1, complex)
    while len(words) >= _FEW_WORDS:
        run_starts, run_lengths = arrays.find_runs(nodes, code_points[cursors])
        parents = nodes[run_starts]
        labels = code_points[cursors[run_starts]]
        nodes = arrays.sizes_to_parent_indices(run_lengths)

        match_counts = match_offsets[parents + 1] - match_offsets[parents]
        matches = arrays.ranges(match_offsets[parents], match_counts)
        match_nodes = arrays.sizes_to_parent_indices(match_counts)
        states = vocabulary.step(states[matches], labels[match_nodes])
        base_costs = base_costs[matches]
        match_starts = arrays.sizes_to_offsets(match_counts)[:-1]
        best_costs = np.minimum(
            np.minimum.reduceat(base_costs + vocabulary.prices[states], match_starts),
            base_costs[match_starts] + vocabulary.unknown_prices(labels),
        )

        is_active = states > 0
        active_offsets = arrays.sizes_to_offsets(
            np.bincount(match_nodes[is_active], minlength=len(parents))
        )
        states = np.insert(states[is_active], active_offsets[:-1], 0)
        base_costs = np.insert(base_costs[is_active], active_offsets[:-1], best_costs)
        match_offsets = active_offsets + np.arange(len(active_offsets))

        cursors = cursors + 1
        has_next = cursors < offsets[words + 1]
        counts[words[~has_next]] = best_costs.imag[nodes[~has_next]]
        words = words[has_next]
        cursors = cursors[has_next]
        nodes = nodes[has_next]

    for word, cursor, node in zip(words, cursors, nodes):
        match_slice = slice(*match_offsets[node : node + 2])
        suffix = code_points[cursor : offsets[word + 1]]
        counts[word] = vocabulary.finish(
            states[match_slice], base_costs[match_slice], suffix
        )
    return counts


def token_counts(texts: pa.Array, vocabulary: UnigramVocabulary) -> pa.Array:
    """Count the tokens in each text, using a single trie of all distinct pre-tokens."""
    texts = pc.replace_substring(texts.cast(pa.string()), SPACE_MARK, " ")
    prefixed = pc.if_else(
        pc.equal(texts, ""), texts, pc.binary_join_element_wise("", texts, " ")
    )
    data, text_offsets = arrays.from_binary_array(prefixed)
    is_boundary = np.ones(len(data) + 1, bool)
    is_boundary[1:-1] = ~vocabulary.joinable[
        data[:-1].astype(np.uint16) << 8 | data[1:]
    ]
    is_boundary[text_offsets] = True
    boundaries = np.flatnonzero(is_boundary)

    pre_tokens = arrays.to_binary_array(data, boundaries).dictionary_encode()
    order = pc.sort_indices(pre_tokens.dictionary).to_numpy()
    counts = np.empty(len(order), np.int64)
    counts[order] = _terminal_counts(pre_tokens.dictionary.take(order), vocabulary)
    cumulative_counts = arrays.sizes_to_offsets(counts[pre_tokens.indices.to_numpy()])
    return pa.array(
        np.diff(cumulative_counts[np.searchsorted(boundaries, text_offsets)])
    )


def count_tokens(docs: DataFrame, vocabulary: UnigramVocabulary) -> DataFrame:
    """Add ``n_tokens``: the number of pieces in the best segmentation of the whole text.

    The text is prefixed with a space but not otherwise normalized. Score ties are broken by the
    fewest tokens. A null or empty text has no tokens.

    Pre-tokens are split wherever no piece could span two adjacent characters, including at the end
    of every word, so splitting does not affect the count. Each task builds one trie per batch of a
    few megabytes of text, and nothing is shuffled.
    """
    broadcast_vocab = docs.sparkSession.sparkContext.broadcast(vocabulary)
    n_tokens = map_texts(
        lambda texts: token_counts(texts, broadcast_vocab.value),
        "long",
        _TRIE_TEXT_BYTES,
    )
    return spread(docs).withColumn("n_tokens", n_tokens)
