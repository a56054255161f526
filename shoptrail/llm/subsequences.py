"""The gap-weighted subsequence kernel between words (Lodhi et al., 2002).

Words are similar if they contain the same characters in the same order, not necessarily
contiguously. Each skipped character decays an occurrence's weight by a constant factor.

Subsequences of short words are enumerated and looked up in a trie. When there are too many to
enumerate, the same sum is computed by dynamic programming.
"""

from collections.abc import Iterator, Sequence
from functools import cache, cached_property
from math import comb
from typing import NamedTuple

import numpy as np
import pandas as pd

from shoptrail.llm.batches import code_points, lengths_to_offsets, concat_ranges, mix64

LENGTH = 5
DECAY = 0.7
BLOCK_CHARACTERS = 10_000

# These bound memory and select trie lookup or dynamic programming; kernel values are unaffected.
_LISTED_LETTERS = 40
_TRIE_CELLS = 1 << 26
_GROUP_CELLS = 1 << 17

_CODE_BITS = 44
_MIN_EIGENVALUE = 1e-6


@cache
def _gap_weights(size: int) -> np.ndarray:
    """Return the gap weights between each position in a word (row) and earlier ones (columns)."""
    positions = np.arange(size)
    return np.tril(DECAY ** np.maximum(positions[:, None] - positions - 1, 0), -1)


def _subsequence_kernel(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Compute the unnormalised kernel between paired words, each a column of code points."""
    prefix_weights = np.zeros((LENGTH - 1, *right.shape))
    totals = np.zeros(right.shape)
    for chars in left:
        # Track the weight of matched prefixes by length and end position in the right word.
        matches = (right == chars).astype(float)
        extended = _gap_weights(len(right)) @ prefix_weights
        extended *= matches
        prefix_weights *= DECAY
        prefix_weights[0] += matches
        prefix_weights[1:] += extended[:-1]
        totals += extended[-1]
    return totals.sum(axis=0)


def _extend_subsequences(
    prefixes: np.ndarray, chars: np.ndarray, depth: int
) -> np.ndarray:
    """Extend prefixes of length ``depth`` by one position, adding its value from ``chars``.

    Each row represents one combination of positions. Combinations are sorted by their last
    position and leave enough characters to complete a subsequence.
    """
    stop = len(chars) - LENGTH + depth + 1
    extended = np.empty((comb(stop, depth + 1), chars.shape[1]), prefixes.dtype)
    for last in range(depth, stop):
        rows = slice(comb(last, depth + 1), comb(last + 1, depth + 1))
        np.add(prefixes[: comb(last, depth)], chars[last], out=extended[rows])
    return extended


@cache
def _decay_weights(size: int) -> np.ndarray:
    """Return a weight per combination of ``LENGTH`` positions, in ``_extend_subsequences`` order."""
    positions = np.arange(size)[:, None]
    spans = np.zeros((1, 1), int)
    for depth, sign in enumerate([-1, *[0] * (LENGTH - 2), 1]):
        spans = _extend_subsequences(spans, sign * positions, depth)
    return DECAY ** (spans.ravel() + 1 - LENGTH)


class _Group(NamedTuple):
    """Equal-length words: their indices, code points (one column each) and feature-space norms."""

    words: np.ndarray
    letters: np.ndarray
    norms: np.ndarray

    def kernel(self, other: "_Group") -> np.ndarray:
        """Compute the kernel between these words (rows) and ``other`` by dynamic programming."""
        if len(self.words) > len(other.words):
            return other.kernel(self).T
        sums = [
            _subsequence_kernel(word[:, None], other.letters) for word in self.letters.T
        ]
        return sums / np.outer(self.norms, other.norms)


class Subsequences(NamedTuple):
    """Words batched into small groups by length, shortest first.

    Words too short to have a subsequence are omitted from ``groups`` but included in ``count``.
    """

    count: int
    groups: list[_Group]

    @classmethod
    def of(cls, words: Sequence[str]) -> "Subsequences":
        """Group words by length, adding start and end markers that count as characters."""
        chars = code_points("".join(f"<{word}>" for word in words))
        sizes = np.array([len(word) + 2 for word in words], int)
        offsets, groups = lengths_to_offsets(sizes), []
        for size in np.unique(sizes[sizes >= LENGTH]).tolist():
            word_indices = np.flatnonzero(sizes == size)
            cells_per_word = max(
                size**2, comb(size, LENGTH) if size <= _LISTED_LETTERS else 0
            )
            batch_size = max(_GROUP_CELLS // cells_per_word, 1)
            for batch in np.split(
                word_indices, range(batch_size, len(word_indices), batch_size)
            ):
                columns = chars[np.arange(size)[:, None] + offsets[batch]]
                groups.append(
                    _Group(
                        batch, columns, np.sqrt(_subsequence_kernel(columns, columns))
                    )
                )
        return cls(len(words), groups)


def iter_word_blocks(words: Sequence[str]) -> Iterator[slice]:
    """Return slices that split ``words`` into blocks of about ``BLOCK_CHARACTERS`` characters."""
    block_ids = (
        lengths_to_offsets([len(word) + 2 for word in words])[:-1] // BLOCK_CHARACTERS
    )
    boundaries = [*np.flatnonzero(np.diff(block_ids, prepend=-1)), len(words)]
    return map(slice, boundaries, boundaries[1:])


def hash_character_ngrams(words: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
    """Return word indices and hashes for the distinct ``LENGTH``-grams of each word in a block."""
    chars = code_points("".join(f"<{word}>" for word in words)).astype(np.uint64)
    word_indices = np.repeat(
        np.arange(len(words), dtype=np.uint64), [len(w) + 2 for w in words]
    )
    starts = np.flatnonzero(word_indices[: 1 - LENGTH] == word_indices[LENGTH - 1 :])
    keys = word_indices[starts] << _CODE_BITS
    for offset in range(LENGTH):
        keys ^= mix64(chars[starts + offset] * LENGTH + offset) >> (64 - _CODE_BITS)
    return np.divmod(np.unique(keys).view(np.int64), 1 << _CODE_BITS)


class _Trie:
    """Maps subsequences of the indexed words to codes starting at 1, and all others to 0."""

    def __init__(self, groups: list[_Group]):
        self._alphabet = np.unique(
            np.concatenate([[0], *(x.letters.ravel() for x in groups)])
        )
        self._edges = []
        char_ids = [self._spell(group) for group in groups]
        nodes = [np.ones((1, 1), np.int32)] * len(groups)
        for depth in range(LENGTH):
            keys = [
                _extend_subsequences(x * len(self._alphabet), y, depth)
                for x, y in zip(nodes, char_ids)
            ]
            self._edges.append(np.unique(np.concatenate([[0], *map(np.ravel, keys)])))
            nodes = [np.searchsorted(self._edges[-1], key) for key in keys]
        self.size = len(self._edges[-1])

    def __getstate__(self) -> dict:
        return {name: value for name, value in vars(self).items() if name != "_tables"}

    @cached_property
    def _tables(self) -> list[np.ndarray]:
        """Per-depth transition tables, (node, character) to child. Rebuilt rather than pickled."""
        tables = []
        for n_parents, edges in zip([2, *map(len, self._edges)], self._edges):
            tables.append(np.zeros(n_parents * len(self._alphabet), np.int32))
            tables[-1][edges] = np.arange(len(edges))
        return tables

    def _spell(self, group: _Group) -> np.ndarray:
        char_ids = np.searchsorted(self._alphabet, group.letters, "right") - 1
        return np.where(self._alphabet[char_ids] == group.letters, char_ids, 0).astype(
            np.int32
        )

    def codes(self, group: _Group) -> np.ndarray:
        """Return the subsequence code for each combination of positions (row) and word (column)."""
        char_ids = self._spell(group)
        nodes = np.ones((1, 1), np.int32)
        for depth, table in enumerate(self._tables):
            nodes = table.take(
                _extend_subsequences(nodes * len(self._alphabet), char_ids, depth)
            )
        return nodes


class _Index(NamedTuple):
    """A trie over the ``listed`` words, plus the longer ``unlisted`` ones that exceed its limits."""

    trie: _Trie
    listed: list[_Group]
    unlisted: list[_Group]

    @classmethod
    def of(cls, groups: list[_Group]) -> "_Index":
        indexed_groups, alphabet, n_nodes = [], set(), 0
        for group in groups:
            size = len(group.letters)
            alphabet.update(group.letters.ravel().tolist())
            n_nodes += comb(size - 1, LENGTH - 1) * len(group.words)
            if (
                size > _LISTED_LETTERS
                or n_nodes * max(len(alphabet), size) > _TRIE_CELLS
            ):
                break
            indexed_groups.append(group)
        return cls(_Trie(indexed_groups), indexed_groups, groups[len(indexed_groups) :])

    def beyond_trie(self, group: _Group) -> list[_Group]:
        """Return the groups whose kernel with ``group`` requires dynamic programming."""
        return self.unlisted + (
            self.listed if len(group.letters) > _LISTED_LETTERS else []
        )


class WeightedWordSum(NamedTuple):
    """A weighted sum of words, stored as one coefficient per word and one weight per trie code."""

    landmarks: _Index
    coefficients: np.ndarray
    weights: np.ndarray

    def kernel(self, words: Sequence[str]) -> np.ndarray:
        """Compute the kernel between each word and the weighted sum."""
        inverse, words = pd.factorize(np.asarray(words, object))
        sums = np.zeros(len(words))
        for group in Subsequences.of(words).groups:
            if len(group.letters) <= _LISTED_LETTERS:
                weights = self.weights.take(self.landmarks.trie.codes(group))
                sums[group.words] = (
                    _decay_weights(len(group.letters)) @ weights / group.norms
                )
            for landmark_group in self.landmarks.beyond_trie(group):
                sums[group.words] += (
                    group.kernel(landmark_group)
                    @ self.coefficients[landmark_group.words]
                )
        return sums[inverse]


class LandmarkIndex:
    """An inverted index from subsequences to a small set of landmark words, for bulk comparison."""

    def __init__(self, words: Sequence[str]):
        self._own = Subsequences.of(words)
        self._index = _Index.of(self._own.groups)
        keys = [np.zeros(0, int)]
        contributions = [np.zeros(0)]
        for group in self._index.listed:
            columns, codes, weights = self._occurrences(group)
            keys.append(codes.astype(int) << 32 | group.words[columns])
            contributions.append(weights)
        keys, inverse = np.unique(np.concatenate(keys), return_inverse=True)
        self._codes = keys >> 32
        self._words = keys & 0xFFFFFFFF
        self._weights = np.bincount(inverse, np.concatenate(contributions))
        self._sizes = np.bincount(self._codes, minlength=self._index.trie.size)
        self._starts = lengths_to_offsets(self._sizes)

    def _occurrences(self, group: _Group) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the column, code and normalised weight of each occurrence found in the trie."""
        codes = self._index.trie.codes(group).ravel()
        matched = np.flatnonzero(codes != 0)
        rows, columns = np.divmod(matched, len(group.words))
        return (
            columns,
            codes[matched],
            _decay_weights(len(group.letters))[rows] / group.norms[columns],
        )

    def kernel(self, queries: Subsequences) -> np.ndarray:
        """Compute the kernel matrix between query words (rows) and landmarks (columns)."""
        n_landmarks = self._own.count
        kernel_matrix = np.zeros((queries.count, n_landmarks))
        for group in queries.groups:
            if len(group.letters) <= _LISTED_LETTERS:
                columns, codes, weights = self._occurrences(group)
                sizes = self._sizes[codes]
                entries = concat_ranges(self._starts[codes], sizes)
                flat_indices = (
                    np.repeat(columns * n_landmarks, sizes) + self._words[entries]
                )
                products = np.repeat(weights, sizes) * self._weights[entries]
                sums = np.bincount(
                    flat_indices, products, len(group.words) * n_landmarks
                )
                kernel_matrix[group.words] = sums.reshape(len(group.words), n_landmarks)
            for landmark_group in self._index.beyond_trie(group):
                kernel_matrix[np.ix_(group.words, landmark_group.words)] = group.kernel(
                    landmark_group
                )
        return kernel_matrix

    def whitening(self) -> np.ndarray:
        """Return the Nystroem whitening matrix.

        It maps landmark kernel values to features whose dot products approximate the kernel.
        """
        eigenvalues, eigenvectors = np.linalg.eigh(self.kernel(self._own))
        above_threshold = eigenvalues > _MIN_EIGENVALUE
        return eigenvectors[:, above_threshold] / np.sqrt(eigenvalues[above_threshold])

    def blend(self, coefficients: np.ndarray) -> WeightedWordSum:
        """Return the linear combination of the landmarks with the given coefficients."""
        contributions = self._weights * coefficients[self._words]
        return WeightedWordSum(
            self._index,
            coefficients,
            np.bincount(self._codes, contributions, len(self._sizes)),
        )
