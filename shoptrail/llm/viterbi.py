"""Streaming Viterbi segmentation of text into pieces (Šrámek et al., 2007).

The search reads one character at a time. Its window holds the start boundaries of partial matches,
so its size is bounded by the length of the longest piece. Token ids are committed as soon as the
best paths to all those boundaries have converged.

``ViterbiSearch`` processes one stream of any length. ``BatchedViterbiSearch`` vectorises the same
algorithm over many short texts, with one lane per text.
"""

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pandas as pd

# Maximum text length per lane, since each path is stored as a bitmask with one bit per boundary.
LANE_CHARACTERS = 62
_CODE_POINT_BITS = 21
_NO_PIECE_SCORE = -(1 << 62)


class Piece(NamedTuple):
    """A piece's score and token ids. Integer scores keep ties independent of the start position."""

    score: int
    ids: tuple[int, ...]


class Vocabulary:
    """Pieces keyed by their text, with a fallback for out-of-vocabulary characters."""

    def __init__(self, pieces: dict[str, Piece], fallback: Callable[[str], Piece]):
        self.pieces, self.fallback = pieces, fallback
        self.beginnings = {text[:end] for text in pieces for end in range(1, len(text))}


@dataclass(slots=True, eq=False)
class _Boundary:
    """A lattice node between characters, with the last piece of the best path that ends there."""

    position: int
    score: int
    ids: tuple[int, ...]
    previous: "_Boundary | None"
    followers: list["_Boundary"]
    in_window: bool = True

    def leave_window(self) -> None:
        """Close this boundary to new pieces and prune the branch that leads only to it."""
        self.in_window = False
        boundary = self
        while not boundary.in_window and not boundary.followers:
            boundary.previous.followers.remove(boundary)
            boundary = boundary.previous


class ViterbiSearch:
    """Streaming search over one text. Ties go to the path with the longer last piece."""

    def __init__(self, vocabulary: Vocabulary):
        self._vocabulary = vocabulary
        self._committed = self._newest = _Boundary(0, 0, (), None, [])
        self.window: list[tuple[_Boundary, str]] = []

    @property
    def committed_characters(self) -> int:
        """Number of characters committed so far. Later ids depend only on the remaining text."""
        return self._committed.position

    def feed(self, characters: Iterable[str]) -> Iterator[int]:
        """Consume more text and yield each token id as soon as it is final."""
        for character in characters:
            matches = [(start, prefix + character) for start, prefix in self.window]
            matches.append((self._newest, character))
            self._newest = self._best_ending(matches)
            self.window = []
            for start, prefix in matches:
                if prefix in self._vocabulary.beginnings:
                    self.window.append((start, prefix))
                else:
                    start.leave_window()
            if not self._committed.in_window:
                yield from self._commit()

    def finish(self) -> Iterator[int]:
        """Mark the end of the input and yield the remaining token ids."""
        while self.window:
            self.window.pop()[0].leave_window()
        yield from self._commit()

    def _commit(self) -> Iterator[int]:
        while not self._committed.in_window and len(self._committed.followers) == 1:
            self._committed = self._committed.followers[0]
            self._committed.previous = None
            yield from self._committed.ids

    def _best_ending(self, matches: list[tuple[_Boundary, str]]) -> _Boundary:
        """Create the next boundary from the best-scoring (start boundary, text) candidate."""
        pieces, best = self._vocabulary.pieces, None
        for start, text in matches:
            piece = pieces.get(text) or (
                len(text) == 1 and self._vocabulary.fallback(text)
            )
            if piece and (best is None or start.score + piece.score > best[0]):
                best = start.score + piece.score, piece.ids, start
        boundary = _Boundary(self._newest.position + 1, *best, [])
        boundary.previous.followers.append(boundary)
        return boundary


class BatchedViterbiSearch:
    """Vectorised equivalent of ``ViterbiSearch`` for texts of up to ``LANE_CHARACTERS`` characters.

    Matches are trie nodes. Node 0 is the root and also represents a character not in the trie.
    """

    def __init__(self, vocabulary: Vocabulary):
        prefixes = ["", *sorted(vocabulary.beginnings | vocabulary.pieces.keys())]
        node_ids = {prefix: index for index, prefix in enumerate(prefixes)}
        edges = [
            node_ids[text[:-1]] << _CODE_POINT_BITS | ord(text[-1])
            for text in prefixes[1:]
        ]
        self._edges = pd.Index(edges)
        self._extends = np.array([text in vocabulary.beginnings for text in prefixes])

        # The low six bits of a gain hold the piece's length, which breaks ties.
        unk_gain = vocabulary.fallback("?").score << 6 | 1
        self._gains = np.array(
            [unk_gain if len(text) <= 1 else _NO_PIECE_SCORE for text in prefixes]
        )
        self._ids = np.full(len(prefixes), -1, np.int32)
        for text, piece in vocabulary.pieces.items():
            self._gains[node_ids[text]] = piece.score << 6 | len(text)
            self._ids[node_ids[text]] = piece.ids[0]

    def commits(
        self, characters: np.ndarray, offsets: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the last-character indices and token ids of pieces as they become final.

        The input is the texts' concatenated code points. Out-of-vocabulary characters get id -1.
        """
        order = np.argsort(-np.diff(offsets), kind="stable")
        starts = offsets[order]
        lengths = np.diff(offsets)[order]
        last_ids = np.empty(len(characters), np.int32)
        # Per lane: the best path to the latest boundary, and the boundaries committed so far.
        latest_score, latest_path, committed = np.zeros((3, len(order)), np.int64)
        # Per partial match: its lane, its trie node and the best path to its start boundary.
        lanes, nodes, scores, paths = np.zeros((4, 0), np.int64)
        for step in range(lengths.max(initial=0)):
            active = np.flatnonzero(lengths > step)
            lanes = np.concatenate([active, lanes])
            nodes = np.concatenate([np.zeros_like(active), nodes])
            scores = np.concatenate([latest_score[: len(active)], scores])
            paths = np.concatenate([latest_path[: len(active)], paths])
            current_chars = characters[starts[active] + step][lanes]
            nodes = (
                self._edges.get_indexer(nodes << _CODE_POINT_BITS | current_chars) + 1
            )

            totals = scores + self._gains[nodes]
            totals[len(active) :][nodes[len(active) :] == 0] = _NO_PIECE_SCORE
            best = totals[: len(active)].copy()
            np.maximum.at(best, lanes, totals)
            best_matches = np.flatnonzero(totals == best[lanes])
            latest_score = best & -64
            latest_path[lanes[best_matches]] = paths[best_matches] | 1 << step
            last_ids[starts[lanes[best_matches]] + step] = self._ids[
                nodes[best_matches]
            ]

            extendable = np.flatnonzero(
                self._extends[nodes] & (lanes < np.sum(lengths > step + 1))
            )
            lanes, nodes, scores, paths = (
                x[extendable] for x in (lanes, nodes, scores, paths)
            )
            converged = latest_path[: len(active)].copy()
            np.bitwise_and.at(converged, lanes, paths)
            pending = converged & ~committed[: len(active)]
            committed = converged
            while len(active := active[pending != 0]):
                pending = pending[pending != 0]
                ends = starts[active] + np.bitwise_count((pending - 1) & ~pending)
                yield ends, last_ids[ends]
                pending &= pending - 1
