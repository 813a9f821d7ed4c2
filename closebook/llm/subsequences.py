"""The subsequence string kernel (Lodhi et al., 2002) between words and a fixed set of landmark words."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cache
from itertools import combinations

import numpy as np

from closebook.llm.arrays import changes

# Sentinel code points added around each word, so that its subsequences capture the word boundaries.
WORD_START, WORD_END = 2, 3
CODE_POINT_BITS = 21
WORD_BATCH_SIZE = 512


@dataclass(frozen=True)
class SubsequenceKernel:
    """Measures word similarity by shared subsequences of `order` characters, allowing gaps.

    Each skipped character multiplies an occurrence's weight by `decay`. The kernel is normalised so that
    self-similarity is 1, then raised to the power `degree` to suppress weak similarities.
    """

    order: int = 2
    decay: float = 0.6
    degree: int = 4

    def __post_init__(self) -> None:
        if not 1 <= self.order <= 3:
            raise ValueError("order must be 1, 2 or 3")

    def vectors(
        self, words: Sequence[str]
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
        """Yield word indices and sparse unit vectors (row, subsequence, value) per batch of equal-length words."""
        padded = np.array(words, str)
        lengths = np.strings.str_len(padded)
        code_points = padded[:, None].view(np.uint32)
        for length in np.unique(lengths[lengths > 0]).tolist():
            positions = _get_subsequence_indices(length + 2, self.order)
            weights = (
                self.decay ** (positions[:, -1] - positions[:, 0] + 1 - self.order)
            ).astype(np.float32)
            same_length_idx = np.flatnonzero(lengths == length)
            for word_idx in np.split(
                same_length_idx,
                range(WORD_BATCH_SIZE, len(same_length_idx), WORD_BATCH_SIZE),
            ):
                delimited = np.full((len(word_idx), length + 2), WORD_END, np.int64)
                delimited[:, 0], delimited[:, 1:-1] = (
                    WORD_START,
                    code_points[word_idx, :length],
                )
                codes = sum(
                    (delimited << CODE_POINT_BITS * k)[:, positions[:, k]]
                    for k in range(self.order)
                )
                order = np.argsort(codes, axis=1)
                codes = np.take_along_axis(codes, order, axis=1).ravel()
                is_run_start = changes(codes)
                is_run_start[:: len(positions)] = True
                run_starts = np.flatnonzero(is_run_start)
                rows = run_starts // len(positions)
                values = np.add.reduceat(weights[order].ravel(), run_starts)
                yield word_idx, rows, codes[run_starts], values / np.sqrt(
                    np.bincount(rows, values * values)
                )[rows]


class Landmarks:
    """Reference words for a Nyström approximation of the kernel."""

    def __init__(self, kernel: SubsequenceKernel, words: Sequence[str]) -> None:
        self.kernel, self.words = kernel, list(words)
        vectors = list(kernel.vectors(words))
        # The last code is a sentinel for subsequences that do not occur in any landmark.
        self._codes = np.unique(
            np.concatenate(
                [[np.iinfo(np.int64).max], *(codes for _, _, codes, _ in vectors)]
            )
        )
        self._matrix = np.zeros((len(self._codes), len(words)), np.float32)
        for word_idx, rows, codes, values in vectors:
            self._matrix[np.searchsorted(self._codes, codes), word_idx[rows]] = values

    def likeness(self, words: Sequence[str]) -> np.ndarray:
        """Compute the kernel matrix between the words and the landmarks."""
        result = np.zeros((len(words), len(self.words)), np.float32)
        for word_idx, similarities in self._blocks(words):
            result[word_idx] = similarities
        return result

    def weighted_likeness(
        self, words: Sequence[str], weights: np.ndarray
    ) -> np.ndarray:
        """Compute `likeness(words) @ weights` without materializing the full kernel matrix."""
        result = np.zeros(len(words))
        for word_idx, similarities in self._blocks(words):
            result[word_idx] = similarities @ weights.astype(np.float32)
        return result

    def nystrom_map(self) -> np.ndarray:
        """Return the projection from landmark similarities to features whose dot products approximate the kernel."""
        eigenvalues, eigenvectors = np.linalg.eigh(
            self.likeness(self.words).astype(np.float64)
        )
        above_tolerance = eigenvalues > 1e-4
        return eigenvectors[:, above_tolerance] / np.sqrt(eigenvalues[above_tolerance])

    def _blocks(self, words: Sequence[str]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        for word_idx, rows, codes, values in self.kernel.vectors(words):
            columns = np.searchsorted(self._codes, codes)
            dense = np.zeros((len(word_idx), len(self._codes)), np.float32)
            dense[rows, np.where(self._codes[columns] == codes, columns, -1)] = values
            cosines = dense @ self._matrix
            similarities = cosines.copy()
            for _ in range(self.kernel.degree - 1):
                similarities *= cosines
            yield word_idx, similarities


@cache
def _get_subsequence_indices(length: int, order: int) -> np.ndarray:
    return np.array(list(combinations(range(length), order)))
