"""Word shingling, min-max hash signatures, and a candidate pair filter with no false negatives."""

from __future__ import annotations

import struct
from collections.abc import Iterator
from itertools import islice

import numpy as np
import xxhash

# Minimum bits per shingle in a parity bitmap, and the bounds its total size is clamped to.
BITS_PER_SHINGLE = 4
MIN_BITS, MAX_BITS = 1 << 9, 1 << 16

SKETCH_SCHEMA = "struct<n_shingles: long, fingerprint: struct<low: long, high: long>, bands: array<long>, parity: binary>"

# All candidate pairs are returned as long as there are at most this many per member.
LISTED_LINKS = 2

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_SHINGLES_PER_STEP = 2048


class MinMaxHasher:
    """Min-max hashing (Ji et al., "Min-Max Hash for Jaccard Similarity", 2013).

    Each permutation yields two signature values, its minimum and its maximum, and each matches between
    two sets with probability equal to their Jaccard similarity. By default, 120 permutations give 40
    LSH bands of 6 values. The probability that two sets share no band is then about 5e-6 at similarity
    0.8, and 6e-9 at 0.85. A lower ``threshold_percent`` requires narrower bands.
    """

    def __init__(
        self,
        shingle_words: int = 5,
        threshold_percent: int = 80,
        num_permutations: int = 120,
        band_width: int = 6,
    ):
        if (
            shingle_words < 1
            or not 0 < threshold_percent <= 100
            or 2 * num_permutations % band_width
        ):
            raise ValueError(
                "Shingles need a word, the percentage must be in 1..100, and bands must be whole"
            )
        self.shingle_words = shingle_words
        self.percent = threshold_percent
        rng = np.random.RandomState(0)
        self._factors, self._shifts = (
            rng.randint(1 << 32, size=(2, num_permutations, 1), dtype=np.uint32) | 1
        )
        self._band_mixers = (
            rng.randint(1 << 64, size=2 * num_permutations, dtype=np.uint64).reshape(
                -1, band_width
            )
            | 1
        )

    def shingles(self, text: str) -> set[tuple[bytes, ...]]:
        """Return distinct word n-grams, split on ASCII whitespace with A-Z lowercased. Short texts yield one shingle."""
        words = text.encode().lower().split()
        return set(
            zip(
                *(
                    words[offset:]
                    for offset in range(min(self.shingle_words, len(words)))
                )
            )
        )

    def are_similar(self, left_text: str, right_text: str) -> bool:
        """Check whether the exact Jaccard similarity of the full shingle sets meets the threshold."""
        left = self.shingles(left_text)
        right = self.shingles(right_text)
        overlap = len(left & right)
        return overlap > 0 and 100 * overlap >= self.percent * (
            len(left) + len(right) - overlap
        )

    def hashes(self, text: str) -> np.ndarray:
        """Return the sorted, distinct 64-bit hashes of the text's shingles."""
        words = text.encode().lower().split()
        word_hashes = np.frombuffer(b"".join(map(xxhash.xxh3_64_digest, words)), "<u8")
        shingle_hashes = word_hashes
        for offset in range(1, min(self.shingle_words, len(words))):
            shingle_hashes = (shingle_hashes ^ (shingle_hashes >> 29))[
                :-1
            ] * _HASH_MULTIPLIER + word_hashes[offset:]
        shingle_hashes = np.sort(shingle_hashes)
        return np.concatenate(
            [
                shingle_hashes[:1],
                shingle_hashes[1:][shingle_hashes[1:] != shingle_hashes[:-1]],
            ]
        )

    def signature(self, hashes: np.ndarray) -> np.ndarray:
        """Return the minimum under each permutation, followed by the maximum under each."""
        values = (hashes >> 32).astype(np.uint32)
        min_hashes = np.uint32(0xFFFFFFFF)
        max_hashes = np.uint32(0)
        for start in range(0, len(values), _SHINGLES_PER_STEP):
            permuted = self._factors * values[start : start + _SHINGLES_PER_STEP]
            permuted += self._shifts
            min_hashes = np.minimum(min_hashes, permuted.min(axis=1))
            max_hashes = np.maximum(max_hashes, permuted.max(axis=1))
        return np.concatenate([min_hashes, max_hashes])

    def sketch(self, text: str) -> tuple:
        """Return the fields of ``SKETCH_SCHEMA``. For a text without words, only ``n_shingles`` is non-null."""
        hashes = self.hashes(text)
        if not len(hashes):
            return 0, None, None, None
        bands = (
            self.signature(hashes).reshape(self._band_mixers.shape) * self._band_mixers
        ).sum(axis=1)
        num_bits = min(
            max(1 << (BITS_PER_SHINGLE * len(hashes) - 1).bit_length(), MIN_BITS),
            MAX_BITS,
        )
        counts = np.bincount(hashes.view(np.int64) & (num_bits - 1), minlength=num_bits)
        parity = np.packbits(counts.astype(np.uint8) & 1)
        return (
            len(hashes),
            struct.unpack("<2q", xxhash.xxh3_128_digest(hashes)),
            bands.view(np.int64),
            parity.tobytes(),
        )

    def possible_links(
        self, members: list[dict], exhaustive: bool
    ) -> list[tuple[tuple[int, int], bool]]:
        """Return candidate pairs of nodes with different roots. Each member has ``node``, ``root`` and sketch fields.

        Each bit that differs between two parity bitmaps implies a shingle present in only one set (Sandes
        et al., "Bitmap Filter", 2020), so the filter has no false negatives and few false positives. If too
        many pairs pass, they are pruned to a spanning forest of the closest ones, unless ``exhaustive`` is set.
        Each pair is returned with a flag indicating whether this pruning was applied.
        """
        limit = None if exhaustive else LISTED_LINKS * len(members) + 1
        candidates = list(islice(self._links(members, exhaustive=True), limit))
        over_limit = len(candidates) == limit
        return [
            (pair, over_limit)
            for pair in set(
                self._links(members, exhaustive=False) if over_limit else candidates
            )
        ]

    def _links(
        self, members: list[dict], exhaustive: bool
    ) -> Iterator[tuple[int, int]]:
        """Yield candidate pairs by comparing bitmaps at each distinct width, XOR-folding wider ones down to it."""
        nodes, roots, sizes = (
            np.array([member[field] for member in members])
            for field in ("node", "root", "n_shingles")
        )
        bitmaps = [np.frombuffer(member["parity"], np.uint64) for member in members]
        widths = np.array([len(bitmap) for bitmap in bitmaps])
        for width in set(widths.tolist()):
            group = np.flatnonzero(
                (widths >= width)
                & (self.percent * sizes <= 100 * sizes[widths == width].max())
            )
            if (roots[group] != roots[group[0]]).any():
                folded = np.array(
                    [
                        np.bitwise_xor.reduce(bitmaps[index].reshape(-1, width))
                        for index in group
                    ]
                )
                for pair in self._close_pairs(
                    folded, sizes[group], roots[group], exhaustive
                ):
                    yield tuple(sorted(nodes[group[list(pair)]].tolist(), reverse=True))

    def _close_pairs(
        self,
        bitmaps: np.ndarray,
        sizes: np.ndarray,
        roots: np.ndarray,
        exhaustive: bool,
    ) -> Iterator[tuple[int, int]]:
        """Yield pairs that pass the bitmap filter using Prim's algorithm, visiting all members of a root together."""
        unvisited = np.ones(len(sizes), bool)
        distance = np.ones(len(sizes))
        nearest = np.full(len(sizes), -1)
        while unvisited.any():
            current = np.where(unvisited, distance, np.inf).argmin()
            if nearest[current] >= 0:
                yield nearest[current], current
            component = np.flatnonzero(roots == roots[current])
            unvisited[component] = False
            remaining = np.flatnonzero(unvisited)
            for member in component if len(remaining) else ():
                hamming = np.bitwise_count(bitmaps[remaining] ^ bitmaps[member]).sum(
                    axis=1, dtype=np.int64
                )
                size_sums = sizes[remaining] + sizes[member]
                is_candidate = (100 + self.percent) * hamming <= (
                    100 - self.percent
                ) * size_sums
                if exhaustive:
                    yield from ((member, other) for other in remaining[is_candidate])
                elif is_candidate.any():
                    is_closer = is_candidate & (
                        hamming / size_sums < distance[remaining]
                    )
                    distance[remaining[is_closer]], nearest[remaining[is_closer]] = (
                        hamming / size_sums
                    )[is_closer], member
