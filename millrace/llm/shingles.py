"""The word shingles of texts as sorted 64-bit hashes, and the small sketches that stand in for them."""

from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa

from millrace.llm.common.arrays import (
    byte_view,
    matrix_rows,
    mix64,
    lengths_to_offsets,
    ragged_range,
    segment_sums,
    text_slices,
)

SKETCH_SCHEMA = "n_shingles bigint, fingerprint struct<low bigint, high bigint>, halves array<int>, parity array<bigint>"

_PARITY_BITS = 1024
_LANE_BYTES = 8
_SLICE_BYTES = 1 << 19
_STEP = np.uint64(0x9E3779B97F4A7C15)


@dataclass(frozen=True)
class Similarity:
    """When two texts are near duplicates, and how hard to look for such pairs.

    Texts are linked if their sets of ``shingle_words``-word shingles share ``percent`` of their union. A sketch has
    two collections of ``collection_size`` half keys, each made of ``hashes_per_half`` minhashes. Every half of the
    first collection forms a table key with every half of the second. By default 36 minhashes so fill 81 tables, for
    which plain banding would need 324.
    """

    shingle_words: int = 5
    percent: int = 75
    collection_size: int = 9
    hashes_per_half: int = 2
    seed: int = 0

    def chance_of_meeting(self, jaccard: float) -> float:
        """How likely two texts of this similarity share a table key: by default 0.9988 at 0.75, and 0.9998 at 0.8."""
        return (1 - (1 - jaccard**self.hashes_per_half) ** self.collection_size) ** 2

    def allows(self, difference, total):
        """Whether sets of ``total`` shingles, ``difference`` of them unshared, are linked. Takes columns or arrays."""
        return difference * (100 + self.percent) <= total * (100 - self.percent)

    def links(self, first: np.ndarray, second: np.ndarray) -> bool:
        """Whether two full, non-empty sets are linked."""
        shared = np.count_nonzero(
            second.take(np.searchsorted(second, first), mode="clip") == first
        )
        total = len(first) + len(second)
        return bool(self.allows(total - 2 * shared, total))

    def sets(self, texts: pa.Array) -> list[np.ndarray]:
        """Each text's set. With too few words it is their one sequence, and without any it is empty."""
        sets = []
        for part in text_slices(texts, _SLICE_BYTES):
            shingles, offsets = _build_shingle_sets(part, self.shingle_words)
            sets += np.split(shingles, offsets[1:-1])
        return sets

    def sketches(self, texts: pa.Array) -> pa.StructArray:
        """Each text's `SKETCH`.

        The fingerprint names the set. Bit ``i`` of the parity tells whether an odd number of shingles fall into cell
        ``i``, so two sets differ in at least as many shingles as their parities differ in bits.
        """
        return pa.concat_arrays(
            [self._sketches(part) for part in text_slices(texts, _SLICE_BYTES)]
        )

    def _sketches(self, texts: pa.Array) -> pa.StructArray:
        shingles, offsets = _build_shingle_sets(texts, self.shingle_words)
        sizes = np.diff(offsets)
        sums = [
            segment_sums(hashes.view(np.int64), offsets)
            for hashes in (shingles, mix64(shingles))
        ]
        cells = np.repeat(np.arange(len(texts)) * _PARITY_BITS, sizes) + (
            shingles.view(np.int64) & (_PARITY_BITS - 1)
        )
        odd = (
            np.bincount(cells, minlength=len(texts) * _PARITY_BITS).astype(np.uint8) & 1
        )
        sketch = {
            "n_shingles": sizes,
            "fingerprint": pa.StructArray.from_arrays(sums, ["low", "high"]),
            "halves": matrix_rows(self._halves(shingles, offsets)),
            "parity": matrix_rows(
                np.packbits(odd).view(np.int64).reshape(len(texts), -1)
            ),
        }
        return pa.record_batch(sketch).to_struct_array()

    def _halves(self, shingles: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        shape = (2 * self.collection_size, self.hashes_per_half)
        multipliers = (
            np.random.default_rng(self.seed).integers(
                1 << 32, size=shape, dtype=np.uint32
            )
            | 1
        )
        filled = np.diff(offsets) > 0
        values = (shingles >> np.uint64(32)).astype(np.uint32)
        starts = offsets[:-1][filled]
        keys = np.zeros((len(multipliers), len(starts)), np.uint64)
        for column in multipliers.T:
            keys = mix64(
                keys
                + np.stack(
                    [
                        np.minimum.reduceat(values * multiplier, starts)
                        for multiplier in column
                    ]
                )
            )
        halves = np.zeros((len(filled), len(multipliers)), np.int32)
        halves[filled] = keys.T.astype(np.int32)
        return halves


def _build_shingle_sets(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """The sorted distinct shingle hashes of all texts end to end, and the offsets between the texts."""
    words, word_offsets = _hash_words(texts)
    n_words = np.diff(word_offsets)
    # Zeros after each text keep its shingles from reaching into the next, and complete the only shingle of a short one.
    padded = np.insert(words, np.repeat(word_offsets[1:], width), 0)
    windows = np.zeros(len(padded) - width + 1, np.uint64)
    for place in range(width):
        windows = windows * _STEP + padded[place : place + len(windows)]
    counts = np.maximum(n_words - width + 1, n_words > 0)
    shingles = mix64(
        windows[ragged_range(word_offsets[:-1] + width * np.arange(len(texts)), counts)]
    )

    offsets = lengths_to_offsets(counts)
    for start, stop in pairwise(offsets.tolist()):
        shingles[start:stop].sort()
    is_new = np.ones(len(shingles) + 1, bool)
    is_new[1:-1] = shingles[1:] != shingles[:-1]
    is_new[offsets] = True
    distinct = np.flatnonzero(is_new[:-1])
    return shingles[distinct], np.searchsorted(distinct, offsets)


def _hash_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """A hash per run of anything but ASCII white space, with A to Z in lower case, and the offsets between texts."""
    data, offsets = byte_view(texts)
    in_word = (data != 0x20) & ((data < 0x09) | (data > 0x0D))
    continues = np.zeros(len(data) + 1, bool)
    continues[1:-1] = in_word[1:] & in_word[:-1]
    continues[offsets] = False
    starts = np.flatnonzero(in_word & ~continues[:-1])
    ends = np.flatnonzero(in_word & ~continues[1:]) + 1

    # A word is read in lanes of eight bytes. Each is scrambled with the bytes left from there, and they are summed.
    lowered = data.tobytes().lower() + bytes(_LANE_BYTES)
    lane_at = np.ndarray(len(data), "<u8", lowered, strides=(1,))
    n_lanes = (ends - starts + _LANE_BYTES - 1) // _LANE_BYTES
    places = np.repeat(starts, n_lanes) + _LANE_BYTES * ragged_range(0, n_lanes)
    left = (np.repeat(ends, n_lanes) - places).view(np.uint64)
    lanes = lane_at[places] << (8 * (_LANE_BYTES - np.minimum(left, _LANE_BYTES)))
    totals = np.append(np.uint64(0), np.cumsum(mix64(mix64(lanes) + left)))
    return np.diff(totals[lengths_to_offsets(n_lanes)]), np.searchsorted(
        starts, offsets
    )
