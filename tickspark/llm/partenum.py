"""PartEnum signatures (Arasu, Ganti and Kaushik, "Efficient Exact Set-Similarity Joins", 2006).

Sets are grouped into bands by size. Within a band, the feature space is hashed into partitions,
and each partition into three parts. Every pair of parts in a partition gives a signature: a
digest of the set's features in those two parts. Two sets that differ in at most one feature of a
partition agree on one of its signatures. A band has enough partitions that two similar sets cannot
differ twice in each, so they are guaranteed to share a signature.

Signatures of empty parts are omitted, as unrelated sets would collide on them. Each set therefore
has a `slack`: the number of differences it can tolerate while keeping at least one of its signatures
intact, minus the maximum Hamming distance to a similar set. In the rare case that the slack is
negative, the set also gets its band's catch-all signature.
"""

import math
from collections.abc import Iterator
from fractions import Fraction

import numpy as np

from tickspark.llm.shingles import mix_bits

# The low bits of a signature are its slot: the band's partition count plus the partition index.
SLOT_BITS = 24
SLOT_MASK = 2**SLOT_BITS - 1

_PARTS = 3
_CHOICES = np.array([[0, 1], [0, 2], [1, 2]])
_FEWEST_PARTITIONS = 32
_MOST_PARTITIONS = 2 ** (SLOT_BITS - 1)
# Differences per partition between a band's largest set and a similar set; it takes 2 to change all of a partition's signatures.
_LOAD = Fraction(3, 2)


class PartEnum:
    """Signature scheme for Jaccard similarities of at least `threshold`, which must be between 0 and 1."""

    def __init__(self, threshold: Fraction):
        self._threshold = threshold
        # Maximum Hamming distance between similar sets, per feature of the smaller set.
        self._differences = (1 - threshold) / threshold
        self._features_per_partition = _LOAD / self._differences

    def signatures(self, features: np.ndarray) -> Iterator[tuple[np.ndarray, int]]:
        """Yield a set's signatures and slack for its own band and each lower band that may contain a similar set."""
        size = len(features)
        n_partitions = self._band(math.ceil(size * self._threshold))
        own_band = self._band(size)
        while n_partitions <= own_band:
            smaller_size = (
                size
                if n_partitions == own_band
                else math.floor(n_partitions * self._features_per_partition)
            )
            yield _band_signatures(
                features, n_partitions, math.floor(smaller_size * self._differences)
            )
            n_partitions *= 2

    def _band(self, size: int) -> int:
        """Return the band for a set size, identified by its partition count (a power of two)."""
        min_partitions = max(
            _FEWEST_PARTITIONS, math.ceil(size / self._features_per_partition)
        )
        return min(1 << (min_partitions - 1).bit_length(), _MOST_PARTITIONS)


def _band_signatures(
    features: np.ndarray, n_partitions: int, max_distance: int
) -> tuple[np.ndarray, int]:
    part_ids = (features % np.uint64(n_partitions * _PARTS)).astype(np.intp)
    sums = np.zeros(n_partitions * _PARTS, np.uint64)
    is_nonempty = np.zeros(n_partitions * _PARTS, bool)
    np.add.at(sums, part_ids, mix_bits(features))
    is_nonempty[part_ids] = True
    sums = sums.reshape(_PARTS, -1)
    is_nonempty = is_nonempty.reshape(_PARTS, -1)

    digests = mix_bits(
        sums[_CHOICES].sum(axis=1) + np.arange(len(_CHOICES), dtype=np.uint64)[:, None]
    )
    slots = np.arange(n_partitions, 2 * n_partitions, dtype=np.uint64)
    signatures = (digests << np.uint64(SLOT_BITS) | slots)[
        is_nonempty[_CHOICES].any(axis=1)
    ]
    slack = int(np.minimum(is_nonempty.sum(axis=0), 2).sum()) - max_distance - 1
    if slack < 0:
        signatures = np.append(signatures, slots[:1])
    return signatures.view(np.int64), slack
