"""Word shingles as 64-bit hashes, computed on a text's bytes without allocating an object per word."""

import numpy as np
import xxhash

_NORMALIZATION_TABLE = bytes.maketrans(b"\t\n\v\f\r", b"     ").lower()
_ODD_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_HALF_BITS = np.uint64(32)

# Each word is read as this many 8-byte lanes; the few longer words are hashed individually.
_LANES = 3
_LANE_STARTS = 8 * np.arange(_LANES)[:, None]
_MAX_SHORT_WORD_BYTES = 8 * _LANES
# Bit masks that select a word's bytes, indexed by lane and word length.
_LANE_MASKS = np.array([256**size - 1 for size in range(9)], np.uint64)[
    np.clip(np.arange(_MAX_SHORT_WORD_BYTES + 1) - _LANE_STARTS, 0, 8)
]


def shingle_set(text: str, width: int) -> np.ndarray:
    """Return sorted 64-bit hashes of the distinct `width`-word shingles. A shorter text forms a single shingle."""
    hashes = word_hashes(text)
    n_shingles = max(len(hashes) - width + 1, 1)
    shingles = hashes[:n_shingles]
    for offset in range(1, min(width, len(hashes))):
        shingles = mix_bits(shingles) + hashes[offset : offset + n_shingles]
    shingles = np.sort(shingles)
    return np.concatenate([shingles[:1], shingles[1:][shingles[1:] != shingles[:-1]]])


def word_hashes(text: str) -> np.ndarray:
    """Return one hash per word, in order. Words are split on ASCII whitespace, and only A-Z are lowercased."""
    content = (
        b" "
        + text.encode().translate(_NORMALIZATION_TABLE)
        + b" " * _MAX_SHORT_WORD_BYTES
    )
    is_space = np.frombuffer(content, np.uint8) == ord(" ")
    boundaries = (is_space[1:] != is_space[:-1]).nonzero()[0] + 1
    starts, ends = boundaries[::2], boundaries[1::2]
    lengths = ends - starts

    uint64_view = np.ndarray(len(content) - 7, "<u8", content, strides=1)
    hashes = mix_bits(lengths.view(np.uint64))
    for lane in uint64_view[starts + _LANE_STARTS] & _LANE_MASKS.take(
        lengths, axis=1, mode="clip"
    ):
        # Mix twice: after one round, a change in a lane's last byte affects so few bits that the next lane could cancel it.
        hashes = mix_bits(mix_bits(hashes + lane))
    for index in (lengths > _MAX_SHORT_WORD_BYTES).nonzero()[0]:
        hashes[index] = xxhash.xxh3_64_intdigest(content[starts[index] : ends[index]])
    return hashes


def mix_bits(values: np.ndarray) -> np.ndarray:
    """Apply a bijective bit mixer to unsigned 64-bit integers."""
    values = values * _ODD_MULTIPLIER
    values ^= values >> _HALF_BITS
    return values
