"""Hashes of words."""

from __future__ import annotations

import numpy as np
import xxhash


def word_hashes(words: list[bytes]) -> np.ndarray:
    """64-bit hashes, the same in every process."""
    return np.frombuffer(b"".join(map(xxhash.xxh3_64_digest, words)), ">u8").astype(np.uint64)
