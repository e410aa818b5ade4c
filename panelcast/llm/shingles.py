"""Word shingles and b-bit MinHash signatures of texts, in batches of NumPy arrays."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import xxhash

LOWER = bytes(b + 32 if 65 <= b <= 90 else b for b in range(256))
MOST_CACHED = 1_000_000
PRIME = np.uint64(0x9E3779B97F4A7C15)


class WordHashes(dict):
    """64-bit hashes of words, remembered up to a bound."""

    def __missing__(self, word: bytes) -> int:
        if len(self) >= MOST_CACHED:
            self.clear()
        value = self[word] = xxhash.xxh3_64_intdigest(word)
        return value


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread each value's bits over the whole number."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def text_shingles(text: str | None, width: int, hashes: WordHashes) -> np.ndarray:
    """Sorted distinct hashes of every ``width`` consecutive words.

    A shorter text is one shingle; a text without words has none.
    """
    words = (text or "").encode("utf-8", "surrogatepass").translate(LOWER).split()
    if not words:
        return np.empty(0, np.uint64)
    values = np.fromiter(map(hashes.__getitem__, words), np.uint64, len(words))
    width = min(width, len(words))
    joined = np.full(len(words) - width + 1, width, np.uint64)
    for i in range(width):
        joined = mixed(joined * PRIME + values[i : i + len(joined)])
    return np.unique(joined)


def signatures(sets: list[np.ndarray], slots: int, seed: int = 1) -> np.ndarray:
    """One row per non-empty set: the low 16 bits of its smallest value under each hash."""
    numbers = np.random.default_rng(seed).integers(0, 2**63, (slots, 2), np.uint64)
    values = np.concatenate(sets)
    starts = np.cumsum([0] + [len(s) for s in sets[:-1]])
    out = np.empty((len(sets), slots), np.uint64)
    for slot, (factor, shift) in enumerate(numbers):
        out[:, slot] = np.minimum.reduceat(values * (factor | np.uint64(1)) + shift, starts)
    return mixed(out) & np.uint64(0xFFFF)


def chunk_keys(signature: np.ndarray, chunk: int) -> np.ndarray:
    """Keys that two signatures share if one of their chunks differs in one slot at most.

    Each chunk of ``chunk`` slots gives a key for every slot that may be wrong.
    """
    keys = []
    for start in range(0, signature.shape[1], chunk):
        for wrong in range(start, start + chunk):
            key = np.full(len(signature), wrong + 1, np.uint64)
            for slot in range(start, start + chunk):
                if slot != wrong:
                    key = mixed(key * PRIME + signature[:, slot])
            keys.append(key)
    return np.stack(keys, axis=1).view(np.int64)


def grouped(sets: Iterable[np.ndarray], most: int = 2_000_000) -> Iterator[list[np.ndarray]]:
    """Runs of sets with about ``most`` values, to bound memory."""
    run, size = [], 0
    for values in sets:
        run.append(values)
        size += len(values)
        if size >= most:
            yield run
            run, size = [], 0
    if run:
        yield run
