"""Word-shingle hashes of texts, computed with numpy inside a task.

Words are runs of characters other than space, tab, line feed, vertical tab, form feed and carriage
return; A-Z count as a-z, every other character counts as it is. All work is done on UTF-8 bytes, in
blocks of bounded size, so memory does not grow with the length of a text beyond eight bytes a word.
"""

from __future__ import annotations

import numpy as np
import xxhash

#: Bytes hashed at a time. A longer word is hashed by itself.
BLOCK = 1 << 16

_U = np.uint64
_random = np.random.Generator(np.random.PCG64(20240229))
_STEP = int(_random.integers(1 << 62, dtype=np.uint64)) * 8 + 5 & (1 << 64) - 1
_IS_SPACE = np.zeros(256, bool)
_IS_SPACE[[9, 10, 11, 12, 13, 32]] = True
_VALUES = _random.integers(1, 1 << 63, 256, dtype=np.uint64) * _U(2) + _U(1)
_VALUES[65:91] = _VALUES[97:123]
_VALUES[_IS_SPACE] = 0
_PLACES = _random.integers(1, 1 << 63, 64, dtype=np.uint64) * _U(2) + _U(1)


def _powers(step: int) -> np.ndarray:
    with np.errstate(over="ignore"):
        out = np.full(BLOCK + 1, step, _U)
        out[0] = 1
        return np.multiply.accumulate(out)


_UP, _DOWN = _powers(_STEP), _powers(pow(_STEP, -1, 1 << 64))


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit numbers one to one, so that all bits depend on all bits."""
    x = x ^ (x >> _U(30))
    x = x * _U(0xBF58476D1CE4E5B9)
    x = x ^ (x >> _U(27))
    x = x * _U(0x94D049BB133111EB)
    return x ^ (x >> _U(31))


def byte_run_hashes(block: np.ndarray, inside: np.ndarray, prefixes: tuple[int, ...] = ()) -> list[np.ndarray]:
    """Hashes of the runs of bytes that `inside` allows, and of their first bytes where they are longer.

    A run is read as a number with the byte values as digits in base _STEP, modulo 2^64. Running sums
    give all runs of the block, and all their beginnings, at once.
    """
    within = np.concatenate(([False], inside[block], [False]))
    edges = np.flatnonzero(within[1:] != within[:-1])
    starts, ends = edges[::2], edges[1::2]
    sums = np.zeros(len(block) + 1, _U)
    np.cumsum(_VALUES[block] * _UP[:len(block)], out=sums[1:])
    found = [mix((sums[ends] - sums[starts]) * _DOWN[starts])]
    for size in prefixes:
        longer = starts[ends - starts > size]
        found.append(mix((sums[longer + size] - sums[longer]) * _DOWN[longer] + _U(size)))
    return found


def _block_words(block: np.ndarray) -> np.ndarray:
    return byte_run_hashes(block, ~_IS_SPACE)[0]


def word_hashes(text: str | None) -> np.ndarray:
    """The 64-bit hash of each word of a text, in order; none for a null or blank text."""
    data = (text or "").encode("utf-8", "surrogatepass")
    codes = np.frombuffer(data, np.uint8)
    if len(codes) <= BLOCK:
        return _block_words(codes)
    found, at = [], 0
    while at < len(codes):
        end = min(at + BLOCK, len(codes))
        if end < len(codes):
            spaces = np.flatnonzero(_IS_SPACE[codes[at:end]])
            if len(spaces):
                end = at + int(spaces[-1]) + 1
            elif not _IS_SPACE[codes[end]]:
                while end < len(codes) and not (spaces := np.flatnonzero(_IS_SPACE[codes[end:end + BLOCK]])).size:
                    end += BLOCK
                end = min(end + (int(spaces[0]) if end < len(codes) else 0), len(codes))
                found.append(np.array([xxhash.xxh3_64_intdigest(data[at:end].lower())], _U))
                at = end
                continue
        found.append(_block_words(codes[at:end]))
        at = end
    return np.concatenate(found) if found else np.zeros(0, _U)


def shingle_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """A hash for each run of `size` words; of the whole sequence if it is shorter; none without words."""
    if not len(words):
        return words
    size = min(size, len(words))
    total = np.full(len(words) - size + 1, size, _U)
    for place in range(size):
        total += words[place:len(words) - size + 1 + place] * _PLACES[place]
    return mix(total)


def shingle_set(text: str | None, size: int) -> np.ndarray:
    """The sorted distinct shingle hashes of a text."""
    found = np.sort(shingle_hashes(word_hashes(text), size))
    return found[np.concatenate(([True], found[1:] != found[:-1]))] if len(found) else found
