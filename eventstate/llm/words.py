"""Words of many texts at once, as places in a buffer and 64-bit codes."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import xxhash

#: Bytes that are read at once when a batch of texts is cut into chunks; a longer text is a chunk of its own.
CHUNK_BYTES = 3 << 20
#: Bytes that are hashed at once.
BLOCK = 1 << 20

_LOWER = bytes(b + 32 if 65 <= b <= 90 else b for b in range(256))
_FACTOR = np.uint64(0x9E3779B97F4A7C15)
_powers: list[np.ndarray] = []


def chunks(texts: Sequence[str | None], most: int = CHUNK_BYTES) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Runs of texts as ``(index of the first, bytes, offset of each text)``.

    A to Z are in lower case; a line break stands between texts, and a NULL text is empty.
    """
    first, held, size = 0, [], 0
    for i, text in enumerate(texts):
        data = (text or "").encode()
        if held and size + len(data) > most:
            yield first, *_joined(held)
            first, held, size = i, [], 0
        held.append(data)
        size += len(data) + 1
    if held:
        yield first, *_joined(held)


def _joined(held: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    data = np.frombuffer(b"\n".join(held).translate(_LOWER), dtype=np.uint8)
    return data, np.cumsum([0, *(len(text) + 1 for text in held[:-1])])


def spans(data: np.ndarray, in_word: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of the longest runs of bytes ``b`` with ``in_word[b]``."""
    inside = np.zeros(len(data) + 2, dtype=bool)
    inside[1:-1] = in_word[data]
    edges = np.flatnonzero(inside[1:] != inside[:-1])
    return edges[::2], edges[1::2]


def mixed(codes: np.ndarray) -> np.ndarray:
    """Spreads every bit of 64-bit codes over all others."""
    codes = (codes ^ (codes >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    codes = (codes ^ (codes >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return codes ^ (codes >> np.uint64(31))


def word_codes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of the bytes of each span, the same in every task."""
    if not _powers:
        inverse = np.uint64(pow(int(_FACTOR), -1, 1 << 64))
        for factor in (_FACTOR, inverse):
            row = np.full(BLOCK + 1, factor)
            row[0] = 1
            _powers.append(np.multiply.accumulate(row))
        _powers.append(np.random.default_rng(11).integers(1, 1 << 63, 256, dtype=np.uint64))
    powers, inverses, values = _powers
    codes = np.empty(len(starts), dtype=np.uint64)
    at = 0
    while at < len(starts):
        begin = starts[at]
        to = int(np.searchsorted(ends, begin + BLOCK, side="right"))
        if to == at:  # one word longer than a block
            codes[at] = xxhash.xxh64_intdigest(data[begin : ends[at]].tobytes())
            at += 1
            continue
        part = data[begin : ends[to - 1]]
        sums = np.zeros(len(part) + 1, dtype=np.uint64)
        np.cumsum(values[part] * powers[: len(part)], out=sums[1:])
        first, last = starts[at:to] - begin, ends[at:to] - begin
        codes[at:to] = (sums[last] - sums[first]) * inverses[first]
        at = to
    return mixed(codes)
