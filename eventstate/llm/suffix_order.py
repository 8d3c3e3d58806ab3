"""Sorting all suffixes of a text by induction, with queues that can live on disk.

A suffix is small (S) if it is less than the one a symbol later, else large (L);
an S suffix after an L suffix is a seed.  The seeds are sorted first, by
naming the pieces of text between them and sorting the text of names in the same way,
recursively.  One scan over the symbols upwards then puts every L suffix in order, and one
downwards every S suffix: each suffix met puts the one before it at the end of the queue of
its first symbol.  Suffixes so leave the queues in order without being compared.

All queues share one array with a stretch for each symbol, where L suffixes fill up
from the front and S suffixes from the back; full queues are the sorted order.
Bytes have few symbols and long queues, so they move in whole arrays; names, which
are many, move one by one.
"""

from __future__ import annotations

from collections.abc import Sequence
from tempfile import TemporaryFile

import numpy as np

#: Suffixes whose queues stay in memory; more go to a temporary file.
HELD = 4_000_000


def _queues(size: int, held: int) -> np.ndarray:
    """Empty places (-1) for ``size`` suffixes."""
    if size <= held:
        return np.full(size, -1, dtype=np.int64)
    with TemporaryFile() as file:
        places = np.memmap(file, dtype=np.int64, shape=(size,), mode="w+")
    places[:] = -1
    return places


def _seeds(symbols: np.ndarray) -> np.ndarray:
    """Positions of S suffixes that follow an L suffix, in text order."""
    rises = np.append(np.diff(symbols.astype(np.int64)), -1)
    # Within a run of one symbol, the change after the run decides.
    change = np.where(rises != 0, np.arange(len(rises)), len(rises) - 1)
    small = rises[np.minimum.accumulate(change[::-1])[::-1]] > 0
    return np.flatnonzero(small[1:] & ~small[:-1]) + 1


def _sorted_seeds(text: Sequence[int], symbols: np.ndarray, held: int) -> np.ndarray:
    seeds = _seeds(symbols)
    if len(seeds) < 2:
        return seeds
    # Numbers with the highest byte first compare like their symbols.
    packed, width = (text, 1) if isinstance(text, bytes) else (symbols.astype(">u4").tobytes(), 4)
    # A piece runs up to the next seed's symbol; where one piece begins another, it is the greater.
    end, places = b"\xff" * width, (seeds * width).tolist()
    pieces = [packed[a : b + width] + end for a, b in zip(places, places[1:])]
    pieces.append(packed[places[-1] :])
    names = {piece: name for name, piece in enumerate(sorted(set(pieces)))}
    named = tuple(map(names.__getitem__, pieces))
    del pieces
    return seeds[np.argsort(named) if len(names) == len(seeds) else suffix_order(named, held)]


def suffix_order(text: bytes | tuple[int, ...], held: int = HELD) -> np.ndarray:
    """Start positions of all suffixes in ascending order.

    A suffix that is the beginning of another comes before it.  Bytes must be
    below 0xFF, which UTF-8 never holds; other symbols are small whole numbers from 0 on.
    """
    places = _queues(len(text), held)
    if not len(text):
        return places
    symbols = np.frombuffer(text, dtype=np.uint8) if isinstance(text, bytes) else np.array(text, dtype=np.int64)
    ends = np.cumsum(np.bincount(symbols))
    seeds = _sorted_seeds(text, symbols, held)
    induce = _induce_arrays if isinstance(text, bytes) else _induce_singly
    induce(text, symbols, seeds, places, [0, *ends[:-1].tolist()], ends.tolist())
    return places


def _put(places: np.ndarray, edges: list[int], symbols: np.ndarray, suffixes: np.ndarray, *, front: bool) -> None:
    """Appends each suffix to its symbol's queue; ``edges`` holds where the queues stop."""
    suffixes = suffixes[np.argsort(symbols, kind="stable")]
    counts, at = np.bincount(symbols), 0
    for symbol in np.flatnonzero(counts).tolist():
        count, edge = int(counts[symbol]), edges[symbol]
        part = suffixes[at : at + count]
        at += count
        if front:
            places[edge : edge + count] = part
            edges[symbol] = edge + count
        else:
            places[edge - count : edge] = part[::-1]
            edges[symbol] = edge - count


def _induce_arrays(
    text: bytes, symbols: np.ndarray, seeds: np.ndarray, places: np.ndarray, starts: list[int], ends: list[int]
) -> None:
    present = np.unique(symbols).tolist()
    front, back = list(starts), list(ends)
    _put(places, back, symbols[seeds[::-1]], seeds[::-1], front=False)
    _put(places, front, symbols[-1:], np.array([len(text) - 1]), front=True)
    for symbol in present:
        done = starts[symbol]
        while done < front[symbol]:  # suffixes of the same symbol join the queue meanwhile
            wave, done = places[done : front[symbol]], front[symbol]
            wave = wave[wave > 0] - 1
            wave = wave[symbols[wave] >= symbol]
            _put(places, front, symbols[wave], wave, front=True)
        wave = places[back[symbol] : ends[symbol]] - 1
        _put(places, front, symbols[wave], wave, front=True)
    back = list(ends)
    for symbol in reversed(present):
        done = ends[symbol]
        while done > back[symbol]:
            wave, done = places[back[symbol] : done][::-1], back[symbol]
            wave = wave[wave > 0] - 1
            wave = wave[symbols[wave] <= symbol]
            _put(places, back, symbols[wave], wave, front=False)
        wave = places[starts[symbol] : front[symbol]][::-1]
        wave = wave[wave > 0] - 1
        wave = wave[symbols[wave] < symbol]
        _put(places, back, symbols[wave], wave, front=False)


def _induce_singly(
    text: tuple[int, ...], symbols: np.ndarray, seeds: np.ndarray, places: np.ndarray, starts: list[int], ends: list[int]
) -> None:
    queue, front, back = memoryview(places), starts, list(ends)
    for at in reversed(seeds.tolist()):
        back[text[at]] -= 1
        queue[back[text[at]]] = at
    queue[front[text[-1]]] = len(text) - 1
    front[text[-1]] += 1
    for at in queue:  # fills up ahead while it is read
        if at > 0 and (before := text[at - 1]) >= text[at]:
            queue[front[before]] = at - 1
            front[before] += 1
    back = ends
    for place in range(len(text) - 1, -1, -1):
        at = queue[place]
        if at > 0:
            before, symbol = text[at - 1], text[at]
            if before < symbol or (before == symbol and place >= back[symbol]):
                back[before] -= 1
                queue[back[before]] = at - 1
