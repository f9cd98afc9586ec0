"""Simple-8b coding of integers in 64-bit words, packed and unpacked by numpy.

The top four bits of a word are its selector: it says how many values the
other 60 bits hold, and in how many bits each.  A value of 2^60 or more takes
an escape word in front of its own, with the bits that don't fit; escapes hold
no value themselves, so every word can be read without the one before it.

Values are packed in frames of ``FRAME``.  Each frame begins with a new word,
and the offsets of the frames are kept.  All frames are packed at once, one
word of each per step, and any frame can be read alone.
"""

from __future__ import annotations

import numpy as np

FRAME = 1024
#: Values in a word and bits of each, by selector; selector 0 is the escape.
COUNTS = np.array([0, 240, 60, 30, 20, 15, 12, 10, 8, 7, 6, 5, 4, 3, 2, 1])
BITS = np.array([4, 0, 1, 2, 3, 4, 5, 6, 7, 8, 10, 12, 15, 20, 30, 60])
_TOP, _LOW = np.uint64(60), np.uint64((1 << 60) - 1)


def _all_small(values: np.ndarray, bits: int, count: int) -> np.ndarray:
    """Whether each value and those behind it, ``count`` in all or up to the end of the frame, have at most ``bits`` bits."""
    small = np.ones(-(-len(values) // FRAME) * FRAME, bool)
    np.less(values, np.uint64(1 << int(bits)), out=small[: len(values)])
    small, held = small.reshape(-1, FRAME), 1
    while held < count:
        step = min(held, count - held)
        small, before = small.copy(), small
        small[:, :-step] &= before[:, step:]
        held += step
    return small.reshape(-1)[: len(values)]


def pack(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The words of unsigned 64-bit ``values``, and the number of words before each frame, with the total at the end."""
    values = values.astype(np.uint64)
    n = len(values)
    place = np.arange(n)
    ends = np.minimum((place // FRAME + 1) * FRAME, n)
    # for each value, the selector of the fullest word that can begin with it
    chosen = np.full(n, 15, np.int8)
    for selector in range(14, 0, -1):
        fits = _all_small(values, BITS[selector], COUNTS[selector])
        if not fits.any():
            break
        chosen[fits] = selector
    # all frames take a word per step
    at, stop, begun = np.arange(0, n, FRAME), ends[::FRAME], [np.empty(0, np.int64)]
    while len(at):
        begun.append(at)
        at = at + COUNTS[chosen[at]]
        at, stop = at[at < stop], stop[at < stop]
    starts = np.sort(np.concatenate(begun))
    selectors = chosen[starts].astype(np.uint64)
    words = selectors << _TOP
    for selector in np.unique(selectors).astype(int):
        held = np.flatnonzero(selectors == selector)
        for k in range(COUNTS[selector]):
            i = starts[held] + k
            inside = i < ends[starts[held]]
            words[held[inside]] |= (values[i[inside]] & _LOW) << np.uint64(k * BITS[selector])
    escaped = np.flatnonzero(values[starts] > _LOW)
    words = np.insert(words, escaped, values[starts[escaped]] >> _TOP)
    frames = np.searchsorted(starts, np.arange(0, n, FRAME))
    return words, np.append(frames + np.searchsorted(escaped, frames), len(words)).astype(np.int32)


def unpack(words: np.ndarray, frames: np.ndarray, n: int) -> np.ndarray:
    """The ``n`` values of ``words``; for some frames alone, give their words, and their offsets from the first."""
    selectors = (words >> _TOP).astype(np.int64)
    counts = COUNTS[selectors]
    total = np.concatenate(([0], np.cumsum(counts)))
    frame = np.repeat(np.arange(len(frames) - 1), np.diff(frames))
    starts = total[:-1] - total[frames[:-1]][frame] + frame * FRAME
    ends = np.minimum((frame + 1) * FRAME, n)
    out = np.zeros(n, np.uint64)
    for selector in np.unique(selectors):
        held = np.flatnonzero(selectors == selector)
        if selector == 0:
            continue
        mask = np.uint64((1 << int(BITS[selector])) - 1)
        for k in range(COUNTS[selector]):
            i = starts[held] + k
            inside = i < ends[held]
            out[i[inside]] = (words[held[inside]] >> np.uint64(k * BITS[selector])) & mask
    escapes = np.flatnonzero(selectors == 0)
    out[starts[escapes + 1]] |= words[escapes] << _TOP
    return out
