"""Tokenizers run on the distinct stretches of many texts instead of on every text.

Encoders that split texts before they merge never merge over the start of a
run of white space.  A text may therefore be cut there: the ids of the
stretches, joined, are the ids of the text.  Natural text repeats most of its
stretches, so only stretches not met lately are encoded; the others are looked
up, all in Arrow and numpy.

A cut stands before a space whose predecessor isn't white space.  Where that
can't be told from a few bytes, no cut is made, which is always safe.
"""

from __future__ import annotations

import json
import os
import re

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

CHUNK_BYTES = 2 << 20
TOGETHER = 256  # stretches encoded as one string
KEPT_STRETCHES, KEPT_BYTES = 1 << 18, 16 << 20  # what a worker remembers at most, unless told otherwise


@dataclass
class Ragged:
    """Lists of different lengths: list ``i`` is ``values[bounds[i]: bounds[i + 1]]``."""

    values: np.ndarray
    bounds: np.ndarray

    def take(self, which: np.ndarray) -> Ragged:
        """The lists ``which``, one after another."""
        sizes = self.bounds[which + 1] - self.bounds[which]
        bounds = np.concatenate(([0], np.cumsum(sizes)))
        places = np.arange(bounds[-1]) + np.repeat(self.bounds[which] - bounds[:-1], sizes)
        return Ragged(self.values[places], bounds)


@dataclass
class Segments:
    """The texts ``first`` to ``last`` of a column as numbers of their ``distinct`` stretches.

    Text ``first + i`` is ``distinct[places[bounds[i]: bounds[i + 1]]]``.
    """

    first: int
    last: int
    distinct: pa.Array
    places: np.ndarray
    bounds: np.ndarray

    def parts(self, stretches: int) -> Iterator[Segments]:
        """The same texts, in parts of about so many stretches; a longer text makes a part of its own."""
        a = 0
        while a < len(self.bounds) - 1:
            b = max(a + 1, int(np.searchsorted(self.bounds, self.bounds[a] + stretches, "right")) - 1)
            yield Segments(self.first + a, self.first + b, self.distinct, self.places[self.bounds[a]: self.bounds[b]], self.bounds[a: b + 1] - self.bounds[a])
            a = b


def segments(column: pa.Array, marks: bool = False, prefix: str = "") -> Iterator[Segments]:
    """The stretches of all texts of a string column, chunk by chunk; null counts as empty.

    ``marks`` also cuts between a letter a-z or A-Z and a full stop or comma,
    for tokenizers that take letters and marks apart before they merge.
    ``prefix`` is put in front of every text that isn't empty.
    """
    ends = np.cumsum(pc.fill_null(pc.binary_length(column), 0).to_numpy(), dtype=np.int64)
    first = 0
    while first < len(column):
        last = max(first + 1, int(np.searchsorted(ends, (ends[first - 1] if first else 0) + CHUNK_BYTES, "right")))
        texts = pc.fill_null(column.slice(first, last - first), "")
        if prefix:
            texts = pc.if_else(pc.equal(texts, ""), "", pc.binary_join_element_wise(prefix, texts, ""))
        texts = texts.cast(pa.large_binary())
        offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset: texts.offset + len(texts) + 1]
        data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)[offsets[0]: offsets[-1]]
        yield _cut(data, offsets - offsets[0], first, last, marks)
        first = last


def _cut(data: np.ndarray, origins: np.ndarray, first: int, last: int, marks: bool) -> Segments:
    space = data == 0x20
    starts = np.zeros(len(data), bool)
    starts[1:] = space[1:] & (data[:-1] > 0x20)
    after = np.flatnonzero(starts)
    after = after[data[after - 1] >= 0x80]
    two, three = data[after - 2], data[after - 3]
    # the two- and three-byte white space of Unicode ends like this; a few other characters do as well and lose a cut
    starts[after[(two == 0xC2) | ((three >= 0xE1) & (three <= 0xE3) & ((two == 0x80) | (two == 0x81) | (two == 0x9A)))]] = False
    if marks:
        letter = ((data | 0x20) >= ord("a")) & ((data | 0x20) <= ord("z"))
        starts[1:] |= letter[:-1] & ((data[1:] == ord(".")) | (data[1:] == ord(",")))
    starts[origins[:-1][np.diff(origins) > 0]] = True
    starts = np.flatnonzero(starts)
    stretches = pa.Array.from_buffers(pa.large_binary(), len(starts), [None, pa.py_buffer(np.append(starts, len(data)).astype(np.int64)), pa.py_buffer(data)])
    coded = stretches.dictionary_encode()
    return Segments(first, last, coded.dictionary, coded.indices.to_numpy(), np.searchsorted(starts, origins))


def text_ids(chunk: Segments, ids: Ragged) -> Ragged:
    """The ids of each text of a chunk, given those of its distinct stretches."""
    found = ids.take(chunk.places)
    return Ragged(found.values, found.bounds[chunk.bounds])


class Remembered:
    """Ids of stretches by ``encode``, which is asked for those only that aren't remembered.

    When the memory is full, stretches that no other chunk has held since the
    last time are forgotten: most stretches are rare, most text is made of few.
    """

    def __init__(self, encode: Callable[[pa.Array], Ragged], kept: int | None = None):
        self.encode, self.kept = encode, kept or KEPT_STRETCHES
        self._keep(None)

    def _keep(self, which: np.ndarray | None) -> None:
        """Forget all stretches but ``which``."""
        if which is None:
            self.known, self.ids = pa.array([], pa.large_binary()), Ragged(np.empty(0, np.int32), np.zeros(1, np.int64))
        else:
            self.known, self.ids = self.known.take(pa.array(which)), self.ids.take(which)
        self.met = np.ones(len(self.known), np.int32)  # in how many chunks

    def _make_room(self) -> None:
        often = np.flatnonzero(self.met > 1)
        if len(often) > self.kept // 2:
            often = often[self.met[often] > np.median(self.met[often])]
        self._keep(often)
        if self.known.nbytes > KEPT_BYTES // 2:
            self._keep(None)

    def __call__(self, stretches: pa.Array) -> Ragged:
        if len(self.known) > self.kept or self.known.nbytes > KEPT_BYTES:
            self._make_room()
        places = pc.index_in(stretches, value_set=self.known)
        missing = places.is_null()
        new = stretches.filter(missing)
        if len(new):
            found = self.encode(new)
            self.ids = Ragged(np.concatenate((self.ids.values, found.values)), np.concatenate((self.ids.bounds, self.ids.bounds[-1] + found.bounds[1:])))
        which = places.fill_null(0).to_numpy().astype(np.int64)
        which[missing.to_numpy(zero_copy_only=False)] = np.arange(len(self.known), len(self.known) + len(new))
        self.known = pa.concat_arrays([self.known, new])
        self.met = np.append(self.met, np.zeros(len(new), np.int32))
        self.met[which] += 1
        return self.ids.take(which)


class Encoder:
    """A tokenizer file of the ``tokenizers`` library, for whole columns of texts.

    It gives the ids that the library gives text by text, without added
    special tokens, truncation or padding.  Special tokens that stand in a
    text are found as the library does by default, or are ordinary text with
    ``plain``.  Tokenizers that may merge over white space encode every text
    whole, in small batches.
    """

    def __init__(self, path: str, plain: bool = False, kept: int | None = None):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs a task on every core
        self.tokenizer, self.plain = Tokenizer.from_file(path), plain
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        special = [t.content for t in self.tokenizer.get_added_tokens_decoder().values() if not (t.lstrip or t.rstrip or t.single_word or t.normalized)]
        self.separator = next(iter(special), None)
        self.special = "|".join(map(re.escape, special if plain else special[:1]))
        self.distinct = Remembered(self._distinct, kept)
        self.cuts = self.separator is not None and len(special) == len(self.tokenizer.get_added_tokens_decoder()) and _splits_words(json.loads(self.tokenizer.to_str()))

    def __call__(self, column: pa.Array) -> Iterator[tuple[int, int, Ragged]]:
        """First and last text of each chunk, with the ids of its texts."""
        if self.cuts:
            for chunk in segments(column, marks=True):
                yield chunk.first, chunk.last, text_ids(chunk, self.distinct(chunk.distinct))
            return
        for first in range(0, len(column), 64):
            lists = self._ids([t or "" for t in column.slice(first, 64).to_pylist()])
            yield first, first + len(lists), _ragged(lists)

    def _ids(self, texts: list[str]) -> list[np.ndarray]:
        self.tokenizer.encode_special_tokens = self.plain
        return [np.array(e.ids, np.int32) for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _distinct(self, stretches: pa.Array) -> Ragged:
        """The ids of each stretch.

        Many are encoded as one string with a special token between them,
        which saves most of a call's cost.  Those that hold it are encoded alone.
        """
        odd = pc.match_substring_regex(stretches, self.special)
        places = np.flatnonzero(odd.to_numpy(zero_copy_only=False))
        plain, separator, mark = pc.if_else(odd, b"", stretches) if len(places) else stretches, self.separator.encode(), self.tokenizer.token_to_id(self.separator)
        self.tokenizer.encode_special_tokens = False
        found = []
        for at in range(0, len(plain), TOGETHER):
            joined = separator.join([*plain.slice(at, TOGETHER).to_pylist(), b""]).decode()
            found.append(np.array(self.tokenizer.encode_batch_fast([joined], add_special_tokens=False)[0].ids, np.int32))
        ids = np.concatenate([*found, np.empty(0, np.int32)])
        ends = np.flatnonzero(ids == mark)
        out = Ragged(ids[ids != mark], np.concatenate(([0], ends - np.arange(len(ends)))))
        if len(places):
            lists = np.split(out.values, out.bounds[1:-1])
            for i, alone in zip(places, self._ids([stretches[i].as_py().decode() for i in places])):
                lists[i] = alone
            out = _ragged(lists)
        return out


@cache
def encoder(path: str, plain: bool = False, kept: int | None = None) -> Encoder:
    """The encoder of a file; a worker process keeps it, and the ``kept`` stretches it remembers, for its later tasks."""
    return Encoder(path, plain, kept)


def _ragged(lists: list[np.ndarray]) -> Ragged:
    return Ragged(np.concatenate([*lists, np.empty(0, np.int32)]), np.concatenate(([0], np.cumsum([len(x) for x in lists], dtype=np.int64))))


def _splits_words(settings: dict) -> bool:
    """Whether texts are taken apart at white space, letters and marks before pieces are merged."""
    steps = settings["pre_tokenizer"] or {}
    first = steps.get("pretokenizers", [steps])[0]
    pattern = first.get("pattern", {}).get("Regex", "") if first.get("type") == "Split" else ""
    return settings["model"]["type"] == "BPE" and (first.get("type") == "ByteLevel" and first["use_regex"] and not first["add_prefix_space"] or r"[^\s\p{L}\p{N}]+" in pattern and "\\r\\n" not in pattern)
