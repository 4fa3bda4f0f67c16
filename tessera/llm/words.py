"""Texts as runs of repeated words, so that a tokenizer sees each distinct word once.

Texts are cut before white space that follows other text, and before punctuation that follows a letter
or digit. Byte-pair encoders split text there in any case, so the tokens of a text are the tokens of its
pieces, one after another.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa

SLICE = 4 << 20
"""Bytes of text handled at once; a longer text is handled alone."""
KNOWN = 500_000
"""Words whose encoding a task remembers, before it forgets those not used lately."""

WHITE, PLAIN, SOLID, MARK, LEAD = 1, 2, 3, 4, 5


def _byte_classes() -> np.ndarray:
    """White space, letters and digits, other signs, punctuation to cut before, and first bytes of two-byte letters.

    An apostrophe may belong to the letters after it and a bar to a special token, so no cut is made before them.
    Other bytes, of longer characters, are in no class: some of those characters are white space.
    """
    kinds = np.zeros(256, np.uint8)
    kinds[[*range(9, 14), 32]] = WHITE
    kinds[33:127] = MARK
    kinds[[*range(48, 58), *range(65, 91), *range(97, 123)]] = PLAIN
    kinds[[ord("'"), ord("|")]] = SOLID
    kinds[0xC3:0xE0] = LEAD
    return kinds


CLASSES = _byte_classes()
CUTS = np.zeros(64, bool)
"""Whether to cut between two classes, at 8 * first + second."""
CUTS[[8 * PLAIN + WHITE, 8 * SOLID + WHITE, 8 * MARK + WHITE, 8 * PLAIN + MARK]] = True


def text_slices(text: pa.Array) -> Iterator[tuple[slice, np.ndarray, pa.Array, np.ndarray]]:
    """Cut a non-null string array into words, some megabytes at a time.

    Yields the rows of the slice, the word codes in order, the distinct words, and where
    each row's words start and end in the codes (rows + 1 numbers).
    """
    offsets = np.frombuffer(text.buffers()[1], np.int32)[text.offset : text.offset + len(text) + 1].astype(np.int64)
    buffer = np.frombuffer(text.buffers()[2] or b"", np.uint8)
    i = 0
    while i < len(text):
        j = min(max(i + 1, int(np.searchsorted(offsets, offsets[i] + SLICE, "right")) - 1), len(text))
        x, rows = buffer[offsets[i] : offsets[j]], offsets[i : j + 1] - offsets[i]
        kinds = CLASSES[x]
        leads = np.flatnonzero(kinds[:-1] == LEAD)
        kinds[leads + 1] = SOLID
        cut = np.zeros(len(x) + 1, bool)
        if len(x):
            cut[1:-1] = CUTS[(kinds[:-1] << 3) | kinds[1:]]
        cut[rows] = True
        cut[-1] = False
        places = np.flatnonzero(cut).astype(np.int32)
        pieces = pa.StringArray.from_buffers(len(places), pa.py_buffer(np.r_[places, np.int32(len(x))].astype(np.int32)), pa.py_buffer(x))
        coded = pieces.dictionary_encode()
        yield slice(i, j), coded.indices.to_numpy(), coded.dictionary, np.searchsorted(places, rows)
        i = j


def text_parts(data: np.ndarray, size: int = SLICE) -> Iterator[tuple[int, int]]:
    """Start and end of the parts of one long text, of ``size`` bytes at most, that end where ``text_slices`` cuts too.

    Only a longer stretch without any such place makes a longer part.
    """
    begin = 0
    while begin < len(data):
        length = size
        while begin + length < len(data):
            kinds = CLASSES[data[begin : begin + length + 1]]
            kinds[np.flatnonzero(kinds[:-1] == LEAD) + 1] = SOLID
            cuts = np.flatnonzero(CUTS[(kinds[:-1] << 3) | kinds[1:]])
            if len(cuts):
                length = int(cuts[-1]) + 1
                break
            length *= 2
        end = min(begin + length, len(data))
        yield begin, end
        begin = end


class WordMemory:
    """Remembers what ``encode`` returned for words.

    Once KNOWN words are new since the last clearing, those not used since then are forgotten, so
    frequent words stay and memory is bounded.
    """

    def __init__(self, encode: Callable[[list[str]], list]):
        self._encode = encode
        self._recent: dict[str, object] = {}
        self._older: dict[str, object] = {}

    def look_up(self, words: list[str]) -> list:
        """The value of each of some distinct words."""
        if len(self._recent) > KNOWN:
            self._recent, self._older = {}, self._recent
        recent, older = self._recent, self._older
        values = [recent.get(w) or older.get(w) for w in words]
        new = [w for w, value in zip(words, values, strict=True) if value is None]
        fresh = iter(self._encode(new))
        values = [next(fresh) if value is None else value for value in values]
        recent.update(zip(words, values, strict=True))
        return values


def split_words(text: pa.Array, lower: bool = False, size: int = SLICE) -> Iterator[tuple[slice, np.ndarray, pa.Array, np.ndarray]]:
    """Cut a non-null string array at white space, space and the bytes 9 to 13, ``size`` bytes of whole rows at a time.

    Yields the rows of the slice, the word codes in order, the distinct words, and where each
    row's words start and end in the codes (rows + 1 numbers). ``lower`` turns A-Z into a-z.
    """
    offsets = np.frombuffer(text.buffers()[1], np.int32)[text.offset : text.offset + len(text) + 1].astype(np.int64)
    buffer = np.frombuffer(text.buffers()[2] or b"", np.uint8)
    i = 0
    while i < len(text):
        j = min(max(i + 1, int(np.searchsorted(offsets, offsets[i] + size, "right")) - 1), len(text))
        x, rows = buffer[offsets[i] : offsets[j]], offsets[i : j + 1] - offsets[i]
        if lower:
            x = x + ((x >= 65) & (x <= 90)) * np.uint8(32)
        solid = (x != 32) & ((x < 9) | (x > 13))
        begins = solid.copy()
        begins[1:] &= ~solid[:-1]
        edges = rows[(rows > 0) & (rows < len(x))]
        begins[edges] = solid[edges]
        places = np.flatnonzero(begins)
        ends = np.r_[np.cumsum(solid)[places] - 1, solid.sum()].astype(np.int32)
        words = pa.StringArray.from_buffers(len(places), pa.py_buffer(ends), pa.py_buffer(x[solid]))
        coded = words.dictionary_encode()
        yield slice(i, j), coded.indices.to_numpy(), coded.dictionary, np.searchsorted(places, rows)
        i = j
