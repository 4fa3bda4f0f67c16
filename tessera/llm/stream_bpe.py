"""Byte-pair encoding and decoding as streaming transducers.

The encoder reads text from left to right. For every prefix of a word it keeps the last token of
the prefix's encoding: the one vocabulary entry that ends there and stays apart from the token
before it. The next token can only start within the longest token's length of the end; so
once the chains of last tokens from all those places meet, everything before the meeting point is settled,
is emitted and forgotten. Memory thus stays constant for words of any length.

The decoder turns ids into bytes and bytes into text, and holds back only an unfinished character.
"""

from __future__ import annotations

import codecs
import hashlib
import json
import unicodedata
from collections.abc import Iterable, Iterator
from functools import cache

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.llm.words import SLICE, WordMemory, text_parts, text_slices

WHITE = "\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
PIECES = regex.compile(rf"'s|'t|'re|'ve|'m|'ll|'d|\p{{L}}+|\p{{N}}|[^{WHITE}\p{{L}}\p{{N}}]+")
"""How text is split into words before encoding."""
END = "\n"
"""Marks the end of a word, which holds no white space."""
NOTHING = -1
"""Stands for the token before the first."""
LONG = 100
"""Symbols of a word that is read in parts."""


def byte_alphabet() -> list[str]:
    """The printable character that stands for each byte in a byte-level vocabulary."""
    shown = {*range(33, 127), *range(161, 173), *range(174, 256)}
    rest = iter(range(256, 512))
    return [chr(b if b in shown else next(rest)) for b in range(256)]


class BpeVocabulary:
    """Merges and ids of a tokenizer file whose BPE marks word ends and ignores case and white space."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        model = spec["model"]
        if model["type"] != "BPE" or not model.get("end_of_word_suffix") or spec.get("decoder"):
            raise ValueError(f"{path} is not a BPE vocabulary with word ends and without a decoder")
        end = model["end_of_word_suffix"]
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.names = {i: t for t, i in (model["vocab"] | self.special).items()}
        self.alphabet = byte_alphabet()
        self.bytes = {c: bytes([b]) for b, c in enumerate(self.alphabet)} | {END: b" "}
        self.split_special = regex.compile("|".join(map(regex.escape, sorted(self.special, key=len, reverse=True))) or r"(?!)")
        name = lambda t: t.removesuffix(end) + END * t.endswith(end)
        marked = {name(t): i for t, i in model["vocab"].items()}
        self._ranks = {(name(x), name(y)): rank for rank, (x, y) in enumerate(model["merges"])}
        self.symbols = {i: t for t, i in marked.items()}
        self.sizes = {i: len(t.removesuffix(END)) for t, i in marked.items()} | {NOTHING: 0}
        #: No token is longer, so none that is still to come starts further back.
        self.lookahead = max(self.sizes.values())
        self.endings = ahocorasick.Automaton()
        for token, i in marked.items():
            self.endings.add_word(token, (self.sizes[i], i, {}))
        self.endings.make_automaton()

    def _merged(self, text: str) -> list[str]:
        """The encoding of some symbols by applying merges in rank order."""
        parts = list(text.removesuffix(END))
        if text.endswith(END):
            parts[-1] += END
        while len(parts) > 1:
            rank, i = min((self._ranks.get(pair, len(self._ranks)), i) for i, pair in enumerate(zip(parts, parts[1:], strict=False)))
            if rank == len(self._ranks):
                break
            parts[i : i + 2] = [parts[i] + parts[i + 1]]
        return parts

    def apart(self, before: int, token: int) -> bool:
        """Whether two tokens stay as they are side by side; ``before`` may be NOTHING."""
        pair = [self.symbols[t] for t in (before, token) if t != NOTHING]
        return self._merged("".join(pair)) == pair


class WordEncoder:
    """Encodes one word that arrives in parts; ``push`` and ``finish`` return ids as they become final."""

    def __init__(self, vocabulary: BpeVocabulary):
        self._vocabulary = vocabulary
        self._text = ""  # symbols not yet emitted
        self._last = [NOTHING]  # last token of each prefix of _text; the first is the token emitted last

    def _read(self, symbols: str) -> None:
        """Find the last token of each longer prefix among the vocabulary entries that end there."""
        vocabulary, last, old = self._vocabulary, self._last, self._text[-self._vocabulary.lookahead :]
        shift = len(self._text) - len(old) + 1
        self._text += symbols
        for end, (size, token, apart) in vocabulary.endings.iter(old + symbols):
            i = end + shift
            if i == len(last):
                start = i - size - (symbols[-1] == END and i == len(self._text))
                if start >= 0:
                    before = last[start]
                    fits = apart.get(before)
                    if fits is None:
                        fits = apart[before] = vocabulary.apart(before, token)
                    if fits:
                        last.append(token)

    def push(self, symbols: str) -> list[int]:
        """Read more symbols of the word, but not its last one."""
        out, step = [], 4 * self._vocabulary.lookahead
        for at in range(0, len(symbols), step):
            self._read(symbols[at : at + step])
            if len(self._text) > 2 * self._vocabulary.lookahead:
                out += self._settle()
        return out

    def _settle(self) -> list[int]:
        """Emit what all encodings that a later token can continue have in common."""
        sizes, open_ends = self._vocabulary.sizes, set(range(len(self._text) - self._vocabulary.lookahead, len(self._text) + 1))
        while len(open_ends) > 1:
            i = max(open_ends)
            open_ends.remove(i)
            open_ends.add(i - sizes[self._last[i]])
        done = open_ends.pop()
        out = self._back(done)
        self._text, self._last = self._text[done:], self._last[done:]
        return out

    def _back(self, i: int) -> list[int]:
        out = []
        while i > 0:
            out.append(self._last[i])
            i -= self._vocabulary.sizes[self._last[i]]
        return out[::-1]

    def finish(self, symbols: str) -> list[int]:
        """Read the last symbols, one at least, and return all ids that are left."""
        before = len(self._text) + len(symbols)
        self._read(symbols + END)
        token = self._last[-1]
        return [*self._back(before - self._vocabulary.sizes[token]), token]


def encode_word(word: str, vocabulary: BpeVocabulary) -> list[int]:
    """Ids of one word, already normalised and split off."""
    symbols = word if word.isascii() and word.isprintable() else "".join(map(vocabulary.alphabet.__getitem__, word.encode()))
    encoder = WordEncoder(vocabulary)
    if len(symbols) <= LONG:
        return encoder.finish(symbols)
    return encoder.push(symbols[:-1]) + encoder.finish(symbols[-1])


def normalize(text: str) -> str:
    """Composed lower-case form; each letter is lowered by itself, so a sigma never takes its final form."""
    return text.lower() if text.isascii() else unicodedata.normalize("NFC", text).replace("Σ", "σ").lower()


class StreamEncoder:
    """Encodes a text that arrives in parts: ``feed`` returns the ids that no later part can change."""

    def __init__(self, vocabulary: BpeVocabulary):
        self._vocabulary = vocabulary
        self._held = ""

    def _ids(self, text: str) -> list[int]:
        return encode_text(text, self._vocabulary)

    def feed(self, text: str) -> list[int]:
        """Read more text. What follows the last white space waits for the next part."""
        self._held += text
        cut = max(self._held.rfind(c) for c in " \n\t\r") + 1
        done, self._held = self._held[:cut], self._held[cut:]
        return self._ids(done)

    def finish(self) -> list[int]:
        """The ids of what was held back."""
        done, self._held = self._held, ""
        return self._ids(done)


def encode_text(text: str, vocabulary: BpeVocabulary) -> list[int]:
    """Ids of a text; the names of special tokens in it give their ids."""
    ids: list[int] = []
    at = 0
    for special in [*vocabulary.split_special.finditer(text), None]:
        part = text[at : special.start() if special else len(text)]
        ids += [i for word in PIECES.findall(normalize(part)) for i in encode_word(word, vocabulary)]
        if special:
            ids.append(vocabulary.special[special[0]])
            at = special.end()
    return ids


class StreamDecoder:
    """Turns ids into text as they arrive.

    By default it writes what the ``tokenizers`` library writes for a vocabulary without decoder: the
    tokens' names with a space between them. With ``readable`` it writes the text that the names stand for, with a
    space after each word; bytes that are no UTF-8 become U+FFFD.
    """

    def __init__(self, vocabulary: BpeVocabulary, readable: bool = False):
        self._vocabulary, self._readable, self._begun = vocabulary, readable, False
        self._text = codecs.getincrementaldecoder("utf-8")("replace")

    def feed(self, ids: Iterable[int]) -> str:
        """The text of some more ids, up to the last whole character."""
        out = []
        for i in ids:
            name = self._vocabulary.names[i]
            if not self._readable or i in self._vocabulary.special.values():
                data = (b" " if self._begun and not self._readable else b"") + name.encode()
            else:
                data = b"".join(map(self._vocabulary.bytes.__getitem__, self._vocabulary.symbols[i]))
            self._begun = True
            out.append(self._text.decode(data))
        return "".join(out)

    def finish(self) -> str:
        """What is left of an unfinished character."""
        return self._text.decode(b"", final=True)


@cache
def _word_memory(path: str) -> WordMemory:
    """Ids and decoded text of words, with a line break between them; one memory for all tasks of a worker process."""
    vocabulary = BpeVocabulary(path)

    def encode(words: list[str]) -> list[str]:
        found = []
        for word in words:
            ids, decoder = encode_text(word, vocabulary), StreamDecoder(vocabulary)
            found.append(" ".join(map(str, ids)) + "\n" + decoder.feed(ids) + decoder.finish())
        return found

    return WordMemory(encode)


def _written(text: pa.Array, memory: WordMemory) -> Iterator[tuple[slice, np.ndarray, list[pa.Array]]]:
    """Some rows of ``text`` at a time: their numbers of tokens, and their decimal ids and decoded texts as bytes."""
    for rows, codes, words, bounds in text_slices(text):
        parts = [value.split("\n", 1) for value in memory.look_up(words.to_pylist())]
        counts = np.fromiter((len(ids) and ids.count(" ") + 1 for ids, _ in parts), np.int64, len(parts))[codes]
        some = pa.array(np.r_[0, np.cumsum(counts > 0)][bounds], pa.int32())
        pick = pa.array(codes[counts > 0])
        joined = [pc.binary_join(pa.ListArray.from_arrays(some, pc.take(pa.array([p[k] for p in parts], pa.string()), pick)), " ") for k in (0, 1)]
        yield rows, np.diff(np.r_[0, np.cumsum(counts)][bounds]), [t.cast(pa.binary()) for t in joined]


def long_digests(data: np.ndarray, memory: WordMemory, size: int) -> tuple[int, str, str]:
    """Tokens and digests of one long text, read in parts of ``size`` bytes; ids and decoded text are hashed as they appear."""
    count, digests = 0, (hashlib.sha256(), hashlib.sha256())
    for begin, end in text_parts(data, size):
        part = pa.StringArray.from_buffers(1, pa.py_buffer(np.array([0, end - begin], np.int32)), pa.py_buffer(data[begin:end]))
        for _, counts, written in _written(part, memory):
            if counts[0]:
                for digest, column in zip(digests, written, strict=True):
                    digest.update(b" " if count else b"")
                    digest.update(column[0].as_buffer())
                count += int(counts[0])
    return count, digests[0].hexdigest(), digests[1].hexdigest()


def round_trip(docs: DataFrame, tokenizer: str, size: int = SLICE) -> DataFrame:
    """Encode and decode every whole text of ``docs`` (doc_id, text) with the vocabulary file ``tokenizer``.

    Returns doc_id, n_tokens, ids_sha256 (of the decimal ids joined by spaces) and decoded_sha256 (of the decoded
    text). Texts of over ``size`` bytes are read in parts, so that a task holds no more than the text itself and the
    tokens of a part. A NULL text counts as empty: no tokens and the hash of the empty string. Repeated rows are
    returned as often as they come, and an empty table gives no rows.
    """
    names = ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"]

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        memory = _word_memory(tokenizer)
        for batch in batches:
            long = np.flatnonzero(pc.binary_length(batch["text"]).to_numpy() > size)
            for begin, end in zip(np.r_[0, long + 1], np.r_[long, len(batch)], strict=True):
                usual = batch.slice(begin, end - begin)
                for rows, counts, written in _written(usual["text"], memory):
                    digests = [pa.array([hashlib.sha256(t.as_buffer() or b"").hexdigest() for t in column], pa.string()) for column in written]
                    yield pa.RecordBatch.from_arrays([usual["doc_id"][rows], pa.array(counts), *digests], names=names)
                if end < len(batch):
                    found = long_digests(np.frombuffer(batch["text"][end].as_buffer(), np.uint8), memory, size)
                    yield pa.RecordBatch.from_arrays([batch["doc_id"][end : end + 1], *(pa.array([v]) for v in found)], names=names)

    text = docs.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text"))
    return text.mapInArrow(scan, "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string")
