"""Token ids of whole texts, encoding each distinct run of characters only once.

Texts are cut into runs of letters, digits and other signs, as the tokenizers do it, and a worker
keeps the ids of the runs it has seen. A text with characters outside Western European alphabets is
cut at spaces instead, and its words go through the tokenizer itself.
"""

from __future__ import annotations

import os
import re
import struct
from collections.abc import Iterator

import pandas as pd
from tokenizers import Tokenizer

# White space as tokenizers' patterns understand it, which differs from Python's.
_SPACE = "\t\n\x0b\x0c\r \x85\xa0  -     　"
_RUNS = re.compile(f"[{_SPACE}] [{_SPACE}]|[{_SPACE}] $")
_CHUNKS = re.compile(f" ?[^{_SPACE}]+|[{_SPACE}]+(?![^{_SPACE}])|[{_SPACE}]+")
_SINGLE = re.compile(f"[^{_SPACE}] [^{_SPACE}]")
# Letters and other signs whose class is the same in every version of Unicode, and the runs of them
# for tokenizers that take a space as part of the next word and for those that drop it.
_LETTERS, _GAPS = "A-Za-zÀ-ÖØ-öø-įı-ňŊ-ž", "\\t-\\r "
_WESTERN = re.compile(f"[\\0-\\x7f{_LETTERS}\u2010-\u2027€]*")
_ENDINGS = "'s|'t|'re|'ve|'m|'ll|'d|"
_SPACED = re.compile(f"{_ENDINGS} ?[{_LETTERS}]+| ?[0-9]+| ?[^{_GAPS}0-9{_LETTERS}]+|[{_GAPS}]+(?![^{_GAPS}])|[{_GAPS}]+")
_BARE = re.compile(f"{_ENDINGS}[{_LETTERS}]+|[0-9]|[^{_GAPS}0-9{_LETTERS}]+")
# Byte-level vocabularies write printable bytes as themselves and the others as characters from 256 on.
_PRINTABLE = {*range(33, 127), *range(161, 173), *range(174, 256)}
_BYTES = {b: 256 + i for i, b in enumerate(b for b in range(256) if b not in _PRINTABLE)}
PART_CHARS = 1 << 20
# Runs and words kept per worker, in two generations of this size, and the longest one worth keeping.
CACHED_WORDS = 250_000
CACHED_CHARS = 48


def tokenizer_json(name: str, folder: str | None = None) -> str:
    """Text of a tokenizer file, to be sent to the tasks; the folder defaults to ``TOKENIZER_DIR``."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as f:
        return f.read()


def _parts(text: str) -> list[str]:
    """The text, a very long one cut before single spaces so that its words can be cut apart."""
    cuts = [0]
    while len(text) - cuts[-1] > PART_CHARS:
        cut = _SINGLE.search(text, cuts[-1] + PART_CHARS)
        if cut is None:
            break
        cuts.append(cut.start() + 1)
    return [text[a:b] for a, b in zip(cuts, [*cuts[1:], None])]


class WordEncoder:
    """Encodes texts with a tokenizer that never joins a word to the one before.

    ``keep_space`` is for tokenizers that take a single space as part of the next word. The
    result is the same as for the whole text: both kinds split at white space first, and a
    text with unusual runs of white space is cut by the tokenizer's own rule.
    """

    def __init__(self, json: str, keep_space: bool):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_str(json)
        self.tokenizer.encode_special_tokens = True
        self.keep_space = keep_space
        self.known: dict[str, bytes] = {}
        self.older: dict[str, bytes] = {}

    def _words(self, text: str) -> list[str]:
        if not self.keep_space:
            return text.split(" ")
        if _RUNS.search(text):
            return _CHUNKS.findall(text)
        first, *rest = text.split(" ")
        return [first, *[" " + w for w in rest]]

    def encode(self, texts: list[str | None], end: int) -> list[bytes]:
        """Ids of each text and then ``end``, as little-endian unsigned 32-bit integers."""
        split: list[list[str]] = []
        runs: set[str] = set()
        words: set[str] = set()
        for text in texts:
            split.append([])
            for part in _parts(text) if text else ():
                if _WESTERN.fullmatch(part):
                    found = _SPACED.findall(part) if self.keep_space else _BARE.findall(part.lower())
                    runs.update(found)
                else:
                    found = self._words(part)
                    words.update(found)
                split[-1] += found
        known = self.known
        new = self._unseen(runs)
        for run in new:
            known[run] = self._encode_run(run)
        others = self._unseen(words)
        for at in range(0, len(others), 4096):
            part = others[at:at + 4096]
            for word, found in zip(part, self.tokenizer.encode_batch(part, add_special_tokens=False)):
                known[word] = _packed(found.ids)
        last = _packed([end])
        out = [b"".join(map(known.__getitem__, units)) + last for units in split]
        for unit in (*new, *others):
            if len(unit) > CACHED_CHARS:
                del known[unit]
        if len(known) > CACHED_WORDS:  # units that are used again soon come back from here
            self.known, self.older = {}, known
        return out

    def _unseen(self, units: set[str]) -> list[str]:
        """Units without known ids, once those that were known before are brought back."""
        new = units.difference(self.known)
        back = new.intersection(self.older)
        self.known.update((unit, self.older[unit]) for unit in back)
        return list(new - back)

    def _encode_run(self, run: str) -> bytes:
        """Ids of one run, which needs none of the tokenizer's steps before the model."""
        space, bare = ("Ġ", run[1:]) if run[0] == " " else ("", run)
        if not (bare.isascii() and bare.isalpha()):
            bare = bare.encode().decode("latin-1").translate(_BYTES)
        return _packed([t.id for t in self.tokenizer.model.tokenize(space + bare)])


def _packed(ids: list[int]) -> bytes:
    """Little-endian unsigned 32-bit integers."""
    return struct.pack(f"<{len(ids)}I", *ids)


def in_slices(frames: Iterator[pd.DataFrame], chars: int = 1 << 20) -> Iterator[pd.DataFrame]:
    """Rows in order, in slices of about ``chars`` characters of their ``text`` column."""
    for frame in frames:
        sizes = frame.text.str.len().fillna(0).cumsum() // chars
        for _, part in frame.groupby(sizes.to_numpy(), sort=True):
            yield part


_ENCODERS: dict[tuple[int, bool], WordEncoder] = {}


def encoder(json: str, keep_space: bool) -> WordEncoder:
    """The worker's encoder for a tokenizer, built on first use and kept for later tasks."""
    key = (hash(json), keep_space)
    if key not in _ENCODERS:
        _ENCODERS[key] = WordEncoder(json, keep_space)
    return _ENCODERS[key]
