"""Exact encoding of whole texts with a tokenizer file, fast on repeated words.

A cut before a space that a non-space character follows never changes the
ids of either side, because such a space always starts a new piece (or is
dropped). Texts are therefore cut there, each distinct unit is encoded once
per worker, and a text's ids are its units' ids joined.
"""

from __future__ import annotations

import os
import re
from collections.abc import Callable, Iterable
from itertools import chain

# Little-endian unsigned 32-bit ids, the form in which digests are taken.
ID_TYPE = "<u4"
_BEFORE_WORD = re.compile(r"(?= \S)")
_LINE_END = re.compile(r"(?<=\S)(\n)(?=\S)")
_MARKS = ".,;:!?%&$#*|"


def common_pieces(unit: str) -> list[str]:
    """Cut a unit at single line ends and before closing marks that follow a Latin letter or digit.

    Both cuts keep the ids as they are, and make far fewer distinct strings.
    """
    if unit[-1:].isalnum() and "\n" not in unit:
        return [unit]
    out = []
    for part in _LINE_END.split(unit) if "\n" in unit else (unit,):
        core = part.rstrip(_MARKS)
        if core and len(core) < len(part) and core[-1] < "ɐ" and core[-1] != "İ" and core[-1].isalnum():
            out += [core, part[len(core):]]
        else:
            out.append(part)
    return out


class _Units(dict):
    """Ids by unit; a missing one is noted and stands as None."""

    def __init__(self) -> None:
        super().__init__()
        self.missing: set[str] = set()

    def __missing__(self, unit: str) -> None:
        self.missing.add(unit)


class CachedEncoder:
    """Encodes texts to bytes of ids; remembers units and pieces up to `room` characters, then starts afresh."""

    def __init__(self, encode_pieces: Callable[[list[str]], list[bytes]],
                 split: Callable[[str], Iterable[str]] = common_pieces, room: int = 24_000_000):
        self._encode, self._split, self._room = encode_pieces, split, room
        self._units = _Units()  # False: the unit can't be cut off
        self._pieces: dict[str, bytes] = {}
        self._held = 0

    def encode(self, texts: list[str]) -> list[bytes]:
        """The ids of each text, as bytes of ID_TYPE."""
        cut = [_BEFORE_WORD.split(t) if "\0" in t else t.replace(" ", "\0 ").split("\0") for t in texts]
        if self._held > self._room:
            self._units, self._pieces, self._held = _Units(), {}, 0
        known = self._units
        found = [list(map(known.__getitem__, units)) for units in cut]
        self._learn(known.missing)
        known.missing = set()
        out = []
        for text, units, ids in zip(texts, cut, found, strict=True):
            at = -1
            for _ in range(ids.count(None)):
                at = ids.index(None, at + 1)
                ids[at] = known[units[at]]
            try:
                out.append(b"".join(ids))
            except TypeError:  # a space before white space: the cut there would change ids
                parts = [p for u in _BEFORE_WORD.split(text) for p in self._split(u)]
                self._learn_pieces(set(parts))
                out.append(b"".join([self._pieces[p] for p in parts]))
        return out

    def _learn(self, units: set[str]) -> None:
        parts = {u: () if u[:1] == " " and not u[1:2].strip() else list(self._split(u)) for u in units}
        self._learn_pieces(set(chain.from_iterable(parts.values())))
        pieces = self._pieces
        for u, p in parts.items():
            self._units[u] = pieces[p[0]] if len(p) == 1 else b"".join([pieces[x] for x in p]) if p or not u else False
        self._held += sum(map(len, parts)) + 4 * len(parts)

    def _learn_pieces(self, pieces: set[str]) -> None:
        new = list(pieces.difference(self._pieces))
        if new:
            self._pieces.update(zip(new, self._encode(new), strict=True))
            self._held += sum(map(len, new)) + 4 * len(new)


_LOADED: dict[str, CachedEncoder] = {}


def file_encoder(path: str) -> CachedEncoder:
    """An encoder for a tokenizer JSON file; one per Python worker, so that later tasks find their words cached.

    Special tokens' strings in a text are ordinary text, and none are added.
    """
    if path not in _LOADED:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        import numpy as np
        from tokenizers import Tokenizer

        tokenizer = Tokenizer.from_file(path)
        tokenizer.encode_special_tokens = True

        def encode(pieces: list[str]) -> list[bytes]:
            found = []
            for i in range(0, len(pieces), 500):  # one call for many words: their ids are told apart by word number
                words = pieces[i:i + 500]
                coded = tokenizer.encode(words, is_pretokenized=True, add_special_tokens=False)
                ids = np.array(coded.ids, ID_TYPE).tobytes()
                lengths = np.bincount(np.array(coded.word_ids, np.int64), minlength=len(words))
                ends = (4 * np.cumsum(lengths)).tolist()
                found += [ids[a:b] for a, b in zip([0, *ends], ends)]
            return found

        _LOADED[path] = CachedEncoder(encode)
    return _LOADED[path]


def tokenizer_path(name: str, folder: str | None = None) -> str:
    """Path of a tokenizer file in `folder`, by default the folder that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)
