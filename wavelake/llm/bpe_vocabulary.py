"""Merge rules of a byte-level byte-pair tokenizer, as its JSON file states them."""

from __future__ import annotations

import json
import os
import re
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import islice

import regex

#: How the tokenizer splits a text before merging: words, numbers and other signs with the
#: space before them, contractions, and white space.
_SPLIT = r""" ?\p{L}+| ?\p{N}+|'(?:s|t|re|ve|m|ll|d)| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: The same for texts of ASCII and accented Latin letters alone, for which Python's faster
#: ``re`` knows enough of Unicode.
_LATIN = r"A-Za-z\u00C0-\u00D6\u00D8-\u00F6\u00F8-\u024F"
_SPLIT_LATIN = re.compile(rf""" ?[{_LATIN}]+| ?[0-9]+|'(?:s|t|re|ve|m|ll|d)| ?[^\s0-9{_LATIN}]+|\s+(?!\S)|\s+""")
_BEYOND_LATIN = re.compile(rf"[^\t-\r -~{_LATIN}]")
_PIECES_AT_ONCE = 200_000


def _byte_signs() -> dict[str, int]:
    """The printable character that stands for each byte in the file: itself if it is a
    printable Latin-1 character, else the next one from U+0100 on."""
    own = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    rest = [b for b in range(256) if b not in own]
    return {chr(b): b for b in own} | {chr(0x100 + i): b for i, b in enumerate(rest)}


@dataclass
class BpeVocabulary:
    """Symbols are token ids. ``byte_ids[b]`` is the id of a single byte; ``merges`` has, for
    two adjacent ids, the rank of their merge and the id that results; ``token_bytes`` has
    what each id stands for; ``special`` has texts that are one token wherever they occur."""

    byte_ids: list[int]
    merges: dict[tuple[int, int], tuple[int, int]]
    token_bytes: dict[int, bytes]
    special: dict[str, int]

    def __post_init__(self) -> None:
        self._split = regex.compile(_SPLIT)
        self._special = regex.compile("|".join(map(regex.escape, sorted(self.special, key=len, reverse=True))) or r"(?!)")

    def parts(self, text: str) -> Iterator[tuple[str, int | None]]:
        """The text in stretches: ordinary ones, and special tokens with their id."""
        at = 0
        for found in self._special.finditer(text):
            yield text[at : found.start()], None
            yield found[0], self.special[found[0]]
            at = found.end()
        yield text[at:], None

    def pieces(self, text: str) -> Iterator[list[str]]:
        """The pieces of ordinary text, within which merges happen; a long text's in several lists."""
        split = self._split if _BEYOND_LATIN.search(text) else _SPLIT_LATIN
        if len(text) < _PIECES_AT_ONCE:
            yield split.findall(text)
        else:
            found = (x[0] for x in split.finditer(text))
            while some := list(islice(found, _PIECES_AT_ONCE)):
                yield some


def read_vocabulary(folder: str | None = None, name: str = "byte_bpe_50k.json") -> BpeVocabulary:
    """Read ``name`` in ``folder``, by default the one that TOKENIZER_DIR names."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as file:
        stated = json.load(file)
    signs, ids = _byte_signs(), stated["model"]["vocab"]
    pairs = [x.split(" ") if isinstance(x, str) else x for x in stated["model"]["merges"]]
    special = {x["content"]: x["id"] for x in stated["added_tokens"]}
    return BpeVocabulary(
        byte_ids=[ids[c] for c, _ in sorted(signs.items(), key=lambda x: x[1])],
        merges={(ids[a], ids[b]): (rank, ids[a + b]) for rank, (a, b) in enumerate(pairs)},
        token_bytes={i: bytes(signs[c] for c in token) for token, i in ids.items() if token not in special} | {i: x.encode() for x, i in special.items()},
        special=special,
    )
