"""Tokenizers inside Spark tasks, with a memo of the words each worker has seen."""

from __future__ import annotations

import hashlib
import json
import os
import re
import struct
from collections.abc import Callable
from typing import Any

import regex
from tokenizers import Tokenizer

# Words a worker remembers before it starts afresh, and the longest word kept.  An executor has several
# workers, each with a memo for words and one for pieces, so a full one may take some tens of MB only.
MEMO_WORDS = 250_000
MEMO_LENGTH = 64

_memos: dict[tuple[str, str], "Memo"] = {}


class Memo(dict):
    """What ``encode`` gives for a word, worked out once while the word stays in the memo."""

    def __init__(self, encode: Callable[[Any], Any]):
        super().__init__()
        self.encode = encode

    def __missing__(self, word):
        value = self.encode(word)
        if len(word) <= MEMO_LENGTH:
            if len(self) >= MEMO_WORDS:
                self.clear()
            self[word] = value
        return value


def read_definition(path: str) -> tuple[str, str]:
    """A tokenizer file's text, to ship with a job, and the digest that names its version."""
    with open(path, encoding="utf-8") as file:
        text = file.read()
    return text, hashlib.sha256(text.encode()).hexdigest()


def _memo(kind: str, definition: str, build: Callable[[Tokenizer], Callable]) -> Memo:
    key = kind, hashlib.sha256(definition.encode()).hexdigest()
    if key not in _memos:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        _memos[key] = Memo(build(Tokenizer.from_str(definition)))
    return _memos[key]


def token_counter(definition: str) -> Memo:
    """Tokens in a stretch of text."""
    return _memo("count", definition, lambda t: lambda text: len(t.encode(text, add_special_tokens=False)))


# Words of these characters keep their form, but for case, under Unicode normalisation, and hold no white space.
_PLAIN = re.compile("[!-~\u00A1-\u024F]+")


def _printable_bytes() -> dict[int, str]:
    """The character that byte-level vocabularies write for each byte: itself if visible, else one from U+0100 on."""
    visible = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = (b for b in range(256) if b not in visible)
    return {b: chr(b) for b in visible} | {b: chr(256 + i) for i, b in enumerate(hidden)}


def _piece_pattern(definition: str) -> str | None:
    """What the tokenizer splits lower-cased words by, if it works byte by byte after such a split."""
    parts = json.loads(definition)
    kinds = lambda step, members: [s["type"] for s in (parts[step] or {}).get(members, [])]
    known = kinds("normalizer", "normalizers") == ["NFC", "Replace", "Lowercase"] and kinds("pre_tokenizer", "pretokenizers") == ["Split", "ByteLevel"]
    # Added tokens are cut out before any split, so a word that may hold one is left to the library.
    if not known or any("<|" not in token["content"] for token in parts["added_tokens"]):
        return None
    return parts["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"]


def word_ids(definition: str) -> Memo:
    """The ids of a UTF-8 word, as little-endian 32-bit integers.

    Most new words are known pieces in a new combination, such as a word and a
    comma.  Where the tokenizer's rules allow, words are split into pieces here
    and each new piece goes straight to its merges, which takes a fraction of
    the time of a whole encoding.
    """

    def build(tokenizer: Tokenizer) -> Callable[[bytes], bytes]:
        coded = lambda ids: struct.pack(f"<{len(ids)}I", *ids)
        whole = lambda word: coded(tokenizer.encode(word, add_special_tokens=False).ids)
        pattern = _piece_pattern(definition)
        if pattern is None:
            return lambda word: whole(word.decode())
        pieces_of, merges, letters = regex.compile(pattern).findall, tokenizer.model, _printable_bytes()
        pieces = Memo(lambda piece: coded([t.id for t in merges.tokenize(piece if piece.isascii() else piece.encode().decode("latin-1").translate(letters))]))

        def encode(word: bytes) -> bytes:
            text = word.decode()
            if "<|" in text or not _PLAIN.fullmatch(text):
                return whole(text)
            return b"".join(map(pieces.__getitem__, pieces_of(text.lower())))

        return encode

    return _memo("ids", definition, build)
