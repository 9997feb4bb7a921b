"""Token ids of whole texts by a tokenizer file of the ``tokenizers`` library."""

from __future__ import annotations

import functools
import json
import re
import struct

import numpy as np
from tokenizers import Tokenizer

#: Word encodings kept by each Python worker, about 150 bytes each; all are forgotten beyond it. A
#: worker shares its machine's memory with Spark, and a dict doubles its own just above this size.
KEPT_WORDS = 690_000
#: White space next to white space, or the mark put before words that follow no space.
_ODD = re.compile(r"\s\s|\0")


def _byte_letters() -> dict[int, int]:
    """Byte-level vocabularies write printable Latin-1 bytes as themselves, and the others as U+0100 and up."""
    printable = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = [byte for byte in range(256) if byte not in printable]
    return {byte: 256 + place for place, byte in enumerate(others)}


class _Words(dict):
    """The ids of each word met so far, found by the library when a word is new.

    A key is the word alone where a space stands before it, and has a NUL in front otherwise.
    """

    def __init__(self, tokenizer: Tokenizer):
        self.tokenizer = tokenizer
        self.model = tokenizer.model
        self.letters = _byte_letters()
        self.space = chr(self.letters[ord(" ")])

    def __missing__(self, key: str) -> bytes:
        bare = key[:1] == "\0"
        word = key[1:] if bare else key
        if word.isalpha():  # the tokenizer's splitter leaves letters, and a space before them, together
            letters = word if word.isascii() else word.encode().decode("latin-1").translate(self.letters)
            tokens = self.model.tokenize(letters if bare else self.space + letters)
            ids = struct.pack(f"<{len(tokens)}I", *[token.id for token in tokens])
        elif word[-1:] in (",", ".") and word[:-1].isalpha():
            ids = self[key[:-1]] + self["\0" + word[-1]]
        else:
            ids = encode_whole(self.tokenizer, word if bare or word == "\n" else " " + word)
        self[key] = ids
        return ids


def encode_whole(tokenizer: Tokenizer, text: str) -> bytes:
    return np.array(tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes()


class TextEncoder:
    """Encodes texts to little-endian unsigned 32-bit ids, without special tokens added.

    A byte-level BPE splits text ahead of a single space or line feed whatever stands around
    it, so such a text is encoded word by word, and each distinct word only once. Texts with
    runs of white space, and other kinds of tokenizer, are encoded whole. Both ways give the
    ids that the library gives for the whole text.
    """

    def __init__(self, text: str):
        spec = json.loads(text)
        split = spec.get("pre_tokenizer") or {}
        self.by_word = (
            split.get("type") == "ByteLevel"
            and split.get("use_regex", True)
            and not split.get("add_prefix_space")
            and not spec.get("normalizer")
            and not any(
                t["lstrip"] or t["rstrip"] or t["single_word"] or t["content"].isalpha() or re.search(r"\s", t["content"])
                for t in spec.get("added_tokens", [])
            )
        )
        self.tokenizer = Tokenizer.from_str(text)
        self.words = _Words(self.tokenizer)

    def encode(self, text: str | None) -> bytes:
        """The ids of a text; a null text has none."""
        if not text:
            return b""
        if not self.by_word or _ODD.search(text):
            return encode_whole(self.tokenizer, text)
        if len(self.words) > KEPT_WORDS:
            self.words.clear()
        return b"".join(map(self.words.__getitem__, ("\0" + text.replace("\n", " \n \0")).split(" ")))


def read_tokenizer(path: str) -> str:
    """A tokenizer file's text, read on the driver and sent with the tasks that use it."""
    with open(path, encoding="utf-8") as file:
        return file.read()


@functools.lru_cache(maxsize=2)
def text_encoder(spec: str) -> TextEncoder:
    """One encoder for each tokenizer in a Python worker, kept from task to task."""
    return TextEncoder(spec)
