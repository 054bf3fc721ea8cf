"""Token ids of whole texts, with the words already met kept in memory.

Byte-level BPE never merges across the boundary between a visible character
and the white space after it, so a text can be cut there and each word
encoded on its own. Natural text repeats most of its words, which makes a
dictionary of encoded words many times faster than encoding every text.
"""

from __future__ import annotations

import re
import struct
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import regex
from tokenizers import Tokenizer, pre_tokenizers

# How byte-level BPE splits a text before merging.
SPLIT = regex.compile(r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+""")
WORD_END = re.compile(r"(?<=\S) ")
# Characters that Python counts as white space and Unicode does not.
SEPARATORS = re.compile(r"[\x1c-\x1f]")
LATIN_END = 0x250
SEGMENT_CHARS = 1 << 20
KEPT_WORDS = 600_000
KEPT_WORD_CHARS = 48


class TextEncoder:
    """Encodes texts with a byte-level BPE vocabulary of the ``tokenizers`` library.

    ``vocabulary`` is the JSON text of the tokenizer file. Ids come as
    little-endian unsigned integers of the smallest width that holds them all
    (``dtype``). A special token spelled out in a text becomes that token, as
    in the library's own encoding; with ``plain_specials`` it is ordinary text.
    """

    def __init__(self, vocabulary: str, plain_specials: bool = False):
        self.tokenizer = Tokenizer.from_str(vocabulary)
        self.tokenizer.encode_special_tokens = plain_specials
        added = self.tokenizer.get_added_tokens_decoder().values()
        self.whole_only = [token.content for token in added if not (plain_specials and token.special)]
        self.model = self.tokenizer.model
        size = self.tokenizer.get_vocab_size(with_added_tokens=True)
        self.dtype = np.dtype("<u2" if size <= 1 << 16 else "<u4")
        byte_level = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)
        self.letters = {c: byte_level.pre_tokenize_str(chr(c))[0][0] for c in range(LATIN_END)}
        self.known: dict[str, bytes] = {}

    def encode(self, text: str | None) -> bytes:
        """The ids of ``text`` as bytes; none for an empty or missing text."""
        if not text:
            return b""
        if any(token in text for token in self.whole_only):
            return self._whole(text)
        parts = [self._segment(s) for s in _segments(text)]
        return self._whole(text) if None in parts else b"".join(parts)

    def _pack(self, ids: list[int]) -> bytes:
        return struct.pack(f"<{len(ids)}{self.dtype.char}", *ids)

    def _whole(self, text: str) -> bytes:
        return self._pack(self.tokenizer.encode(text, add_special_tokens=False).ids)

    def _word(self, word: str) -> bytes:
        """Ids of one word with its white space; only Latin script takes the short way."""
        if not word:
            return b""
        if not word.isascii() and ord(max(word)) >= LATIN_END:
            return self._whole(word)
        parts = [word] if word[1:].isalpha() and (word[0] == " " or word[0].isalpha()) else SPLIT.findall(word)
        return self._pack([token.id for part in parts for token in self.model.tokenize(part.translate(self.letters))])

    def _segment(self, text: str) -> bytes | None:
        """Ids of ``text`` word by word; None if white space before a space forbids cutting there."""
        first, *words = text.split(" ")
        last = " " + words.pop() if words else ""
        known = self.known
        long_words = {}
        for word in set(words).difference(known):
            if not word or word[-1].isspace():
                return None
            (known if len(word) <= KEPT_WORD_CHARS else long_words)[word] = self._word(" " + word)
        if first[-1:].isspace() or not text.isprintable() and SEPARATORS.search(text):
            return None
        if long_words:
            body = b"".join([long_words[w] if w in long_words else known[w] for w in words])
        else:
            body = b"".join(map(known.__getitem__, words))
        if len(known) > KEPT_WORDS:
            known.clear()
        return self._word(first) + body + self._word(last)


@lru_cache(maxsize=1)
def text_encoder(vocabulary: str, plain_specials: bool = False) -> TextEncoder:
    """The encoder that all tasks of a Python worker share, with the words it has met."""
    return TextEncoder(vocabulary, plain_specials)


def _segments(text: str) -> Iterator[str]:
    """``text`` in parts of about a million characters that end where a word ends."""
    start = 0
    while len(text) - start > SEGMENT_CHARS:
        cut = WORD_END.search(text, start + SEGMENT_CHARS)
        if not cut:
            break
        yield text[start:cut.start()]
        start = cut.start()
    yield text[start:]
