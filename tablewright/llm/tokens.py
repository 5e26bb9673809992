"""Token ids of whole texts, equal to those of a tokenizer file but several times faster.

Both kinds of byte-pair files in use, with and without word ends, become tables of merge ranks
for a faster encoder. It knows no word ends, so in texts for the second kind a mark is put
after each word: joining a word's last byte with the mark is the first merge of all, as the
file's own model starts with that byte and the word's end as one. The few texts that hold the
mark or a special token's name go to the tokenizer itself.
"""

from __future__ import annotations

import json
import os
import re
import unicodedata

import numpy as np
import pandas as pd
import regex

MARK = "\x01"
# White space as the tokenizers' own pattern language has it; Python's has four control characters more.
_SPACE = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
_CONTRACTED = "'s|'t|'re|'ve|'m|'ll|'d|"
_LEADING_SPACE = _CONTRACTED + r" ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
_WORDS = regex.compile(_CONTRACTED + rf"\p{{L}}+|\p{{N}}|[^{_SPACE}\p{{L}}\p{{N}}]+")
_ASCII_WORDS = re.compile(_CONTRACTED + r"[a-z]+|[0-9]|[^\sa-z0-9]+", re.ASCII)

_loaded: dict[str, TextEncoder] = {}


def tokenizer_path(name: str, folder: str | None = None) -> str:
    """A tokenizer file's path in ``folder``, by default the one that ``TOKENIZER_DIR`` names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def _bytes_of_characters() -> dict[str, int]:
    """The byte that each character of a byte-level vocabulary stands for.

    Printable characters of Latin-1 stand for themselves, the other bytes in ascending order
    for the characters from 256 on.
    """
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}


class TextEncoder:
    """Encodes texts to little-endian unsigned 32-bit ids with one tokenizer file."""

    def __init__(self, path: str) -> None:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tiktoken import Encoding
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        with open(path, encoding="utf-8") as file:
            settings = json.load(file)
        end, of = settings["model"]["end_of_word_suffix"], _bytes_of_characters()
        self.marks_words = end is not None
        ranks = {}
        for token, rank in settings["model"]["vocab"].items():
            word = token.removesuffix(end) if end else token
            raw = bytes(of[c] for c in word)
            if not end or MARK.encode() not in raw:
                ranks[raw + MARK.encode() if word != token else raw] = rank
        special = [t["content"] for t in settings["added_tokens"]]
        self.unusual = special + [MARK] * self.marks_words
        if end:  # the mark alone is never left over, but every single byte needs a rank
            ranks[MARK.encode()] = max(ranks.values()) + len(special) + 1
        pattern = rf"[^{MARK}\s]+{MARK}" if end else _LEADING_SPACE
        self.encoding = Encoding(os.path.basename(path), pat_str=pattern, mergeable_ranks=ranks, special_tokens={})

    def encode(self, text: str) -> bytes:
        if not any(name in text for name in self.unusual):
            try:
                marked = self._marked(text) if self.marks_words else text
                return self.encoding.encode_to_numpy(marked, disallowed_special=()).astype("<u4").tobytes()
            except ValueError:  # its patterns give up on very long runs of white space
                pass
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes()

    def _marked(self, text: str) -> str:
        """The text as the file's normalizer leaves it, but for white space, with a mark after each word."""
        if text.isascii():
            return _ASCII_WORDS.sub(rf"\g<0>{MARK}", text.lower())
        # Python lower-cases a sigma by its place in the word, the normalizer doesn't
        lower = self.tokenizer.normalizer.normalize_str(text) if "\u03a3" in text else unicodedata.normalize("NFC", text).lower()
        return _WORDS.sub(rf"\g<0>{MARK}", lower)


def encode_texts(path: str, texts: pd.Series) -> list[bytes]:
    """Ids of ``texts`` (null: none) by the worker's own encoder for a tokenizer file, loaded once."""
    if path not in _loaded:
        _loaded[path] = TextEncoder(path)
    return [_loaded[path].encode(t) for t in texts.fillna("")]
