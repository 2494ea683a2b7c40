"""Encode whole texts with a subword tokenizer, looking each repeated word up.

Subword tokenizers split a text into words before merging, and a new word always
begins at a space that stands before a visible character. A text cut at those spaces
therefore encodes to the same ids as the whole text, and the ids of a repeated word can
be kept in a table of bounded size instead of being merged again.
"""

from __future__ import annotations

import os
import re
from array import array
from collections.abc import Callable, Iterator
from functools import cache

SPACE_BEFORE_WORD = re.compile(r" (?=\S)")
OTHER_SPACE = re.compile(r" (?:\s|\Z)")
#: ASCII letters and the Latin-1 letters that are single characters in every normal form.
LATIN_LETTERS = "".join(c for c in map(chr, range(0x41, 0x100)) if c.isalpha() and c not in "\u00aa\u00b5\u00ba")
#: Letters, then ASCII marks other than the apostrophe, which can open an English ending.
PLAIN_WORD = re.compile(rf"([{LATIN_LETTERS}]+)([!-&(-/:-@\[-`{{-~]*)")
LINE_BREAK = re.compile(r"(?<=\S)\n(?=\S)")
ID_BYTES = 4


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Path of a tokenizer file; the folder defaults to the variable TOKENIZER_DIR."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def split_words(text: str) -> list[str]:
    """Cut a text at each space before a visible character, dropping that space."""
    return SPACE_BEFORE_WORD.split(text) if OTHER_SPACE.search(text) else text.split(" ")


def pack_ids(ids: list[int]) -> bytes:
    """Token ids as little-endian unsigned 32-bit integers."""
    packed = array("I", ids)
    if packed.itemsize != ID_BYTES or os.sys.byteorder != "little":
        return b"".join(i.to_bytes(ID_BYTES, "little") for i in ids)
    return packed.tobytes()


class WordTable(dict):
    """Values of words, worked out when first asked for, in bounded memory.

    A word enters the table when it comes a second time within the last ``limit // 2`` new
    words, so the many words that a corpus holds once don't push out the common ones.
    """

    def __init__(self, value_of: Callable[[str], object], limit: int = 400_000):
        super().__init__()
        self.value_of, self.limit, self.recent = value_of, limit, {}

    def __missing__(self, word: str):
        value = self.recent.pop(word, None)
        if value is not None:
            if len(self) >= self.limit:
                self.clear()
            self[word] = value
            return value
        value = self.value_of(word)
        if len(self.recent) >= self.limit // 2:
            self.recent.clear()
        self.recent[word] = value
        return value


class TextEncoder:
    """Whole texts to packed token ids, as ``Tokenizer.encode`` without special tokens gives them.

    Latin letters, the ASCII marks after them and a line break between visible characters are
    always separate words to the byte-level tokenizers, so each is looked up apart, and plain
    letters go straight to the merge model in the spelling that the tokenizer's own first
    steps give each letter. All other words pass through the whole tokenizer.
    """

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.model = self.tokenizer.model
        self.spelling = str.maketrans({letter: self.spelled(letter) for letter in LATIN_LETTERS})
        self.space = self.spelled(" a").removesuffix(self.spelled("a"))
        self.spaced = WordTable(lambda word: self.word(word, " ", self.space))
        self.bare = WordTable(lambda word: self.word(word, "", ""), limit=100_000)
        self.line_break = self.packed("\n")

    def spelled(self, text: str) -> str:
        normalizer = self.tokenizer.normalizer
        text = normalizer.normalize_str(text) if normalizer else text
        return "".join(piece for piece, _ in self.tokenizer.pre_tokenizer.pre_tokenize_str(text))

    def packed(self, text: str) -> bytes:
        return pack_ids(self.tokenizer.encode(text, add_special_tokens=False).ids)

    def word(self, word: str, space: str, spelled_space: str) -> bytes:
        """Packed ids of a word that follows a space, or of one that follows none."""
        if plain := PLAIN_WORD.fullmatch(word):
            letters, marks = plain.groups()
            if marks:
                return (self.spaced if space else self.bare)[letters] + self.bare[marks]
            return pack_ids([t.id for t in self.model.tokenize(spelled_space + letters.translate(self.spelling))])
        first, *lines = LINE_BREAK.split(word)
        if not lines:
            return self.packed(space + word)
        return self.line_break.join([(self.spaced if space else self.bare)[first], *map(self.bare.__getitem__, lines)])

    def encode(self, text: str | None) -> bytes:
        """A null text counts as empty."""
        first, *rest = split_words(text or "")
        return self.bare[first] + b"".join(map(self.spaced.__getitem__, rest))


@cache
def text_encoder(path: str) -> TextEncoder:
    """One encoder for each Python worker and file."""
    return TextEncoder(path)


def rows_of(batches: Iterator, *names: str) -> Iterator[tuple]:
    """The rows of Arrow batches as tuples of the named columns, in order."""
    for batch in batches:
        yield from zip(*(batch.column(name).to_pylist() for name in names), strict=True)
