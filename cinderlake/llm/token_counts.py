"""Count the tokens of whole texts for a sentencepiece model without encoding most words.

The vocabulary is examined once, before any text is read: a word whose marked form is in it and
encodes to that single piece always counts one. Since no piece holds a space mark after another
character, words never merge across a space, so a text's count is the sum over its words. Only
words that are not proven single are merged, and repeated ones are looked up.
"""

from __future__ import annotations

import re
from functools import cache

import pyarrow as pa
from pyspark.sql import DataFrame

from cinderlake.llm.encoding import WordTable, rows_of

SPACE_MARK = "▁"
SPACE_AFTER_OTHER = re.compile(r"(?<=[^ ]) ")
COUNTS = "doc_id long, n_bytes long, n_tokens long"


@cache
def load_model(path: str):
    from sentencepiece import SentencePieceProcessor

    return SentencePieceProcessor(model_file=path)


def single_token_words(path: str) -> frozenset[str]:
    """Words that, after a space, encode as exactly one token. Raises ValueError if words can merge across spaces."""
    model = load_model(path)
    pieces = [model.id_to_piece(i) for i in range(model.vocab_size())]
    if any(re.search(rf"[^{SPACE_MARK}]{SPACE_MARK}", piece) for piece in pieces):
        raise ValueError("the vocabulary joins words across spaces")
    words = [piece[1:] for piece in pieces if piece[0] == SPACE_MARK and SPACE_MARK not in piece[1:]]
    return frozenset(word for word, ids in zip(words, model.encode(words), strict=True) if len(ids) == 1)


class TokenCounter:
    """Token counts of texts; ``single`` holds the words proven to be one token."""

    def __init__(self, path: str, single: frozenset[str]):
        model = load_model(path)
        self.words = WordTable(lambda word: 1 if word in single else len(model.encode(word)) if word else 1)

    def count(self, text: str | None) -> int:
        if not text:
            return 0
        text = text.replace(SPACE_MARK, " ")
        plain = "  " not in text and text[0] != " "
        return sum(map(self.words.__getitem__, text.split(" ") if plain else SPACE_AFTER_OTHER.split(text)))


@cache
def token_counter(path: str, single: frozenset[str]) -> TokenCounter:
    return TokenCounter(path, single)


def count_tokens(docs: DataFrame, model: str) -> DataFrame:
    """doc_id, n_bytes (UTF-8) and n_tokens of each whole text; null and empty texts have none of either.

    ``docs`` needs doc_id and text; other columns are ignored and repeated rows are counted each.
    """
    single = single_token_words(model)

    def count(batches):
        counter = token_counter(model, single)
        for batch in batches:
            texts = batch.column("text").to_pylist()
            yield pa.RecordBatch.from_arrays([
                batch.column("doc_id").cast(pa.int64()),
                pa.array([len(text.encode()) if text else 0 for text in texts], pa.int64()),
                pa.array(map(counter.count, texts), pa.int64())], ["doc_id", "n_bytes", "n_tokens"])

    return docs.select("doc_id", "text").mapInArrow(count, COUNTS)
