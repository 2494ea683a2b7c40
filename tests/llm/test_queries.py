"""The jobs over stored tables: their digests against plain recomputation with the tokenizer libraries."""

import hashlib
import zlib

import pytest

from cinderlake.llm import queries, simhash
from cinderlake.llm.byte_bpe import load_encoding
from cinderlake.llm.encoding import pack_ids, text_encoder, tokenizer_file


@pytest.fixture(scope="module")
def texts(spark, small_dir):
    return {r.doc_id: r.text or "" for r in queries.table(spark, small_dir, "documents").select("doc_id", "text").collect()}


def test_token_file_digests(spark, small_dir, texts):
    tokenizer, start = text_encoder(tokenizer_file("word_bpe_49k.json")).tokenizer, 0
    found = {r.doc_id: r for r in queries.seekable_token_files(spark, small_dir).collect()}
    assert found.keys() == texts.keys()
    for doc_id in sorted(texts):
        ids = [*tokenizer.encode(texts[doc_id], add_special_tokens=False).ids, 2]
        row = found[doc_id]
        assert (row.start, row.n_tokens, row.ids_crc32) == (start, len(ids), zlib.crc32(pack_ids(ids)))
        start += len(ids)


def test_piece_digests(spark, small_dir, texts):
    tokenizer = text_encoder(tokenizer_file("byte_bpe_50k.json")).tokenizer
    ids = {doc_id: [*tokenizer.encode(text, add_special_tokens=False).ids, 0] for doc_id, text in texts.items()}
    pieces = queries.packed_sequences(spark, small_dir).collect()
    assert sum(p.length for p in pieces) == sum(map(len, ids.values()))
    for p in pieces:
        assert p.doc_tokens == len(ids[p.doc_id])
        assert p.ids_crc32 == zlib.crc32(pack_ids(ids[p.doc_id][p.start:p.start + p.length]))


def test_byte_bpe_digests(spark, small_dir, texts):
    encoding = load_encoding(tokenizer_file("byte_bpe_multi_50k.tiktoken"))
    for row in queries.byte_bpe_round_trip(spark, small_dir).collect():
        ids = encoding.encode_ordinary(texts[row.doc_id])
        assert (row.n_tokens, row.ids_sha256) == (len(ids), hashlib.sha256(pack_ids(ids)).hexdigest())
        assert row.decoded_sha256 == hashlib.sha256(texts[row.doc_id].encode()).hexdigest()


def test_verdict_columns(spark, small_dir, texts):
    scores = queries.toxicity_scores(spark, small_dir).collect()
    assert {r.doc_id for r in scores} == texts.keys()
    assert all(r.held_out == (zlib.crc32(str(r.doc_id).encode()) % 5 == 0) and r.predicted == int(r.score >= 0.5) for r in scores)
    assert all(r.over_limit == (r.n_tokens > 4096) for r in queries.token_counts(spark, small_dir).collect())
    for row in queries.near_copy_groups(spark, small_dir).collect():
        assert row.fingerprint == f"{simhash.fingerprint(texts[row.doc_id], 3, 42) & (1 << 64) - 1:016x}"
