"""Encoding, token files and packing against the tokenizer itself."""

import zlib

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.samples import DOC_SCHEMA, documents, frame
from wayfarer.llm.encoding import TextEncoder, tokenizer_file
from wayfarer.llm.packing import pack, pack_lengths
from wayfarer.llm.token_files import read_tokens, write_tokens

# Made-up strings at the edges of the split patterns.
ODD = [
    None, "", "  a  b \n\n c\t", "a\xa0b  c", "<|endoftext|> x <|endoftext|>y", "don't  stoṕ ́x",
    "\x1c!\x1c! a\x1db", "日本語 テスト、。", "a" * 3000, "x\r\n\r\n y", "end ", " start", "co-op, 12,345.67!! l'été.",
]


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_encoding_by_words_equals_encoding_whole(name):
    encoder = TextEncoder(tokenizer_file(name), max_words=50)
    for texts in (ODD, [row[1] for row in documents()]):
        whole = [encoder.tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts]
        assert [found.tolist() for found in encoder.encode(pa.array(texts, pa.string()))] == whole


def expected_ids(rows, name, end_id):
    tokenizer = TextEncoder(tokenizer_file(name)).tokenizer
    return {
        row[0]: np.array(tokenizer.encode(row[1] or "", add_special_tokens=False).ids + [end_id], "<u4") for row in rows
    }


def test_token_files_round_trip(spark, scratch):
    rows = documents()
    ids = expected_ids(rows, "word_bpe_49k.json", 1)
    write_tokens(frame(spark, rows), scratch, tokenizer_file("word_bpe_49k.json"), 1)
    start = 0
    for row in sorted(read_tokens(spark, scratch).collect(), key=lambda r: r.doc_id):
        assert (row.start, row.n_tokens, bytes(row.ids)) == (start, len(ids[row.doc_id]), ids[row.doc_id].tobytes())
        start += row.n_tokens
    assert start == sum(map(len, ids.values()))
    one = rows[7][0]
    assert [bytes(r.ids) for r in read_tokens(spark, scratch, only=[one]).collect()] == [ids[one].tobytes()]


def test_packing_holds_every_token_once(spark):
    rows = documents()
    ids = expected_ids(rows, "byte_bpe_50k.json", 0)
    sequences, seen = {}, dict.fromkeys(ids, 0)
    for r in pack(frame(spark, rows), tokenizer_file("byte_bpe_50k.json"), 0, capacity=128).collect():
        assert r.ids_crc32 == zlib.crc32(ids[r.doc_id][r.start : r.start + r.length].tobytes())
        seen[r.doc_id] += r.length
        sequences.setdefault(r.sequence_id, []).append((r.offset, r.length))
    assert seen == {doc_id: len(found) for doc_id, found in ids.items()}
    for pieces in sequences.values():
        end = 0
        for offset, length in sorted(pieces):
            assert offset == end
            end += length
        assert end <= 128
    assert pack(spark.createDataFrame([], DOC_SCHEMA), tokenizer_file("byte_bpe_50k.json"), 0).count() == 0


def test_patterns_place_each_length_as_often_as_it_occurs():
    histogram = {100: 3, 60: 5, 40: 4, 1: 250}
    placed = {}
    for count, lengths in pack_lengths(histogram, 100):
        assert sum(lengths) <= 100
        for length in lengths:
            placed[length] = placed.get(length, 0) + count
    assert placed == histogram
