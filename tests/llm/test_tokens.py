"""Encoding and packing, against the tokenizers library and by exact round trips."""

import os
import random
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from kestrel.llm import bpe, packing
from kestrel.llm.cutting_stock import fill_bins
from kestrel.llm.fragments import FragmentEncoder

BYTES, WORDS = (
    os.path.join(os.environ["TOKENIZER_DIR"], f) for f in ("byte_bpe_50k.json", "word_bpe_49k.json")
)


@pytest.mark.parametrize("path", [BYTES, WORDS])
def test_fragments_encode_like_whole_texts(path):
    letters = list("aeslrtdvm '’.,!(\n\t 　é1２=<|>$%́\x1c\x85ßΣ中😀‍-_")
    pick = random.Random(7)
    texts = ["".join(pick.choices(letters, k=pick.randint(0, 30))) for _ in range(4000)]
    texts += ["", "a  b", "x<|endoftext|> y", "<|ENDOFTEXT|>", "we'll 's ''s", "x" * 5000]
    encoder, plain = FragmentEncoder(path, remembered=500), Tokenizer.from_file(path)
    for text, ids in zip(texts, encoder.encode(texts), strict=True):
        assert np.frombuffer(ids, "<u4").tolist() == plain.encode(text, add_special_tokens=False).ids


def test_plain_words_skip_normalizing_and_splitting():
    text = "Zwölf größere maße naïve words zwölf"
    encoder = FragmentEncoder(WORDS, remembered=500)
    expected = encoder.tokenizer.encode(text, add_special_tokens=False).ids
    encoder.tokenizer = None
    assert np.frombuffer(next(encoder.encode([text])), "<u4").tolist() == expected


def test_round_trip(odd_documents, no_documents):
    ids = odd_documents.withColumn("ids", bpe.encode("text", BYTES))
    back = ids.withColumn("back", bpe.decode("ids", BYTES))
    assert all((r.text or "") == r.back for r in back.collect())
    assert bpe.token_digests(odd_documents, BYTES).count() == odd_documents.count()
    assert bpe.token_digests(no_documents, BYTES).count() == 0


def test_every_token_has_one_place(spark, odd_documents, no_documents):
    pieces = packing.token_pieces(odd_documents, WORDS, end_id=2)
    rows = packing.pack(pieces).collect()
    assert sum(r.length for r in rows) == sum(r.doc_tokens for r in rows if r.start == 0)
    assert all(zlib.crc32(r.ids) == r.ids_crc32 and len(r.ids) == 4 * r.length for r in rows)
    filled = {}
    for r in sorted(rows, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == filled.get(r.sequence_id, 0)
        filled[r.sequence_id] = r.offset + r.length
    assert max(filled.values()) <= packing.SEQUENCE_TOKENS
    assert sorted(filled) == list(range(len(filled)))
    assert packing.packed_documents(no_documents, WORDS, 2).count() == 0


def test_packed_sequences_hold_the_tokens_of_every_document(spark):
    texts = [f"The {n} cats sat on the mat. " * (40 * n) for n in range(1, 30)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    plain, sequences, documents = Tokenizer.from_file(WORDS), {}, {}
    rows = packing.packed_documents(docs, WORDS, end_id=2).collect()
    for r in sorted(rows, key=lambda r: (r.sequence_id, r.offset)):
        sequences.setdefault(r.sequence_id, []).extend(np.frombuffer(r.ids, "<u4").tolist())
    for r in sorted(rows, key=lambda r: (r.doc_id, r.start)):
        held = sequences[r.sequence_id][r.offset : r.offset + r.length]
        documents.setdefault(r.doc_id, []).extend(held)
    for doc_id, text in enumerate(texts):
        assert documents[doc_id] == [*plain.encode(text, add_special_tokens=False).ids, 2]


def test_many_items_leave_little_padding(spark):
    items = spark.range(20_000).select(
        (F.pmod(F.xxhash64("id"), F.lit(1500)) + 1).alias("length"), F.lit("x").alias("offset")
    )
    packed = packing.pack(items)
    ends = packed.groupBy("sequence_id").agg(F.sum("length").alias("n"))
    full = ends.agg(F.sum("n") / F.count("*") / 4096, F.max("n")).first()
    assert packed.count() == 20_000 and full[0] > 0.98 and full[1] <= 4096


def test_bins_hold_every_item_once():
    sizes, demand = np.array([7, 3, 5]), np.array([40, 11, 1])
    held = dict.fromkeys(sizes.tolist(), 0)
    bins = fill_bins(sizes, demand, 16)
    for pattern, uses in bins:
        assert sum(size * n for size, n in pattern.items()) <= 16
        for size, n in pattern.items():
            held[size] += n * uses
    assert held == dict(zip(sizes.tolist(), demand.tolist(), strict=True))
    assert sum(uses for _, uses in bins) <= 23  # two sevens to a bin, the rest beside and after
    assert fill_bins(np.array([], dtype=int), np.array([], dtype=int), 16) == []
