"""Byte-pair encoding and decoding of whole texts at forced boundaries.

Ids are kept packed, as little-endian unsigned 32-bit integers in a binary column: the form that
training data files have, and a quarter of the cost of an array column between Spark and Python.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.llm.batches import ROWS_AT_ONCE, parts
from kestrel.llm.fragments import FragmentEncoder, byte_alphabet, token_bytes

# Rows encoded together with a vocabulary of whole words: more of them share more words.
WORD_ROWS = 1024


def encode(text: Column | str, tokenizer: str, remembered: int = 200_000) -> Column:
    """The packed ids of each whole text under the vocabulary file ``tokenizer``.

    Same ids as the tokenizers library gives with ``add_special_tokens=False``, neither truncated
    nor padded. Null and empty texts have no ids (empty binary). Each Python worker keeps the ids
    of about ``remembered`` fragments, at some 250 bytes each; more of them save time.
    """

    @F.arrow_udf("binary")
    def packed_ids(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder = FragmentEncoder.of(tokenizer, remembered)
        for few in parts(batches, WORD_ROWS if encoder.whole_words else ROWS_AT_ONCE):
            yield pa.array(encoder.encode(few.to_pylist()), pa.binary())

    return packed_ids(text)


@lru_cache(maxsize=2)
def _pieces_by_id(tokenizer: str) -> list[bytes]:
    from tokenizers import Tokenizer

    loaded, alphabet = Tokenizer.from_file(tokenizer), byte_alphabet()
    vocabulary = loaded.get_vocab(with_added_tokens=True)
    pieces = [b""] * (max(vocabulary.values()) + 1)
    for token, i in vocabulary.items():
        pieces[i] = token_bytes(token, alphabet)
    return pieces


def decode(ids: Column | str, tokenizer: str) -> Column:
    """The text that packed ids of a byte-level vocabulary stand for, special tokens included.

    Null ids give null. Bytes that form no character become U+FFFD.
    """

    @F.arrow_udf("string")
    def text(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        piece = _pieces_by_id(tokenizer).__getitem__
        for few in parts(batches):
            yield pa.array(
                (
                    None
                    if packed is None
                    else b"".join(map(piece, np.frombuffer(packed, "<u4").tolist())).decode(
                        errors="replace"
                    )
                    for packed in few.to_pylist()
                ),
                pa.string(),
            )

    return text(ids)


def token_digests(documents: DataFrame, tokenizer: str) -> DataFrame:
    """Per document its number of tokens and digests of its ids and of the text they decode to.

    Comparing ``decoded_sha256`` with the digest of the text shows that the round trip is exact.
    """
    encoded = documents.select("doc_id", encode("text", tokenizer).alias("ids"))
    decoded = encoded.select("doc_id", "ids", decode("ids", tokenizer).alias("decoded"))
    return decoded.select(
        "doc_id",
        F.expr("cast(length(ids) div 4 as bigint)").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"),
    )


def token_digests_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    documents = spark.read.parquet(f"{sf_dir}/documents.parquet")
    return token_digests(documents, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
