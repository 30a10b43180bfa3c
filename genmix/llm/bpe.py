"""Byte-pair encoding and decoding of text columns.

Texts are split into words in Spark tasks, each distinct word is encoded once
and ids are joined back by position (`genmix.llm.wordtable`). Decoding joins
every id to its piece.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from genmix.llm.arrow import (list_column, row_chunks, schema_with, text_chunks,
                              with_column)
from genmix.llm.wordtable import word_table

# Ids are decoded in chunks of about this many.
CHUNK_IDS = 1 << 20


def encode(df: DataFrame, tokenizer_path: str, text_column: str = "text",
           ids_column: str = "ids") -> DataFrame:
    """Add each text's token ids (array of int), without special start or end tokens.

    The ids equal those of the ``tokenizers`` library for the whole text. A null
    or empty text has no ids. All columns are kept; a column named like
    ``ids_column`` is an error.
    """
    at = df.columns.index(text_column)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = word_table(tokenizer_path)
        for batch in batches:
            for first, end in text_chunks(batch.column(at)):
                part = batch.slice(first, end - first)
                ids, offsets = table.encode([x or "" for x in part.column(at).to_pylist()])
                yield with_column(part, ids_column, list_column(ids, offsets, pa.int32()))

    return df.mapInArrow(run, schema_with(df, ids_column, "array<int>"))


def id_pieces(tokenizer_path: str) -> pa.Array:
    """The piece of every id, in id order."""
    tokenizer = Tokenizer.from_file(tokenizer_path)
    size = max(tokenizer.get_vocab(with_added_tokens=True).values()) + 1
    return pa.array([tokenizer.id_to_token(i) or "" for i in range(size)], pa.string())


def decode(df: DataFrame, tokenizer_path: str, ids_column: str = "ids",
           text_column: str = "decoded") -> DataFrame:
    """Add the text of each row's ids, special tokens included.

    For tokenizer files without a decoder (such as those with word-end marks)
    the text is the pieces with one blank between them. Null or empty ids give
    an empty text.
    """
    at = df.columns.index(ids_column)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = Tokenizer.from_file(tokenizer_path)
        pieces = id_pieces(tokenizer_path) if tokenizer.decoder is None else None
        for batch in batches:
            sizes = np.asarray(pc.list_value_length(batch.column(at)).fill_null(0))
            for first, end in row_chunks(sizes, CHUNK_IDS):
                part = batch.slice(first, end - first)
                lists = part.column(at).fill_null([])
                if pieces is None:
                    texts = pa.array(tokenizer.decode_batch(
                        lists.to_pylist(), skip_special_tokens=False), pa.string())
                else:
                    offsets = np.concatenate([[0], np.cumsum(sizes[first:end])])
                    found = pa.ListArray.from_arrays(pa.array(offsets, pa.int32()),
                                                     pieces.take(lists.flatten()))
                    texts = pc.binary_join(found, " ")
                yield with_column(part, text_column, texts)

    return df.mapInArrow(run, schema_with(df, text_column, "string"))
