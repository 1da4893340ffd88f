"""Encoding and decoding whole documents with a SentencePiece model."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlens.llm.pieces import PieceEncoder, PieceModel

ROWS_OUT = 200
ENCODED = "doc_id string, ids array<int>, starts array<int>, ends array<int>"
DIGESTS = "n_tokens long, n_spanned_bytes long, ids_sha256 string, decoded_sha256 string"


def encode_pieces(docs: DataFrame, model: PieceModel) -> DataFrame:
    """doc_id, with ids and original byte spans of the pieces of ``text``; NULL counts as an empty text.

    Ids take several times the room of the text, so they leave a task a few documents at a
    time.
    """

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder = PieceEncoder(model)
        for batch in batches:
            for first in range(0, len(batch), ROWS_OUT):
                part = batch.iloc[first : first + ROWS_OUT]
                rows = []
                for value in part["text"]:
                    packed = encoder.encode(value or "")
                    starts, ends = encoder.spans(value or "", packed)
                    rows.append((np.frombuffer(packed, dtype="<i4"), starts.astype(np.int32), ends.astype(np.int32)))
                yield pd.DataFrame(rows, columns=["ids", "starts", "ends"]).assign(doc_id=part["doc_id"].to_numpy())

    # Ids travel as text: a column of numbers with NULLs would reach Python as floats.
    texts = docs.select(F.col("doc_id").cast("string").alias("doc_id"), "text")
    encoded = texts.mapInPandas(run, ENCODED)
    return encoded.withColumn("doc_id", F.col("doc_id").cast(docs.schema["doc_id"].dataType))


def encoding_digests(text: Column, model: PieceModel) -> Column:
    """Digests of the ids (with begin and end ids) and of the text decoded from them.

    ``n_spanned_bytes`` counts the source bytes inside piece spans: all of them, when every
    piece is aligned. NULL counts as an empty text.
    """

    def run(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        encoder = PieceEncoder(model)
        for batch in batches:
            rows = []
            for value in batch:
                packed = encoder.encode(value or "")
                starts, ends = encoder.spans(value or "", packed)
                covered = int(ends[-1] - starts[0] - np.maximum(starts[1:] - ends[:-1], 0).sum()) if len(ends) else 0
                whole = encoder.begin + packed + encoder.end
                decoded = encoder.decode([whole])[0].encode()
                digests = (hashlib.sha256(data).hexdigest() for data in (whole, decoded))
                rows.append((len(whole) // 4, covered, *digests))
            yield pd.DataFrame(rows, columns=[part.split()[0] for part in DIGESTS.split(", ")])

    return F.pandas_udf(run, DIGESTS)(text)
