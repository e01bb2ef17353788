"""Subword token counts of whole documents, without keeping any token ids.

Each worker counts the pieces of a distinct pre-token once, joins the counts to the pre-tokens of its documents and
adds them up per document, so nothing is shuffled.  Null text counts as empty: 0 bytes, 0 tokens.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from tillbook.llm.subwords import piece_counts
from tillbook.session import ensure_importable


def token_counts(documents: DataFrame, model: str, limit: int = 4096) -> DataFrame:
    """doc_id, n_bytes, n_tokens and over_limit for each row of documents (doc_id, text).

    ``model`` is the path of a sentencepiece model that every node can read.
    """
    ensure_importable(documents.sparkSession)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts = piece_counts(batch["text"], model)
            sizes = pc.fill_null(pc.binary_length(batch["text"]), 0).cast(pa.int64())
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], sizes, pa.array(counts, pa.int64()), pa.array(np.greater(counts, limit))],
                names=["doc_id", "n_bytes", "n_tokens", "over_limit"])

    return documents.select("doc_id", "text").mapInArrow(
        run, "doc_id long, n_bytes long, n_tokens long, over_limit boolean")
