"""Packing of examples into training sequences under several limits at once.

Vector bin packing by the dot-product heuristic: a sequence takes the example whose demands on tokens, segments and
loss-bearing tokens point most along the room that is left, until none fits.  Examples are dealt into groups of a
bounded size, and each group is packed by one task.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.llm.groups import by_cell, saved
from tillbook.llm.subwords import byte_tokens
from tillbook.session import ensure_importable

#: Examples that one task packs.  The last sequences of a group are the only ones that stay half empty.
GROUP = 32_768
DEMANDS = ["length", "segments", "loss_tokens"]


def place(demands: np.ndarray, limits: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(sequence number, offset) for each row of demands; offsets count the first demand.

    A row that exceeds a limit by itself gets a sequence of its own.
    """
    kinds, kind, left = np.unique(demands, axis=0, return_inverse=True, return_counts=True)
    members = np.split(np.argsort(kind.ravel(), kind="stable"), np.cumsum(left)[:-1])
    taken, share = np.zeros(len(kinds), np.int64), kinds / np.maximum(limits, 1)
    sequence, offset = np.zeros(len(demands), np.int64), np.zeros(len(demands), np.int64)
    number = 0
    for k in np.flatnonzero((kinds > limits).any(axis=1)).tolist():
        sequence[members[k]] = number + np.arange(left[k])
        number, left[k] = number + int(left[k]), 0
    while len(kinds):
        if not left.all():
            kept = left > 0
            kinds, share, left, taken = kinds[kept], share[kept], left[kept], taken[kept]
            members = [m for m, k in zip(members, kept.tolist()) if k]
            if not len(kinds):
                break
        room, at = limits.copy(), 0
        while True:
            score = np.where((kinds <= room).all(axis=1) & (left > 0), share @ (room / np.maximum(limits, 1)), -1.0)
            k = int(score.argmax())
            if score[k] < 0:
                break
            example = members[k][taken[k]]
            sequence[example], offset[example] = number, at
            taken[k] += 1
            left[k] -= 1
            at += int(kinds[k][0])
            room = room - kinds[k]
        number += 1
    return sequence, offset


def pack(examples: DataFrame, max_tokens: int = 2048, max_segments: int = 256, max_loss_tokens: int = 2048) -> DataFrame:
    """Add sequence_id and offset to examples that have the columns of ``DEMANDS``; other columns stay.

    Null demands count as 0.  The examples are read twice, so pass a written table or a checkpoint.
    """
    ensure_importable(examples.sparkSession)
    limits = np.array([max_tokens, max_segments, max_loss_tokens])

    def work(group: pa.Table) -> pa.Table:
        demands = np.stack([group[c].fill_null(0).to_numpy() for c in DEMANDS], axis=1)
        sequence, offset = place(demands, limits)
        first = group["cell"][0].as_py() << 32
        return (group.drop(["cell"]).append_column("sequence_id", pa.array(first + sequence, pa.int64()))
                .append_column("offset", pa.array(offset, pa.int64())))

    groups = max(1, -(-examples.count() // GROUP))
    kinds = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in examples.schema)
    dealt = examples.withColumn("cell", F.pmod(F.xxhash64(*examples.columns), F.lit(groups)))
    return by_cell(dealt, work, f"{kinds}, sequence_id long, offset long")


def token_pieces(documents: DataFrame, tokenizer: str, end_id: int = 1, size: int = 2048) -> DataFrame:
    """Tokenise whole texts and cut them into pieces of ``size`` ids and a rest.

    Returns doc_id, start, length, ids_crc32 (of the ids as little-endian 32-bit numbers) and doc_tokens.  Each text,
    null and empty ones included, ends with ``end_id``.
    """
    ensure_importable(documents.sparkSession)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, found = [], []
            for i, ids in byte_tokens(batch["text"], tokenizer):
                ids = np.append(ids, end_id).astype("<u4")
                for start in range(0, len(ids), size):
                    part = ids[start:start + size]
                    rows.append(i)
                    found.append((start, len(part), zlib.crc32(part), len(ids)))
            columns = np.array(found, np.int64).reshape(-1, 4).T
            yield pa.RecordBatch.from_arrays([batch["doc_id"].take(pa.array(rows, pa.int64())), *map(pa.array, columns)],
                                             names=["doc_id", "start", "length", "ids_crc32", "doc_tokens"])

    return documents.select("doc_id", "text").mapInArrow(
        run, "doc_id long, start long, length long, ids_crc32 long, doc_tokens long")


def packed_documents(documents: DataFrame, tokenizer: str, max_tokens: int = 2048) -> DataFrame:
    """Where each piece of each document lies in sequences of at most ``max_tokens`` ids; every id bears loss."""
    pieces = saved(token_pieces(documents, tokenizer, size=max_tokens))
    examples = pieces.withColumn("segments", F.lit(1).cast("long")).withColumn("loss_tokens", F.col("length"))
    return pack(examples, max_tokens, max_loss_tokens=max_tokens).drop("segments", "loss_tokens")
