"""Packing of documents into training sequences of fixed length.

Shortest-pack-first over the histogram of lengths: lengths are placed from the
longest to the shortest, each into the packs with most room, and only counts of
packing patterns are kept.  Patterns are then joined back to the documents by
the rank of each piece among the pieces of its length, so the driver handles a
histogram and patterns, never documents.
"""

from __future__ import annotations

import zlib
from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wardlake.llm.common import read_table, stored, tokenizer_file
from wardlake.llm.tokens import encoder, slices


class Placement(NamedTuple):
    """Pieces of one length, by rank from ``first_rank``, in equal packs: each
    of ``packs`` sequences from ``first_sequence`` takes ``each`` of them, one
    after the other from ``offset``."""

    length: int
    first_rank: int
    packs: int
    each: int
    first_sequence: int
    offset: int


def pack_histogram(histogram: dict[int, int], size: int) -> list[Placement]:
    """Place ``histogram[length]`` pieces of every length into packs of at
    most ``size``.  Works on counts: equal packs are one pattern."""
    by_room: dict[int, list[tuple[int, tuple]]] = {}  # room left -> (packs, ((length, each), ...))

    def keep(room: int, packs: int, content: tuple) -> None:
        if packs:
            by_room.setdefault(room, []).append((packs, content))

    for length in sorted(histogram, reverse=True):
        left = histogram[length]
        while left:
            rooms = sorted((r for r in by_room if r >= length), reverse=True)
            if not rooms:
                each = size // length
                full, rest = divmod(left, each)
                keep(size - each * length, full, ((length, each),))
                keep(size - rest * length, int(rest > 0), ((length, rest),))
                break
            room = rooms[0]
            # As many as bring these packs level with the next ones at once.
            level = rooms[1] if len(rooms) > 1 else 0
            each = min(room // length, max(1, -(-(room - level) // length)))
            packs, content = by_room[room].pop()
            if not by_room[room]:
                del by_room[room]
            if left < each:
                each = left
            used = min(packs, left // each)
            keep(room - each * length, used, (*content, (length, each)))
            keep(room, packs - used, content)
            left -= used * each

    placements, ranks, sequence = [], Counter(), 0
    for room in sorted(by_room):
        for packs, content in by_room[room]:
            offset = 0
            for length, each in content:
                placements.append(Placement(length, ranks[length], packs, each, sequence, offset))
                ranks[length] += packs * each
                offset += length * each
            sequence += packs
    return placements


def cut_pieces(docs: DataFrame, tokenizer: str, end_id: int, size: int, keep_ids: bool) -> DataFrame:
    """Encode texts, end each with ``end_id`` and cut it every ``size`` ids.
    ``part`` and ``rank_in_part`` number the pieces of one length."""
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, seen = TaskContext.get().partitionId(), np.zeros(size + 1, np.int64)
        for batch in slices(batches):
            ids, offsets = encoder(tokenizer).encode(batch["text"])
            ids = np.insert(ids, offsets[1:], end_id).astype("<u4")
            offsets = offsets + np.arange(len(offsets))
            total = np.diff(offsets)
            count = -(-total // size)
            doc = np.repeat(np.arange(len(total)), count)
            start = (np.arange(len(doc)) - np.repeat(np.cumsum(count) - count, count)) * size
            length = np.minimum(size, total[doc] - start)
            order = np.argsort(length, kind="stable")
            first = np.searchsorted(length[order], length[order])
            rank = np.empty(len(doc), np.int64)
            rank[order] = seen[length[order]] + np.arange(len(doc)) - first
            seen += np.bincount(length, minlength=size + 1)
            at = offsets[doc] + start
            raw = memoryview(ids).cast("B")
            crc = [zlib.crc32(raw[4 * a:4 * (a + n)]) for a, n in zip(at.tolist(), length.tolist())]
            columns = {"doc_id": batch["doc_id"].take(pa.array(doc)), "start": start, "length": length,
                       "ids_crc32": np.array(crc, np.int64), "doc_tokens": total[doc],
                       "part": np.full(len(doc), part, np.int32), "rank_in_part": rank}
            if keep_ids:
                columns["ids"] = pa.ListArray.from_arrays(pa.array(np.append(at, offsets[-1]).astype(np.int32)),
                                                          pa.array(ids.astype(np.int32)))
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns.values()], names=list(columns))

    schema = ("doc_id long, start long, length long, ids_crc32 long, doc_tokens long, part int, rank_in_part long"
              + ", ids array<int>" * keep_ids)
    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(cut, schema)


def pack(docs: DataFrame, tokenizer: str, end_id: int, size: int = 2048, keep_ids: bool = True) -> DataFrame:
    """Pack all documents into sequences of at most ``size`` ids.

    One row per piece of a document: ``doc_id``, ``start`` and ``length`` in
    the document, ``ids_crc32``, ``doc_tokens``, ``sequence_id`` and ``offset``
    in the sequence, and the ``ids`` if wanted.  A null or empty text is one
    piece that holds only ``end_id``.  Repeated rows and null document ids are
    packed like any other row, other columns are ignored, and no documents
    give no rows.
    """
    spark = docs.sparkSession
    pieces = stored(cut_pieces(docs, tokenizer, end_id, size, keep_ids), "packing-pieces")
    counts = pieces.groupBy("length", "part").agg(F.count("*").alias("n"))
    earlier = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    bases = counts.select("length", "part", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("base"))
    # At most ``size`` rows: one per length.
    histogram = {r["length"]: r["n"] for r in pieces.groupBy("length").agg(F.count("*").alias("n")).collect()}
    table = np.array(sorted(pack_histogram(histogram, size)), np.int64).reshape(-1, len(Placement._fields))
    shared = spark.sparkContext.broadcast(table)

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        length, first_rank, packs, _, first_sequence, offset = shared.value.T
        keys = (length << 48) + first_rank
        for batch in batches:
            size_, rank = batch["length"].to_numpy(), batch["rank"].to_numpy()
            row = np.searchsorted(keys, (size_ << 48) + rank, side="right") - 1
            turn, pack_no = np.divmod(rank - first_rank[row], packs[row])
            rest = batch.drop_columns(["rank"])
            yield pa.RecordBatch.from_arrays(
                [*rest.columns, pa.array(first_sequence[row] + pack_no), pa.array(offset[row] + turn * size_)],
                names=[*rest.schema.names, "sequence_id", "offset"])

    ranked = pieces.join(bases, ["length", "part"]).select(
        "doc_id", "start", "length", "ids_crc32", "doc_tokens", *["ids"] * keep_ids,
        (F.col("base") + F.col("rank_in_part")).alias("rank"))
    return ranked.mapInArrow(place, "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, "
                             + "ids array<int>, " * keep_ids + "sequence_id long, offset long")


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where every piece of every document lies in sequences of 2048 ids."""
    return pack(read_table(spark, data_dir, "documents"), tokenizer_file(), end_id=1, keep_ids=False)
