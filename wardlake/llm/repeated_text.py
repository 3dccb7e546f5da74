"""Removal of 50-byte strings that an earlier document already has.

Equal texts are settled first: only the one of smallest id takes part.  Most of
the other text is unique, so texts are cut into runs of neighbouring starts whose
50-byte strings share a fingerprint: the least hash of the shorter strings
inside.  Equal strings have equal fingerprints, so only runs whose fingerprint
occurs in several texts matter.  Fingerprints are compared first, packed by
their last bits; the bytes of a run travel only if its fingerprint is shared.

The suffixes of the runs that remain, cut to 50 bytes, are put in order, each
group of fingerprints by itself.  Equal strings then stand next to each other,
and the smallest document among them keeps its copy.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardlake.llm.common import read_table, stored
from wardlake.llm.tokens import slices

LENGTH = 50
# A fingerprint is the least hash of the 16-byte strings in a 50-byte string.
GRAM = 16
# Texts are fingerprinted in blocks of this many starts; a run has at most
# PASSAGE starts, also in text that repeats itself.
BLOCK, PASSAGE = 1 << 18, 4096
# The last bits of a fingerprint choose the group that it is compared in, so many
# that a group stands for about this many bytes of text.  The 32 bits before them
# tell the fingerprints of a group apart.
GROUP_BYTES, MARK_BITS = 1 << 21, 32

_BYTE_VALUE = np.random.default_rng(11).integers(1, 1 << 63, 256, dtype=np.uint64)
_BASE = 0x9E3779B97F4A7C15
_POWER, _INVERSE = (np.cumprod(np.full(BLOCK + LENGTH, b, np.uint64)) for b in (_BASE, pow(_BASE, -1, 1 << 64)))


def _fingerprints(data: np.ndarray, bits: int) -> np.ndarray:
    """The fingerprint, a number of ``bits`` bits, at every start."""
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(_BYTE_VALUE[data] * _POWER[:len(data)])])
    least = (sums[GRAM:] - sums[:-GRAM]) * _INVERSE[:len(sums) - GRAM]
    least = (least ^ (least >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    least ^= least >> np.uint64(27)
    covered, wanted = 1, LENGTH - GRAM + 1
    while covered < wanted:
        step = min(covered, wanted - covered)
        least = np.minimum(least[:-step], least[step:])
        covered += step
    # The least of many hashes has small first bits, so these are mixed again.
    return ((least * np.uint64(_BASE)) >> np.uint64(64 - bits)).astype(np.int64)


def _runs(texts: pa.Array, bits: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """All bytes of ``texts``, where each text begins among them, and the runs
    of starts with one fingerprint: text, place among all bytes, number of
    starts and fingerprint."""
    size = pc.binary_length(texts).to_numpy().astype(np.int64)
    data, ends = np.frombuffer("".join(texts.to_pylist()).encode(), np.uint8), np.cumsum(size)
    found = [(np.empty(0, np.int64),) * 4]
    for block in range(0, len(data) - LENGTH + 1, BLOCK):
        mark = _fingerprints(data[block:block + BLOCK + LENGTH - 1], bits)
        at = np.arange(block, block + len(mark))
        row = np.repeat(np.arange(len(size)), np.diff(np.clip(ends, block, block + len(mark)), prepend=block))
        inside = at + LENGTH <= ends[row]
        mark, at, row = mark[inside], at[inside], row[inside]
        if len(at):
            first = np.flatnonzero(np.append(True, (mark[1:] != mark[:-1]) | (row[1:] != row[:-1]) | (at[1:] % PASSAGE == 0)))
            found.append((row[first], at[first], np.diff(np.append(first, len(at))), mark[first]))
    return data, ends - size, *(np.concatenate(c) for c in zip(*found))


def _binary(data: np.ndarray, ends: np.ndarray) -> pa.Array:
    """The bytes of ``data`` cut at ``ends``."""
    return pa.Array.from_buffers(pa.binary(), len(ends), [None, pa.py_buffer(np.append(0, ends).astype(np.int32)), pa.py_buffer(data)])


def _shared_marks(docs: DataFrame, group_bits: int) -> DataFrame:
    """``text_key`` and ``marks``, the fingerprints of a text that other texts have too."""
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            _, _, row, _, _, mark = _runs(batch["text"], MARK_BITS + group_bits)
            group = (mark & ((1 << group_bits) - 1)).astype(np.int32)
            order = np.argsort(group, kind="stable")
            group, ends = np.unique(group, return_counts=True)
            ends = np.cumsum(ends)
            yield pa.RecordBatch.from_arrays(
                [pa.array(group), _binary((mark[order] >> group_bits).astype(np.uint32), ends * 4),
                 _binary(batch["text_key"].to_numpy()[row[order]], ends * 8)], names=["part", "marks", "texts"])

    def compare(table: pa.Table) -> pa.Table:
        mark, text = (np.frombuffer(b"".join(table[c].to_pylist()), t) for c, t in (("marks", np.uint32), ("texts", np.int64)))
        order = np.argsort(mark, kind="stable")
        mark, text = mark[order], text[order]
        first = np.flatnonzero(np.append(True, mark[1:] != mark[:-1]))
        several = np.repeat(np.minimum.reduceat(text, first) < np.maximum.reduceat(text, first), np.diff(np.append(first, len(mark))))
        return pa.table({"text_key": text[several], "mark": (mark[several].astype(np.int64) << group_bits) | table["part"][0].as_py()})

    return (docs.select("text_key", "text").mapInArrow(pack, "part int, marks binary, texts binary")
            .groupBy("part").applyInArrow(compare, "text_key long, mark long").groupBy("text_key").agg(F.collect_set("mark").alias("marks")))


def _shared_runs(docs: DataFrame, group_bits: int) -> DataFrame:
    """The runs of ``docs`` whose fingerprint is among their ``marks``: ``data``
    holds all strings that begin at the starts from ``start`` on."""
    bits = MARK_BITS + group_bits

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            data, begin, row, at, n, mark = _runs(batch["text"], bits)
            marks = batch["marks"]
            wanted = np.repeat(np.arange(len(marks)), pc.list_value_length(marks).to_numpy())
            # Numbers of texts in a slice and fingerprints fit into 64 bits together.
            chosen = np.isin((row << bits) | mark, (wanted << bits) | marks.flatten().to_numpy())
            row, at, n, mark = (c[chosen] for c in (row, at, n, mark))
            size = n + LENGTH - 1
            ends = np.cumsum(size)
            place = np.repeat(at - ends + size, size) + np.arange(size.sum())
            owner = pa.array(row)
            yield pa.RecordBatch.from_arrays(
                [pa.array((mark & ((1 << group_bits) - 1)).astype(np.int32)), batch["doc"].take(owner), batch["text_key"].take(owner),
                 pa.array((at - begin[row]).astype(np.int32)), _binary(data[place], ends)], names=["part", "doc", "text_key", "start", "data"])

    return docs.select("doc", "text_key", "text", "marks").mapInArrow(cut, "part int, doc long, text_key long, start int, data binary")


def _later_strings(runs: pa.Table) -> pa.Table:
    """Where strings of ``runs`` begin that a smaller document among them has."""
    coded = pc.dictionary_encode(runs["data"].combine_chunks())
    if isinstance(coded, pa.ChunkedArray):
        coded = coded.combine_chunks()
    body, doc = coded.indices.to_numpy(), runs["doc"].to_numpy()
    holder = np.full(len(coded.dictionary), np.iinfo(np.int64).max)
    np.minimum.at(holder, body, doc)

    # All suffixes of the different bodies, in order.
    size = pc.binary_length(coded.dictionary).to_numpy().astype(np.int64)
    count = size - LENGTH + 1
    begin = np.cumsum(count) - count
    owner = np.repeat(np.arange(len(size)), count)
    place = np.arange(len(owner)) + (np.cumsum(size) - size - begin)[owner]
    data = np.frombuffer(b"".join(coded.dictionary.to_pylist()), np.uint8)
    strings = np.lib.stride_tricks.sliding_window_view(data, LENGTH)[place].view(f"S{LENGTH}").ravel()
    order = np.argsort(strings, kind="stable")
    strings = strings[order]
    first = np.flatnonzero(np.append(True, strings[1:] != strings[:-1]))
    earliest = np.empty(len(order), np.int64)
    earliest[order] = np.repeat(np.minimum.reduceat(holder[owner[order]], first), np.diff(np.append(first, len(order))))

    n = count[body]
    run = np.repeat(np.arange(len(body)), n)
    at = np.arange(len(run)) - (np.cumsum(n) - n)[run]
    gone = earliest[begin[body][run] + at] < doc[run]
    low = np.flatnonzero(gone & (np.append(True, ~gone[:-1]) | (at == 0)))
    high = np.flatnonzero(gone & (np.append(~gone[1:], True) | (at == n[run] - 1)))
    row = run[low]
    return pa.table({"doc": doc[row], "text_key": runs["text_key"].to_numpy()[row],
                     "start": (runs["start"].to_numpy()[row] + at[low]).astype(np.int32), "n": (high - low + 1).astype(np.int32)})


def repeated_starts(docs: DataFrame) -> DataFrame:
    """``doc``, ``text_key`` and ``spans`` (``start``, ``n``): where strings of
    50 bytes begin that also begin in a smaller ``doc``."""
    keys = ["doc", "text_key"]
    known = stored(docs.select(*keys, F.md5(F.col("text").cast("binary")).alias("digest"), F.octet_length("text").alias("size"))
                   .where(F.col("size") >= LENGTH), "text-digests")
    placed = known.join(known.groupBy("digest").agg(F.min("doc").alias("first")), "digest")
    copies = placed.where("doc > first").select(*keys, F.lit(0).alias("start"), (F.col("size") - LENGTH + 1).alias("n"))
    group_bits = ((known.agg(F.sum("size")).first()[0] or 0) // GROUP_BYTES).bit_length()
    firsts = placed.where("doc = first").select(keys).distinct()
    marks = stored(firsts.join(_shared_marks(docs, group_bits), "text_key"), "shared-fingerprints")
    later = _shared_runs(docs.join(marks, keys), group_bits).groupBy("part").applyInArrow(
        _later_strings, "doc long, text_key long, start int, n int")
    return stored(copies.union(later).groupBy(keys).agg(F.collect_list(F.struct("start", "n")).alias("spans")), "repeated-starts")


def remove_repeated(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``n_bytes``, ``n_removed``, ``n_spans`` and ``kept``, the
    bytes that stay, for every document.

    A byte goes if a 50-byte string that covers it also starts in a document
    with a smaller id, judged on the texts as given.  Texts are UTF-8 bytes,
    null counts as empty, rows with equal ids do not affect one another, a null
    id comes before all others, and other columns are ignored.
    """
    text = F.coalesce("text", F.lit(""))
    keyed = docs.select("doc_id", text.alias("text"), F.coalesce(F.col("doc_id").cast("long"), F.lit(-(1 << 63))).alias("doc"),
                        F.xxhash64(text).alias("text_key"))
    found = repeated_starts(keyed)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            rows = []
            for text, spans in zip(batch["text"], batch["spans"]):
                data = np.frombuffer(text.as_py().encode(), np.uint8)
                edge = np.zeros(len(data) + 1, np.int64)
                if spans.is_valid:
                    start, n = (spans.values.field(c).to_numpy() for c in ("start", "n"))
                    np.add.at(edge, start, 1)
                    np.add.at(edge, start + n + LENGTH - 1, -1)
                gone = np.cumsum(edge)[:-1] > 0
                runs = int(np.count_nonzero(np.diff(np.concatenate([[False], gone]).astype(np.int8)) == 1))
                rows.append((len(data), int(gone.sum()), runs, data[~gone].tobytes()))
            columns = list(zip(*rows)) or [()] * 4
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"].cast(pa.int64()), *(pa.array(c, pa.int64()) for c in columns[:3]), pa.array(columns[3], pa.binary())],
                names=["doc_id", "n_bytes", "n_removed", "n_spans", "kept"])

    return keyed.join(found, ["doc", "text_key"], "left").select("doc_id", "text", "spans").mapInArrow(
        cut, "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary")


def documents_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """What removing repeated strings leaves of every document."""
    return remove_repeated(read_table(spark, data_dir, "documents")).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
