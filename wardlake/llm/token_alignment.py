"""Links between the tokens of two tokenizers over the same texts.

Both token sequences of a text cut the same bytes, so they are compared by the
byte offsets at which their tokens end.  Most stretches are one-to-one: token
``i`` of one side ends where token ``i + shift`` of the other does.  Diagonal run
skipping jumps over such a stretch by comparing ever longer pieces of both
arrays of ends at the current shift; where they part, the irregular group is
resolved token by token up to the next common end, which gives the new shift.
"""

from __future__ import annotations

import functools
import hashlib
import itertools
import os
import re
from array import array
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardlake.llm.common import read_table, stored, tokenizer_file
from wardlake.llm.tokens import slices

# How byte-level vocabularies split a text before they merge bytes.
SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
# Other characters may be letters in one version of Unicode only.
OTHER_CHARACTERS = re.compile("[^\0-\u024f\u0391-\u03c9\u0410-\u044f\u2010-\u2027]")
# Pairs of token ids whose counts are looked up in one pass over the links.
PAIRS_IN_A_PASS = 4_000_000


def byte_level_table() -> dict[str, int]:
    """The byte that each character of a byte-level vocabulary stands for:
    printable ones for themselves, the others numbered from 256 on."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + n): b for n, b in enumerate(others)}


class ByteLevel:
    """Ids of a byte-level vocabulary from a ``tokenizers`` file, with a space
    before the text; the strings of special tokens are ordinary text.

    Its entries are numbered in the order in which bytes are merged, so they
    serve as merge ranks of the faster ``tiktoken``, which gives the same ids.
    Texts with characters that the two may class otherwise go to ``tokenizers``.
    """

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        import tiktoken
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.encode_special_tokens = True
        special = {t.content for t in self.tokenizer.get_added_tokens_decoder().values()}
        table, entries = byte_level_table(), self.tokenizer.get_vocab()
        self.bytes = [b""] * (max(entries.values()) + 1)
        for entry, i in entries.items():
            self.bytes[i] = entry.encode() if entry in special else bytes(table[c] for c in entry)
        self.merges = tiktoken.Encoding("merges", pat_str=SPLIT, special_tokens={}, mergeable_ranks={
            self.bytes[i]: i for entry, i in entries.items() if entry not in special})

    def encode(self, texts: list[str]) -> list[list[int]]:
        return [self.tokenizer.encode(" " + t, add_special_tokens=False).ids if OTHER_CHARACTERS.search(t)
                else self.merges.encode_ordinary(" " + t) for t in texts]


class Pieces:
    """Ids of a ``sentencepiece`` model, which itself puts a space before a text."""

    def __init__(self, path: str):
        import sentencepiece

        self.model = sentencepiece.SentencePieceProcessor(model_file=path)
        self.bytes = [bytes([int(piece[3:5], 16)]) if self.model.is_byte(i) else piece.replace("▁", " ").encode()
                      for i, piece in enumerate(map(self.model.id_to_piece, range(self.model.get_piece_size())))]

    def encode(self, texts: list[str]) -> list[list[int]]:
        return self.model.encode(texts, num_threads=1)


class Tokenizers:
    """Both tokenizers, with the length and the written number of each id."""

    def __init__(self, first: str, second: str):
        self.sides = (ByteLevel(first), Pieces(second))
        self.lengths = [np.array([len(b) for b in side.bytes], np.int64) for side in self.sides]
        self.digits = [written_numbers(len(side.bytes)) for side in self.sides]

    def encode(self, texts: list[str | None]) -> list[tuple[np.ndarray, np.ndarray]]:
        """For each side all ids in one array, and the offset of each text.
        Texts that a tokenizer does not give back byte by byte have none, such
        as those with the sign that stands for a space in pieces."""
        texts = [t or "" for t in texts]
        both = [side.encode(texts) for side in self.sides]
        for i, text in enumerate(texts):
            whole = b" " + text.encode()
            if not text or any(b"".join(map(side.bytes.__getitem__, ids[i])) != whole for side, ids in zip(self.sides, both)):
                both[0][i] = both[1][i] = []
        return [(np.fromiter(itertools.chain.from_iterable(ids), np.int64), np.cumsum([0, *map(len, ids)])) for ids in both]


@functools.cache
def tokenizers(first: str, second: str) -> Tokenizers:
    """One pair per worker process."""
    return Tokenizers(first, second)


def links(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Places of all pairs of tokens that share bytes, in order, and whether a
    pair ends its group.

    ``a`` and ``b`` are the ascending ends of tokens that cut the same bytes.
    """
    # Places count in bytes of these strings, whose pieces compare at once.
    one, other, width = a.astype(np.int64).tobytes(), b.astype(np.int64).tobytes(), 8
    ends_a, ends_b = a.tolist(), b.tolist()
    n, i, shift = len(one), 0, 0
    runs = array("q")  # place in a, length and shift to the place in b of links on one diagonal
    while i < n:
        start, step = i, width
        # Longer and longer pieces while both sides agree, then shorter ones up to the place where they part.
        while i < n and one[i:i + step] == other[i + shift:i + shift + step]:
            i += step
            step += step
        while step > width:
            step >>= 1
            if one[i:i + step] == other[i + shift:i + shift + step]:
                i += step
        if i > n:
            i = n
        if i > start:
            runs.extend((start, i - start, shift))
        if i < n:
            at_a, at_b = i // width, (i + shift) // width
            end_a, end_b = ends_a[at_a], ends_b[at_b]
            while end_a != end_b:
                runs.extend((i, width, shift))
                if end_a < end_b:
                    at_a += 1
                    i += width
                    shift -= width
                    end_a = ends_a[at_a]
                else:
                    at_b += 1
                    shift += width
                    end_b = ends_b[at_b]
            runs.extend((i, width, shift))
            i += width
    starts, lengths, shifts = np.array(runs, np.int64).reshape(-1, 3).T // width
    at_a = np.repeat(starts - np.cumsum(lengths) + lengths, lengths) + np.arange(lengths.sum())
    at_b = at_a + np.repeat(shifts, lengths)
    return at_a, at_b, a[at_a] == b[at_b]


def written_numbers(n: int) -> np.ndarray:
    """The numbers below ``n`` as text, right-aligned, with a place for the sign after them."""
    width = len(str(n))
    return np.frombuffer("".join(f"{i:{width}d}," for i in range(n)).encode(), np.uint8).reshape(n, width + 1)


def written_groups(ids: list[np.ndarray], ends: list[np.ndarray], digits: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """The ids of all groups as text, ``a1,a2|b1;`` each, and the length of the
    text up to each group.  ``ends`` has each side's tokens up to the end of a group."""
    width = max(d.shape[1] for d in digits)
    own = [np.diff(e, prepend=0) for e in ends]
    text = np.full((len(ids[0]) + len(ids[1]), width), ord(" "), np.uint8)
    for side, others_before, sign in ((0, ends[1] - own[1], "|"), (1, ends[0], ";")):
        at = np.arange(len(ids[side])) + np.repeat(others_before, own[side])
        text[at, width - digits[side].shape[1]:] = digits[side][ids[side]]
        text[at[ends[side] - 1], -1] = ord(sign)
    shown = text != ord(" ")
    return text[shown], np.concatenate([[0], np.cumsum(shown.sum(1))])[np.concatenate([[0], ends[0] + ends[1]])]


def align(docs: DataFrame, first: str, second: str) -> DataFrame:
    """The alignment of every text under the byte-level tokenizer ``first``
    and the piece model ``second``.

    ``doc_id``, ``n_a`` and ``n_b`` (tokens), ``n_groups`` (stretches between
    common ends), ``n_links`` (tokens that share bytes), ``groups`` (checksum of
    the groups' ids, written ``a1,a2|b1;``), ``pairs`` (linked ids, each once, as
    ``a * size of the second vocabulary + b``) and ``times`` (how often each is
    linked).  Null and empty texts, and those that a tokenizer changes, have no
    tokens.  Each row counts as a document of its own, whatever its id; other
    columns are ignored.  Texts are aligned as a whole, whatever their length.
    """
    def walk(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        both = tokenizers(first, second)
        sizes = [len(x) for x in both.lengths]
        for batch in slices(batches):
            (ids_a, at_a), (ids_b, at_b) = both.encode(batch["text"].to_pylist())
            # No group crosses the end of a text, as both sides end there.
            a, b, closes = links(np.cumsum(both.lengths[0][ids_a]), np.cumsum(both.lengths[1][ids_b]))
            ends = [x[closes] + 1 for x in (a, b)]
            groups = np.searchsorted(ends[0], at_a, side="right")
            text, length = written_groups([ids_a, ids_b], ends, both.digits)
            checksums = [hashlib.sha256(text[x:y - 1]).hexdigest() if y > x else "" for x, y in zip(length[groups[:-1]], length[groups[1:]])]
            doc = np.repeat(np.arange(batch.num_rows), np.diff(np.searchsorted(a, at_a)))
            keys, times = np.unique((doc * sizes[0] + ids_a[a]) * sizes[1] + ids_b[b], return_counts=True)
            offsets = pa.array(np.searchsorted(keys, np.arange(batch.num_rows + 1) * sizes[0] * sizes[1]).astype(np.int32))
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], *(pa.array(np.diff(x)) for x in (at_a, at_b, groups)),
                 pa.array(np.bincount(doc, minlength=batch.num_rows)), pa.array(checksums, pa.string()),
                 pa.ListArray.from_arrays(offsets, pa.array(keys % (sizes[0] * sizes[1]))),
                 pa.ListArray.from_arrays(offsets, pa.array(times.astype(np.int32)))],
                names=["doc_id", "n_a", "n_b", "n_groups", "n_links", "groups", "pairs", "times"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        walk, "doc_id long, n_a long, n_b long, n_groups long, n_links long, groups string, pairs array<long>, times array<int>")


def pair_counts(aligned: DataFrame, second_size: int) -> DataFrame:
    """For each linked pair of ids the number ``n`` of documents that hold it,
    and whether it is the ``best`` of its first id, ties included."""
    counts = aligned.select(F.explode("pairs").alias("pair")).groupBy("pair").agg(F.count("*").alias("n"))
    counts = counts.withColumn("a", F.expr(f"pair div {second_size}"))
    most = counts.groupBy("a").agg(F.max("n").alias("most"))
    return counts.join(most, "a").select("pair", "n", (F.col("n") == F.col("most")).alias("best"))


def add_counts(rows: DataFrame, counts: pa.Table) -> DataFrame:
    """Adds what the given pairs contribute to ``n_best`` and ``count_sum``."""
    ordered = counts.sort_by("pair")
    known = rows.sparkSession.sparkContext.broadcast(
        (ordered["pair"].to_numpy(), ordered["n"].to_numpy(), ordered["best"].to_numpy().astype(np.int64)))

    def look_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs, n, best = known.value
        for batch in batches:
            wanted, times = batch["pairs"].flatten().to_numpy(), batch["times"].flatten().to_numpy().astype(np.int64)
            at = np.minimum(np.searchsorted(pairs, wanted), len(pairs) - 1)
            times = times * (pairs[at] == wanted)
            offsets = batch["pairs"].offsets.to_numpy() - batch["pairs"].offsets[0].as_py()
            for name, values in (("n_best", best), ("count_sum", n)):
                total = np.concatenate([[0], np.cumsum(times * values[at])])
                place = batch.schema.get_field_index(name)
                batch = batch.set_column(place, name, pa.array(batch[name].to_numpy() + total[offsets[1:]] - total[offsets[:-1]]))
            yield batch

    return rows.mapInArrow(look_up, rows.schema)


def link_strength(docs: DataFrame, first: str, second: str) -> DataFrame:
    """The alignment of every text with ``n_best``, its links that are the most
    common ones of their first id over all documents, and ``count_sum``, the
    documents that hold each linked pair, summed over the links."""
    rows = stored(align(docs, first, second), "aligned-tokens")
    counts = stored(pair_counts(rows, len(Pieces(second).bytes)), "token-pairs")
    passes = -(-counts.count() // PAIRS_IN_A_PASS)
    rows = rows.withColumns({"n_best": F.lit(0).cast("long"), "count_sum": F.lit(0).cast("long")})
    for number in range(passes):
        part = counts.where(F.pmod(F.hash("pair"), F.lit(passes)) == number).toArrow()
        rows = add_counts(rows, part)
        if number + 1 < passes:
            rows = stored(rows, "aligned-tokens")
    return rows


def document_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token links of every document between a byte-level and a piece vocabulary."""
    return link_strength(read_table(spark, data_dir, "documents"), tokenizer_file("byte_bpe_50k.json"),
                         tokenizer_file("piece_bpe_32k.model")).select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", F.col("groups").alias("groups_sha256"))
