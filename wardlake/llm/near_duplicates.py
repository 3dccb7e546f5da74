"""Near-duplicate documents by consistent weighted sampling.

A document is its five-word shingles, weighted by their count times an inverse
document frequency.  Improved consistent weighted sampling draws shingles so
that two documents draw the same one with a chance equal to their weighted
Jaccard similarity.  Draws are banded; documents that share a band are verified
by their weighted Jaccard similarity; verified links are joined into classes.
"""

from __future__ import annotations

import operator
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wardlake.llm.common import read_table, stored, with_row_keys
from wardlake.llm.tokens import slices

SHINGLE_WORDS = 5
SIMILARITY = 0.8
# With ten bands of three draws, a pair at 0.8 shares a band in 99.9 % of cases.
BANDS, ROWS = 10, 3
# Texts of buckets that the first comparisons leave in several classes are drawn anew in longer bands: a pair at 0.8 still
# shares one in 99.5 % of cases, one at 0.6 in a fifth instead of nine tenths.
FINE_BANDS, FINE_ROWS = 60, 11
# Two bits of each of these draws are kept.  At 0.8 they differ in 99 of 660 draws on average, and in more than 132 for one pair
# in several thousand; at 0.7 nine pairs in ten differ in more.
MOST_DIFFERENT = 132
HASH_BITS = 44
# Document frequencies are counted in this many hashed buckets.  Only shingles
# in more than a third of all documents weigh less, and at that size the other
# shingles of a bucket do not matter.
BUCKETS = 1 << 16
FULL_WEIGHT_SHARE = 1 / 3
# Up to so many links (about 2 MB) are sent to every executor instead of being shuffled.
FEW_LINKS = 20_000

_random = np.random.default_rng(7)
_MULTIPLIERS = _random.integers(1, 1 << 63, BANDS * ROWS, dtype=np.uint64) | np.uint64(1)
# Random variates of the sampling scheme, looked up by 16 bits of a hash.
_R = _random.gamma(2, 1, 1 << 16).astype(np.float32)
_LOG_C = np.log(_random.gamma(2, 1, 1 << 16)).astype(np.float32)
_BETA = _random.random(1 << 16).astype(np.float32)
_UNIT = _LOG_C + _R * (_BETA - 1)  # the value drawn for a weight of 1
_FINE_MULTIPLIERS = _random.integers(1, 1 << 63, FINE_BANDS * FINE_ROWS, dtype=np.uint64) | np.uint64(1)
PRIME = np.uint64(0x9E3779B97F4A7C15)


def _mix(h: np.ndarray) -> np.ndarray:
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    return h ^ (h >> np.uint64(27))


def shingles(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct shingle hashes of each text in ascending order, their counts,
    and the offsets of the texts.  Case and punctuation are ignored."""
    clean = pc.replace_substring_regex(pc.utf8_lower(pc.fill_null(texts, "").cast(pa.large_string())), r"[^\pL\pN]+", " ")
    words = pc.split_pattern(pc.utf8_trim(clean, " "), " ")
    coded = pc.dictionary_encode(words.flatten())
    names = coded.dictionary.to_pylist()
    word = np.fromiter(map(xxhash.xxh3_64_intdigest, names), np.uint64, len(names))[coded.indices.to_numpy()]
    offsets = words.offsets.to_numpy() - words.offsets[0].as_py()
    if len(word) < SHINGLE_WORDS:
        return np.empty(0, np.uint64), np.empty(0, np.int64), np.zeros(len(texts) + 1, np.int64)
    h = word[:-SHINGLE_WORDS + 1]
    for i in range(1, SHINGLE_WORDS):
        h = h * PRIME + word[i:len(word) - SHINGLE_WORDS + 1 + i]
    count = np.maximum(np.diff(offsets) - SHINGLE_WORDS + 1, 0)
    doc = np.repeat(np.arange(len(count)), count)
    at = np.arange(len(doc)) - np.repeat(np.cumsum(count) - count, count) + offsets[doc]
    keys, times = np.unique((doc.astype(np.uint64) << np.uint64(HASH_BITS)) | (_mix(h)[at] >> np.uint64(64 - HASH_BITS)),
                            return_counts=True)
    starts = np.searchsorted(keys, np.arange(len(count) + 1, dtype=np.uint64) << np.uint64(HASH_BITS))
    return keys & np.uint64((1 << HASH_BITS) - 1), times, starts


def _bucket(hashes: np.ndarray) -> np.ndarray:
    return (hashes & np.uint64(BUCKETS - 1)).astype(np.int64)


def inverse_frequencies(docs: DataFrame) -> np.ndarray:
    """Weight of each bucket of shingles, from counts over all documents."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(BUCKETS, np.int64)
        for batch in slices(batches):
            counts += np.bincount(_bucket(shingles(batch["text"])[0]), minlength=BUCKETS)
        parts = counts.reshape(64, -1)
        yield pa.RecordBatch.from_arrays([pa.array(range(64), pa.int32()), pa.array([p.tobytes() for p in parts], pa.binary())],
                                         names=["part", "counts"])

    def total(table: pa.Table) -> pa.Table:
        counts = sum(np.frombuffer(x.as_py(), np.int64) for x in table["counts"])
        return pa.table({"part": table["part"][:1], "counts": pa.array([counts.tobytes()], pa.binary())})

    schema = "part int, counts binary"
    parts = docs.select("text").mapInArrow(count, schema).groupBy("part").applyInArrow(total, schema).collect()
    if not parts:
        return np.ones(BUCKETS, np.float32)
    counts = np.concatenate([np.frombuffer(r["counts"], np.int64) for r in sorted(parts, key=lambda r: r["part"])])
    share = np.clip(counts / max(docs.count(), 1), 1e-9, 0.99)
    return np.minimum(1, np.log(share) / np.log(FULL_WEIGHT_SHARE)).astype(np.float32)


def sample(hashes: np.ndarray, weights: np.ndarray, offsets: np.ndarray, multipliers: np.ndarray) -> np.ndarray:
    """The shingles drawn, (draw, text); only for texts with shingles."""
    draws, starts, size = [], offsets[:-1], np.diff(offsets)
    special = np.flatnonzero(weights != 1)
    log_weight = np.log(weights[special])
    for multiplier in multipliers:
        row = ((hashes * multiplier) >> np.uint64(48)).astype(np.uint16)
        value, drawn = _UNIT[row], hashes
        if len(special):
            r, beta = _R[row[special]], _BETA[row[special]]
            step = np.floor(log_weight / r + beta)
            value[special] = _LOG_C[row[special]] - r * (step - beta) - r
            drawn = hashes.copy()
            drawn[special] += step.astype(np.int64).astype(np.uint64) << np.uint64(HASH_BITS)
        least = np.repeat(np.minimum.reduceat(value, starts), size)
        draws.append(np.minimum.reduceat(np.where(value == least, drawn, np.uint64(2 ** 64 - 1)), starts))
    return np.stack(draws)


def band_keys(draws: np.ndarray, length: int) -> np.ndarray:
    """(text, band)"""
    keys = []
    for band in range(len(draws) // length):
        key = np.full(draws.shape[1], band, np.uint64)
        for draw in draws[band * length:(band + 1) * length]:
            key = _mix(key * PRIME + draw)
        keys.append(key.view(np.int64))
    return np.stack(keys, 1)


def draw_bits(draws: np.ndarray) -> np.ndarray:
    """Two bits of each draw, (text, word): the first half of the words holds
    the upper bits, the second half the lower ones."""
    padded = np.zeros((-(-len(draws) // 64) * 64, draws.shape[1]), np.uint64)
    padded[:len(draws)] = _mix(draws) >> np.uint64(62)
    halves = [np.ascontiguousarray(np.packbits((padded & np.uint64(bit)).astype(bool), axis=0).T).view(np.int64) for bit in (2, 1)]
    return np.concatenate(halves, 1)


def different_draws(a: str, b: str) -> Column:
    """In how many draws the ``draw_bits`` of two columns differ."""
    half = -(-FINE_BANDS * FINE_ROWS // 64)
    return reduce(operator.add, [F.bit_count(F.col(a)[i].bitwiseXOR(F.col(b)[i]).bitwiseOR(F.col(a)[i + half].bitwiseXOR(F.col(b)[i + half])))
                                 for i in range(half)])


def sketch(docs: DataFrame, idf: np.ndarray) -> DataFrame:
    """``doc_id``, ``node`` (checksum of the text) and ``bands`` (none for a
    text under five words)."""
    shared = docs.sparkSession.sparkContext.broadcast(idf)

    def draw(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            hashes, times, offsets = shingles(batch["text"])
            there = np.flatnonzero(np.diff(offsets))
            size = np.zeros(batch.num_rows + 1, np.int32)
            keys = np.empty(0, np.int64)
            if len(there):
                weights = (times * shared.value[_bucket(hashes)]).astype(np.float32)
                keys = band_keys(sample(hashes, weights, np.append(offsets[there], offsets[-1]), _MULTIPLIERS), ROWS).ravel()
                size[there + 1] = BANDS
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], batch["node"], pa.ListArray.from_arrays(pa.array(np.cumsum(size, dtype=np.int32)), pa.array(keys))],
                names=["doc_id", "node", "bands"])

    return _nodes(docs).mapInArrow(draw, "doc_id long, node string, bands array<long>")


def _nodes(docs: DataFrame) -> DataFrame:
    return docs.select(F.col("doc_id").cast("long"), F.md5(F.coalesce("text", F.lit("")).cast("binary")).alias("node"), "text")


def similar(pairs: DataFrame, texts: DataFrame, idf: np.ndarray) -> DataFrame:
    """The pairs (a, b) whose weighted Jaccard similarity is 0.8 or more."""
    shared = pairs.sparkSession.sparkContext.broadcast(idf)

    def verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for start in range(0, whole.num_rows, 500):
                batch = whole.slice(start, 500)
                coded = pc.dictionary_encode(pa.concat_arrays([batch["text_a"], batch["text_b"]]))
                hashes, times, offsets = shingles(coded.dictionary)
                weights = times * shared.value[_bucket(hashes)]
                sums = np.add.reduceat(np.append(weights, 0), offsets[:-1]) if len(weights) else np.zeros(len(offsets) - 1)
                rows = coded.indices.to_numpy().reshape(2, -1).T
                keep = []
                for a, b in rows:
                    x, y = slice(*offsets[a:a + 2]), slice(*offsets[b:b + 2])
                    _, i, j = np.intersect1d(hashes[x], hashes[y], assume_unique=True, return_indices=True)
                    both = np.minimum(weights[x][i], weights[y][j]).sum()
                    keep.append(both >= SIMILARITY * (sums[a] + sums[b] - both) - 1e-6)
                yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    left, right = (texts.select(F.col("node").alias(k), F.col("text").alias(f"text_{k}")) for k in "ab")
    # A fixed number of parts: few bytes are much work here, and a part with many pairs of texts needs much memory.
    parts = int(pairs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return (pairs.join(left, "a").repartition(parts, "b").join(right, "b").select("a", "b", "text_a", "text_b")
            .mapInArrow(verify, "a string, b string"))


def components(links: DataFrame) -> DataFrame:
    """``node`` and ``root``, the smallest node that stored links (a, b) connect
    it with.  Alternates two steps that hang each node's neighbours under its
    smallest one, until nothing changes."""
    def mark(edges: DataFrame) -> tuple:
        return tuple(edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())

    def sent(nodes: DataFrame) -> DataFrame:
        return F.broadcast(nodes) if before[0] <= FEW_LINKS else nodes

    edges = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a != b")
    before = mark(edges)
    while before[0]:
        both = edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.min("b").alias("least")).select("a", F.least("a", "least").alias("least"))
        larger = both.where("b > a").join(sent(least), "a").select(F.col("b").alias("a"), F.col("least").alias("b"))
        least = larger.groupBy("a").agg(F.min("b").alias("least"))
        smaller = larger.join(sent(least), "a").select(F.col("b").alias("a"), F.col("least").alias("b")).union(least)
        hung = smaller.where("a != b").distinct()
        edges = stored(hung.coalesce(4) if before[0] <= FEW_LINKS else hung, "links")
        after = mark(edges)
        if after == before:
            break
        before = after
    return sent(edges.select(F.col("a").alias("node"), F.col("b").alias("root")))


def shared_weights(texts: DataFrame, idf: np.ndarray) -> DataFrame:
    """``node``, ``weight`` of all its shingles, and ``shared``, the weight of
    those that another text has too: no similarity can rest on more."""
    table = texts.sparkSession.sparkContext.broadcast(idf)

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            hashes, times, offsets = shingles(batch["text"])
            owner = pa.array(np.repeat(np.arange(batch.num_rows), np.diff(offsets)))
            yield pa.RecordBatch.from_arrays(
                [batch["node"].take(owner), pa.array(hashes.astype(np.int64)), pa.array(times * table.value[_bucket(hashes)], pa.float64())],
                names=["node", "hash", "weight"])

    parts = texts.select("node", "text").mapInArrow(split, "node string, hash long, weight double")
    owned = parts.groupBy("hash").agg(F.count("*").alias("n"), F.min("node").alias("node"), F.sum("weight").alias("weight"))
    alone = owned.where("n = 1").groupBy("node").agg(F.sum("weight").alias("alone"))
    return (parts.groupBy("node").agg(F.sum("weight").alias("weight")).join(alone, "node", "left")
            .select("node", "weight", (F.col("weight") - F.coalesce("alone", F.lit(0.0))).alias("shared")))


def fine_draws(texts: DataFrame, idf: np.ndarray) -> DataFrame:
    """``node``, its long bands ``keys``, and ``bits`` of its draws."""
    shared = texts.sparkSession.sparkContext.broadcast(idf)

    def lists(rows: np.ndarray) -> pa.Array:
        return pa.ListArray.from_arrays(pa.array(np.arange(len(rows) + 1, dtype=np.int32) * rows.shape[1]), pa.array(rows.ravel()))

    def draw(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            hashes, times, offsets = shingles(batch["text"])
            there = np.flatnonzero(np.diff(offsets))
            if len(there):
                weights = (times * shared.value[_bucket(hashes)]).astype(np.float32)
                draws = sample(hashes, weights, np.append(offsets[there], offsets[-1]), _FINE_MULTIPLIERS)
                yield pa.RecordBatch.from_arrays([batch["node"].take(pa.array(there)), lists(band_keys(draws, FINE_ROWS)), lists(draw_bits(draws))],
                                                 names=["node", "keys", "bits"])

    return texts.select("node", "text").mapInArrow(draw, "node string, keys array<long>, bits array<long>")


def link_texts(buckets: DataFrame, texts: DataFrame, idf: np.ndarray) -> DataFrame:
    """Classes of the texts that share a bucket (``key``, ``node``, and ``n``, its number of texts).

    Each bucket's most central text, the one with most company in all its
    buckets, is compared with the others.  Where that leaves a bucket in several
    classes, its texts are drawn anew in longer bands, which unlike texts seldom
    share.  The next texts of these new buckets are compared with those of other
    classes, three times as many in each pass, until every pair in a bucket is in
    one class, has been compared, or cannot be similar: by its shared weight, or
    as too many of its draws differ.  Without that, a large group of texts that
    are nearly similar would be compared pair by pair.
    Small passes save comparisons only while classes merge; after one without a
    new link the next is larger.
    """
    company = buckets.groupBy("node").agg(F.sum("n").alias("company"))
    buckets = stored(buckets.join(company, "node"), "buckets")
    first = buckets.groupBy("key").agg(F.max(F.struct("company", "node")).alias("first")).select("key", F.col("first.node").alias("a"))
    pairs = buckets.join(first, "key").where("node != a").select("a", F.col("node").alias("b")).distinct()
    links = stored(similar(pairs, texts, idf), "similar")
    classes = components(links)

    def in_split_buckets(members: DataFrame) -> DataFrame:
        placed = members.join(classes, "node", "left").withColumn("root", F.coalesce("root", "node"))
        split = placed.groupBy("key").agg(F.min("root").alias("x"), F.max("root").alias("y")).where("x != y").select("key")
        return placed.join(split, "key")

    left = stored(texts.join(in_split_buckets(buckets).select("node").distinct(), "node"), "open-texts")
    weights = shared_weights(left, idf)
    hopeful = weights.where(F.col("shared") >= SIMILARITY * F.col("weight") - 1e-6)
    drawn = stored(fine_draws(left.join(hopeful.select("node"), "node"), idf), "fine-draws")
    bands = drawn.select("node", F.explode("keys").alias("key"))
    fine = stored(bands.join(bands.groupBy("key").agg(F.count("*").alias("n")).where("n > 1"), "key"), "fine-buckets")
    company = fine.groupBy("node").agg(F.sum("n").alias("company"))
    ranked = fine.join(company, "node").withColumn("place", F.expr("row_number() over (partition by key order by company desc, node desc)"))
    members = stored(ranked.select("key", "node", "place").join(hopeful, "node").join(drawn.select("node", "bits"), "node"), "open-buckets")
    placed = stored(in_split_buckets(members), "open-buckets")
    low, high = 1, 3
    while not placed.where(F.col("place") > low).isEmpty():
        centre = placed.where(F.col("place").between(low, high)).select(
            "key", *[F.col(c).alias(f"{c}_a") for c in ("node", "root", "place", "weight", "shared", "bits")])
        # A similarity s needs a common weight of s / (1 + s) of both weights.
        enough = F.least("shared", "shared_a") >= SIMILARITY / (1 + SIMILARITY) * (F.col("weight") + F.col("weight_a")) - 1e-6
        pairs = (placed.join(centre, (placed["key"] == centre["key"]) & (F.col("place") > F.col("place_a"))
                             & (F.col("root") != F.col("root_a")) & enough
                             & (different_draws("bits", "bits_a") <= MOST_DIFFERENT))
                 .select(F.col("node_a").alias("a"), F.col("node").alias("b")).distinct())
        found = stored(similar(pairs, texts, idf), "similar")
        if found.isEmpty():
            low, high = high + 1, high * 27
        else:
            links = links.union(found)
            classes = components(links)
            placed = stored(in_split_buckets(members), "open-buckets")
            low, high = high + 1, high * 3
    return classes


def near_duplicate_classes(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``class_id``, the smallest id of the documents that equal
    or similar texts connect it with.

    Texts under five words, empty and null ones are only like equal texts
    (null counts as empty).  Repeated rows and null ids each give a row; other
    columns are ignored.
    """
    idf = inverse_frequencies(docs)
    drawn = stored(sketch(docs, idf), "sketches")
    distinct = drawn.groupBy("node").agg(F.min(F.struct("doc_id", "bands")).alias("first"))
    keys = distinct.select("node", F.col("first.doc_id").alias("doc_id"), F.explode_outer("first.bands").alias("key")).where("key is not null")
    shared = keys.groupBy("key").agg(F.count("*").alias("n")).where("n > 1")
    buckets = stored(keys.join(shared, "key"), "shared-keys")
    wanted = buckets.select("node", "doc_id").distinct().withColumnRenamed("doc_id", "first_id")
    rows = _nodes(docs).join(wanted, "node").where(F.col("doc_id").eqNullSafe(F.col("first_id")))
    texts = stored(rows.select("node", "text").dropDuplicates(["node"]), "candidate-texts")
    classes = link_texts(buckets.select("key", "node", "n"), texts, idf)
    placed = drawn.select("doc_id", "node").join(classes, "node", "left").select("doc_id", F.coalesce("root", "node").alias("root"))
    smallest = placed.groupBy("root").agg(F.min("doc_id").alias("class_id"))
    return placed.join(smallest, "root").select("doc_id", "class_id")


def drop_near_duplicates(docs: DataFrame) -> DataFrame:
    """One row of ``docs`` for each class: that of smallest id, or without an
    id where the class has none.  Repeated and null ids are rows like others."""
    rows, row = with_row_keys(docs, "near-duplicate-rows")
    classes = near_duplicate_classes(rows.select(F.col(row).alias("doc_id"), "text")).withColumnRenamed("doc_id", row)
    kept = (rows.select(row, "doc_id").join(classes, row).groupBy("class_id")
            .agg(F.min(F.struct(F.col("doc_id").isNull().alias("none"), "doc_id", row)).alias("first")).select(f"first.{row}"))
    return rows.join(kept, row, "left_semi").select(docs.columns)


def document_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The near-duplicate class of every document."""
    return near_duplicate_classes(read_table(spark, data_dir, "documents"))
