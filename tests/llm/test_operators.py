"""Text operators against plain versions, on small rows made up for the tests."""

import base64
import gzip
import hashlib
import re
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from wardlake.llm import (decontamination, language, near_duplicates, packing, personal_data, quality, repeated_text, sharding,
                          token_files, tokens, warc)
from wardlake.llm.common import tokenizer_file
from wardlake.llm.tokens import Encoder

SCHEMA = "doc_id long, text string, lang string, shard string, row long"
WORDS = ("the river of stones was older than any map and in winter its water ran under ice to a sea that no ship had "
         "crossed for years while people on both shores kept fires for those who might still come back one day").split()


def prose(seed: int, n: int) -> str:
    random = np.random.default_rng(seed)
    return " ".join(f"{WORDS[i]}{'.' if i % 7 == 0 else ''}" for i in random.integers(0, len(WORDS), n))


@pytest.fixture(scope="module")
def rows():
    long = prose(1, 400)
    texts = [long, long, long.replace("river", "stream", 1), prose(2, 90), None, "", "a", "\n \t\n", "é" * 60, "x y " * 40,
             prose(3, 3000), prose(2, 30) + " " + long[:300], "Mail a.b@mail.example.com or +1 (614) 555-8001, 10.0.0.7, 4111 1111 1111 1111."]
    found = [(i, t, "en", "own", i) for i, t in enumerate(texts)]
    return found + [found[3], (None, prose(4, 25), None, None, None)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


def token_ids(text):
    return Encoder(tokenizer_file())._ids([text or ""])[0]


def test_chunks_encode_like_whole_texts():
    import pyarrow as pa
    texts = ["Don't STOP 12 3.\n\nnow", "Σας  ΑΣ", "<|endoftext|> a<b", " é́ x", "", None, "tab\tin - «it»."]
    ids, offsets = Encoder(tokenizer_file()).encode(pa.array(texts))
    assert [list(ids[a:b]) for a, b in zip(offsets, offsets[1:])] == [token_ids(t) for t in texts]


def test_token_files_round_trip(spark, docs, rows, tmp_path):
    token_files.write_token_files(docs, str(tmp_path / "ids"), tokenizer_file(), end_id=2)
    found = token_files.read_token_files(spark, str(tmp_path / "ids")).orderBy("start").collect()
    expected = sorted(((i, token_ids(t) + [2]) for i, t, *_ in rows), key=lambda r: (r[0] is not None, r[0] or 0))
    assert [(r["doc_id"], list(r["tokens"])) for r in found] == expected
    assert [r["start"] for r in found] == [sum(len(x) for _, x in expected[:i]) for i in range(len(expected))]


def test_packing_places_every_id_once(docs, rows):
    found = packing.pack(docs, tokenizer_file(), end_id=1, size=128).collect()
    by_sequence = {}
    for r in found:
        assert len(r["ids"]) == r["length"] and zlib.crc32(np.array(r["ids"], "<u4").tobytes()) == r["ids_crc32"]
        by_sequence.setdefault(r["sequence_id"], []).append((r["offset"], r["length"]))
    for pieces in by_sequence.values():
        pieces.sort()
        assert [a for a, _ in pieces] == [sum(n for _, n in pieces[:i]) for i in range(len(pieces))]
        assert sum(n for _, n in pieces) <= 128
    texts = {i: t for i, t, *_ in rows}
    for doc in (0, 4, 10):
        own = sorted((r["start"], list(r["ids"])) for r in found if r["doc_id"] == doc)
        assert sum((x for _, x in own), []) == token_ids(texts[doc]) + [1]


def test_histogram_packing_fills_sequences():
    counts = {int(n): int(c) for n, c in zip(range(1, 2049), np.random.default_rng(0).integers(0, 50, 2048)) if c}
    placed = packing.pack_histogram(counts, 2048)
    assert {n: sum(p.packs * p.each for p in placed if p.length == n) for n in counts} == counts
    sequences = max(p.first_sequence + p.packs for p in placed)
    assert sum(n * c for n, c in counts.items()) > 0.98 * 2048 * sequences


def test_shards_have_near_equal_bytes(spark, docs, rows):
    many = spark.createDataFrame([(5 if i % 3 == 0 else i, "x" * (i % 50)) for i in range(3000)], "doc_id long, text string")
    found = sharding.shard_by_bytes(many, 7).toPandas()
    sizes = found.groupby("shard")["size"].sum()
    assert len(found) == 3000 and len(sizes) == 7 and sizes.max() - sizes.min() <= 2 * 58
    assert all(sorted(s) == list(range(len(s))) for _, s in found.groupby("shard").slot)
    assert sharding.shard_by_bytes(docs, 4).count() == len(rows)


def test_quality_measures(docs, rows):
    def expected(text):
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        windows, repeated = {}, set()
        for i in range(len(words) - 7):
            windows.setdefault(tuple(words[i:i + 8]), []).append(i)
        for places in windows.values():
            if len(places) > 1:
                repeated |= {j for i in places for j in range(i, i + 8)}
        return len(words), sum(map(len, words)), len(repeated)

    found = {r["doc_id"]: r for r in quality.apply_rules(docs).collect()}
    for i, text, *_ in rows:
        assert (found[i]["n_words"], found[i]["word_chars"], found[i]["n_repeat_words"]) == expected(text)
    assert found[0]["kept"] and not found[4]["kept"] and found[9]["base_failed"]


def test_quality_counts_of_odd_texts(spark):
    texts = [None, "", " \t\n\x0b\x0c\r", "a\n \t\n\na\r\n\u00a0\n\u00a0", "#*$%&|<> !! a|b&&c ^-[] !", "THE The İ the\u2003of ſ", "Река the лёд"]
    docs = spark.createDataFrame([*[(i, t) for i, t in enumerate(texts)], (None, "a!"), (4, texts[4])], "doc_id long, text string")
    columns = ["n_words", "word_chars", "n_symbols", "n_exclamations", "n_lines", "n_dup_lines", "n_stop_words"]
    found = quality.apply_rules(docs)
    want = {0: (0, 0, 0, 0, 0, 0, 0), 1: (0, 0, 0, 0, 0, 0, 0), 2: (0, 0, 0, 0, 0, 0, 0), 3: (4, 4, 0, 0, 4, 1, 0),
            4: (5, 21, 11, 3, 1, 0, 0), 5: (5, 14, 0, 0, 1, 0, 2), 6: (3, 10, 0, 0, 1, 0, None), None: (1, 2, 0, 1, 1, 0, 0)}
    rows = found.select("doc_id", *columns).collect()
    assert len(rows) == len(texts) + 2 and {r["doc_id"]: tuple(r)[1:] for r in rows} == want
    # translate looks every character up by itself, which is slow on long texts.
    assert "translate(" not in found._jdf.queryExecution().executedPlan().toString()


def test_benchmark_items_are_found_whole(spark, docs, rows):
    items = spark.createDataFrame([(1, prose(2, 30).upper()), (2, prose(99, 30)), (3, "the"), (4, None)], "item_id long, text string")
    found = {(r["doc_id"], r["item_id"]) for r in decontamination.find_items(docs, items).collect()}
    assert found == {(3, 1), (11, 1)}
    assert decontamination.remove_contaminated(docs, items).count() == len(rows) - 3


def test_benchmark_items_without_an_id_are_found(spark):
    texts = [prose(seed, 40) for seed in range(30, 33)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    items = spark.createDataFrame([(None, texts[0]), (None, texts[1]), (7, "x " + texts[1])], "item_id long, text string")
    found = {(r["doc_id"], r["item_id"]): r["containment"] for r in decontamination.find_items(docs, items).collect()}
    assert found.keys() == {(0, None), (1, None), (1, 7)} and found[0, None] == found[1, None] == 1 > found[1, 7]
    assert [r["doc_id"] for r in decontamination.remove_contaminated(docs, items).collect()] == [2]


def test_archives_round_trip_and_salvage(spark, tmp_path):
    page = "<p>" + prose(5, 60)
    pages = [(1, "http://a/1", page), (2, None, page), (3, "http://a/3", "short"), (4, "http://a/4", "short"), (5, "u", None), (None, "u", page)]
    warc.write_archives(spark.createDataFrame(pages, "page_id long, url string, html string").coalesce(1), str(tmp_path / "w"))
    found = {r["page_id"]: r for r in warc.read_archives(spark, str(tmp_path / "w")).collect()}
    assert {i: r["record_type"] for i, r in found.items()} == {
        1: "response", 2: "revisit", 3: "response", 4: "response", 5: "response", None: "response"}
    assert found[2]["refers_to"] == 1 and found[2]["payload_digest"] == hashlib.sha256(page.encode()).hexdigest()
    # Deliberately damaged archive: one byte of the second member is wrong.
    members = [warc.write_record(i, None, b"p" * 200, hashlib.sha256(b"p" * 200).hexdigest(), None) for i in range(3)]
    broken = bytearray(members[1])
    broken[30] ^= 255
    records = list(warc.salvage(members[0] + bytes(broken) + members[2] + b"tail"))
    assert [r.page_id for r in records if r.record_type == "response"] == [0, 2]
    assert [(r.start, r.end) for r in records if r.record_type == "gap"][0] == (len(members[0]), len(members[0]) + len(broken))


def test_pages_with_very_long_urls_are_read_back():
    url, page = "http://a/" + "x" * 200_000, b"p" * 200
    record = warc.write_record(1, url, page, hashlib.sha256(page).hexdigest(), None)
    for content in (record, gzip.decompress(record)):
        assert [(r.record_type, r.page_id, r.payload) for r in warc.salvage(content)] == [("response", 1, page)]


def test_records_of_other_archives_are_read():
    # Made-up records as other writers lay them out.
    def record(kind, block, *fields):
        return "\r\n".join(["WARC/1.0", f"WARC-Type: {kind}", "WARC-Record-ID: <urn:uuid:0b6e>", *fields,
                            f"content-length:{len(block)}"]).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"

    sha1 = base64.b32encode(hashlib.sha1(b"page").digest()).decode()
    http = b"HTTP/1.1 200 OK\r\n\r\npage"
    good = [record("warcinfo", b"software: x"), record("resource", b"page", f"WARC-Payload-Digest: sha1:{sha1}"),
            record("response", http, "Content-Type: application/http; msgtype=response", f"WARC-Payload-Digest: sha1:{sha1}")]
    bad = record("resource", b"pale", f"WARC-Payload-Digest: sha1:{sha1}")
    expected = [("warcinfo", b"software: x"), ("resource", b"page"), ("response", http)]
    for content in (b"".join(good), gzip.compress(b"".join(good)), b"".join(map(gzip.compress, good))):
        assert [(r.record_type, r.payload) for r in warc.salvage(content)] == expected
    member = gzip.compress(good[0] + bad + good[1] + good[2])
    found = list(warc.salvage(member))
    assert [(r.record_type, r.payload) for r in found[:-1]] == expected
    assert (found[-1].record_type, found[-1].start, found[-1].end) == ("gap", 0, len(member))


def test_language_gradients_and_held_out_accuracy(spark, sf001):
    tagger = language.ByteTagger(["a", "b", "c"])
    tagger.weights = {k: w.astype(np.float64) for k, w in tagger.weights.items()}
    codes, labels = np.random.default_rng(0).integers(97, 110, (5, 3)).astype(np.uint8), np.arange(3)
    slope = tagger._gradients(codes, labels)["uf"][1, 2]
    losses = []
    for step in (1e-2, -2e-2):
        tagger.weights["uf"][1, 2] += step
        losses.append(-np.log(tagger.probabilities(codes)[:, labels, np.arange(3)]).mean())
    assert abs((losses[0] - losses[1]) / 2e-2 - slope) < 1e-4
    found = language.document_languages(spark, sf001).join(spark.read.parquet(f"{sf001}/documents.parquet"), "doc_id").where("held_out")
    assert found.where("lang_pred = lang").count() > 0.95 * found.count()


def test_language_of_odd_texts(docs, rows):
    found = {r["doc_id"]: r for r in language.identify(docs, language.ByteTagger(["en"])).collect()}
    assert [found[i]["lang_pred"] for i in (0, 4, 5, 7)] == ["en", "und", "und", "und"]


def test_new_chunks_are_encoded_in_batches(monkeypatch):
    encoder, learned = tokens.Encoder(tokenizer_file()), []
    texts = pa.array([" ".join("ab" + chr(97 + i // 12) + chr(97 + i % 12) for i in range(120)), "abcd again"])
    ids, offsets = tokens.Encoder(tokenizer_file()).encode(texts)
    learn = encoder._learn
    monkeypatch.setattr(tokens, "LEARNED_AT_ONCE", 50)
    monkeypatch.setattr(encoder, "_learn", lambda words: (learned.append(len(words)), learn(words)))
    again, starts = encoder.encode(texts)
    assert max(learned) == 50 and again.tolist() == ids.tolist() and starts.tolist() == offsets.tolist()


def test_near_duplicate_classes(docs, rows):
    found = {r["doc_id"]: r["class_id"] for r in near_duplicates.near_duplicate_classes(docs).collect()}
    assert [found[i] for i in (0, 1, 2, 3, 4, 5, 6)] == [0, 0, 0, 3, 4, 4, 6]
    assert near_duplicates.drop_near_duplicates(docs).where("doc_id in (0, 1, 2)").count() == 1


def test_rows_with_repeated_ids_are_dropped_one_by_one(spark):
    texts = [prose(seed, 60) for seed in range(20, 24)]
    rows = [(1, texts[0]), (1, texts[0]), (2, texts[0]), (2, texts[1]), (None, texts[2]), (None, texts[2]), (None, texts[3]), (3, texts[3])]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    kept = [tuple(r) for r in near_duplicates.drop_near_duplicates(docs).collect()]
    assert sorted(kept, key=lambda r: texts.index(r[1])) == [(1, texts[0]), (2, texts[1]), (None, texts[2]), (3, texts[3])]
    items = spark.createDataFrame([(1, texts[0]), (2, texts[2])], "item_id long, text string")
    clean = [tuple(r) for r in decontamination.remove_contaminated(docs, items).collect()]
    assert sorted(clean, key=str) == sorted([rows[3], rows[6], rows[7]], key=str)


def test_near_duplicate_pairs_are_compared_in_many_parts(spark):
    # Made-up texts that differ in one word.
    texts = spark.createDataFrame([(str(i), " ".join([f"w{k}" for k in range(60)] + [f"end{i}"])) for i in range(40)], "node string, text string")
    pairs = spark.createDataFrame([("0", str(i)) for i in range(1, 40)], "a string, b string").coalesce(1)
    found = near_duplicates.similar(pairs, texts, np.ones(near_duplicates.BUCKETS, np.float32)).withColumn("part", F.spark_partition_id())
    rows = found.collect()
    assert sorted(int(r.b) for r in rows) == list(range(1, 40))
    assert len({r.part for r in rows}) > 1


def test_texts_that_are_nearly_similar_are_not_compared_pair_by_pair(spark, monkeypatch):
    # Made-up copies of one text, each with four of 36 edits; two copies have one edit in common at most and are 0.66 similar at most.
    random, edits = np.random.default_rng(5), []
    for _ in range(4000):
        drawn = set(random.choice(36, 4, replace=False).tolist())
        if all(len(drawn & other) < 2 for other in edits):
            edits.append(drawn)
    texts = [" ".join(f"x{i}" if i % 4 == 3 and i // 4 in chosen else f"w{i}" for i in range(151)) for chosen in edits]
    compared, similar = [], near_duplicates.similar

    def counted(pairs, *others):
        compared.append(pairs.count())
        return similar(pairs, *others)

    monkeypatch.setattr(near_duplicates, "similar", counted)
    # A chain of small steps, which must not be lost.
    chain = [" ".join(f"y{i}" if i < 3 * step else f"v{i}" for i in range(151)) for step in range(12)]
    # Unlike texts, so that the shingles of the copies stay rare enough to count fully.
    others = [" ".join(f"z{i}of{n}" for i in range(6)) for n in range(300)]
    docs = spark.createDataFrame(list(enumerate(texts + chain + others)), "doc_id long, text string")
    found = {r.doc_id: r.class_id for r in near_duplicates.near_duplicate_classes(docs).collect()}
    assert len({found[i] for i in range(len(texts))}) == len(texts) > 50
    assert len({found[i] for i in range(len(texts), len(texts + chain))}) == 1
    assert sum(compared[1:]) < len(texts)


def test_components_of_few_and_many_links(spark, monkeypatch):
    links = [(f"{i:03}", f"{i + 1:03}") for i in range(40) if i % 10 != 9] + [("005", "003"), ("000", "000")]
    table = near_duplicates.stored(spark.createDataFrame(links, "a string, b string"), "test-links")
    wanted = {f"{i:03}": f"{i // 10 * 10:03}" for i in range(40) if i % 10}
    for few in (near_duplicates.FEW_LINKS, 0):
        monkeypatch.setattr(near_duplicates, "FEW_LINKS", few)
        found = [tuple(r) for r in near_duplicates.components(table).select("node", "root").collect()]
        assert len(found) == len(wanted) and dict(found) == wanted


def test_repeated_text_matches_a_plain_search(docs, rows):
    check_repeated_text(docs, rows)


def test_repeated_text_across_blocks_and_passages(spark):
    long = prose(7, 60000)
    assert len(long) > repeated_text.BLOCK + repeated_text.PASSAGE
    texts = [long[1000:], "x y " * 2500, long.replace("river of", "river  of"), "- " + "x y " * 3000 + long[-9000:], "y" * 9000, "zy" + "y" * 6000]
    rows = list(enumerate(texts))
    check_repeated_text(spark.createDataFrame(rows, "doc_id long, text string"), rows)


def test_text_of_one_document_only_is_not_compared(spark):
    random = np.random.default_rng(12)
    alone, passage = (random.bytes(n).hex() for n in (4000, 60))
    texts = [alone, random.bytes(4000).hex() + passage, passage + random.bytes(4000).hex()]
    docs = spark.createDataFrame([(i, i, t) for i, t in enumerate(texts)], "doc long, text_key long, text string")
    marks = repeated_text._shared_marks(docs, 3)
    runs = repeated_text._shared_runs(docs.join(marks, "text_key").select("doc", "text_key", "text", "marks"), 3).collect()
    assert {r["doc"] for r in runs} == {1, 2}
    assert sum(len(r["data"]) - 49 for r in runs) < 400


def check_repeated_text(docs, rows):
    found = {r["doc_id"]: r for r in repeated_text.remove_repeated(docs).collect()}
    texts = sorted(((-1 if i is None else i, (t or "").encode()) for i, t, *_ in rows))
    first = {}
    for i, data in texts:
        for a in range(len(data) - 49):
            first.setdefault(data[a:a + 50], i)
    for i, data in texts:
        gone = np.zeros(len(data), bool)
        for a in range(len(data) - 49):
            if first[data[a:a + 50]] < i:
                gone[a:a + 50] = True
        kept = bytes(np.frombuffer(data, np.uint8)[~gone])
        assert (found[None if i < 0 else i]["n_removed"], bytes(found[None if i < 0 else i]["kept"])) == (int(gone.sum()), kept)


def test_personal_data(docs, rows):
    spans = {r["doc_id"]: [s["kind"] for s in r["spans"]] for r in personal_data.detect(docs).collect()}
    assert spans[12] == ["email", "phone", "ip", "card"] and spans[0] == spans[4] == []
    masked = {r["doc_id"]: r["text"] for r in personal_data.mask(docs).collect()}
    assert masked[12] == "Mail <email> or <phone>, <ip>, <card>." and masked[4] is None and masked[0] == rows[0][1]


@pytest.mark.parametrize("numbers", [["7536784127813050", "4845168114407329"], ["4111 1111 1111 1111", "5500-0000-0000-0004"],
                                     ["3782 822463 10005", "7536784127813050", "3714 496353 98431"]])
def test_numbers_side_by_side_are_voted_on_one_by_one(numbers):
    # Made-up numbers with right check digits.
    text = f"Paid with {' '.join(numbers)} today"
    found = personal_data.find_spans(text)
    assert [text[s.start:s.end] for s in found] == numbers
    assert all(s.kind == "account" and len(s.votes) == len(personal_data.LABELERS) for s in found)


def test_numbers_side_by_side_are_masked(spark):
    # Made-up numbers with right check digits.
    docs = spark.createDataFrame([(i, f"Paid with 7536784127813050 4845168114407329 on day {i}") for i in range(9)], "doc_id long, text string")
    assert {r["text"] for r in personal_data.mask(docs).collect()} == {f"Paid with <account> <account> on day {i}" for i in range(9)}


@pytest.mark.parametrize("operator", [
    lambda d: packing.pack(d, tokenizer_file(), 1), lambda d: sharding.shard_by_bytes(d, 3), quality.apply_rules,
    near_duplicates.near_duplicate_classes, repeated_text.remove_repeated, personal_data.detect,
    lambda d: decontamination.find_items(d, d.withColumnRenamed("doc_id", "item_id")),
    lambda d: language.identify(d, language.train(d, d["doc_id"].isNotNull()))])
def test_empty_tables(spark, operator):
    assert operator(spark.createDataFrame([], SCHEMA)).count() == 0


def test_columns_with_names_of_the_operators_stay(spark):
    texts = [prose(seed, 60) for seed in (40, 40, 41, 42)]
    docs = spark.createDataFrame([(i, t, "en", 10 + i, 0.5, "x") for i, t in enumerate(texts)],
                                 "doc_id long, text string, lang string, _row int, score double, lang_pred string")
    items = spark.createDataFrame([(1, texts[2])], "item_id long, text string")
    kept = decontamination.remove_contaminated(near_duplicates.drop_near_duplicates(docs), items)
    tagged = corpus_pipeline.keep_known_languages(spark, kept, "")
    assert sorted((r["doc_id"], r["_row"], r["score"], r["lang_pred"]) for r in tagged.collect()) == [(0, 10, 0.5, "x"), (3, 13, 0.5, "x")]


def test_prose_in_other_scripts_is_kept(spark):
    russian = ("Река была старше любой карты, и зимой вода уходила под лёд к морю, которого много лет не видел ни один корабль, "
               "пока люди на обоих берегах хранили огонь для тех, кто ещё мог вернуться домой.")
    rows = [(1, russian), (2, " ".join(f"keyword{i}" for i in range(40)))]
    found = {r["doc_id"]: r["kept"] for r in quality.apply_rules(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert found == {1: True, 2: False}


def test_archive_files_are_cut_by_their_bytes(spark, tmp_path):
    random = np.random.default_rng(8)
    pages = [(i, None, random.bytes(3000).hex()) for i in range(400)]
    path = tmp_path / "cut"
    warc.write_archives(spark.createDataFrame(pages, "page_id long, url string, html string").coalesce(1), str(path), block_bytes=10_000)
    sizes = [f.stat().st_size for f in path.glob("part-*")]
    assert len(sizes) > 4 and max(sizes) < warc.BLOCKS_PER_FILE * 15_000
    found = {r["page_id"]: bytes(r["payload"]).decode() for r in warc.read_archives(spark, str(path)).collect()}
    assert found == {i: html for i, _, html in pages}
