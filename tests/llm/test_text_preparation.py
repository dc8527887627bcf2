"""The text preparation operators against plain Python on small made-up rows."""

from __future__ import annotations

import hashlib
import os
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tracemask.llm import balanced_shards, bottom_sketch, byte_gru, id_coder, near_copies, passage_tiling, secret_ledger, toxicity_trees
from tracemask.llm.code_book import CodeBook
from tracemask.llm.revisit_records import canonical_url, resolve_revisits
from tracemask.llm.words import shingles_by_text
from tracemask.session import saved, work_path

DOCS = "doc_id long, text string, lang string, node string, body string"


def sentence(seed: int, words: int = 60) -> str:
    rng = random.Random(seed)
    return " ".join("".join(rng.choices("abcdefghij", k=5)) for _ in range(words))


@pytest.fixture(scope="module")
def docs(spark):
    """Texts with copies, near copies, nulls, empty ones and columns with clashing names."""
    base = sentence(1)
    texts = [base, base, base + " more", sentence(2), None, "", "!!!", sentence(3), sentence(4, 3000)]
    return spark.createDataFrame([(i, text, "xx", "n", "b") for i, text in enumerate(texts)], DOCS)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], DOCS)


def test_near_copies(docs, empty):
    found = {x["doc_id"]: (x["class_id"], x["first"]) for x in near_copies.near_copy_classes(docs).collect()}
    assert found == {0: (0, True), 1: (0, False), 2: (0, False), 3: (3, True), 4: (4, True), 5: (4, False), 6: (6, True), 7: (7, True), 8: (8, True)}
    assert near_copies.near_copy_classes(empty).count() == 0


def test_documents_without_id_stay_unless_copied(spark):
    rows = [(None, sentence(1)), (None, sentence(2)), (5, sentence(2)), (6, sentence(2) + " more"), (7, sentence(3))]
    kept = corpus_pipeline.drop_near_copies(spark, spark.createDataFrame(rows, "doc_id long, text string"), "")
    assert sorted(map(str, kept.collect())) == sorted(map(str, spark.createDataFrame([rows[0], rows[2], rows[4]], kept.schema).collect()))


def test_short_near_copies_meet(spark):
    texts = [sentence(100 + i, 9 + i % 7) for i in range(210)]
    rows = [(2 * i + j, text) for i, whole in enumerate(texts) for j, text in enumerate((whole, whole.rsplit(" ", 1)[0]))]
    found = near_copies.near_copy_classes(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {x["doc_id"]: x["class_id"] for x in found} == {i: i // 2 * 2 for i, _ in rows}


def test_near_copies_with_one_common_sample_meet(spark):
    first = sentence(50, 70).split()
    new, *end = sentence(126280, 3).split()
    texts = [first, [*first[:50], new, *first[51:-2], *end]]
    # Two texts with a part of the first one hold the same sample and are compared before.
    texts += [sentence(seed, 15).split() + first[-words:] for seed, words in ((300070, 45), (300028, 43))]
    texts = [" ".join(x) for x in texts]
    samples = [set(near_copies.text_samples(x).tolist()) for x in shingles_by_text(texts)]
    assert len(samples[0] & samples[1]) == 1 and samples[0] & samples[1] <= samples[2] & samples[3]
    found = near_copies.near_copy_classes(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    assert {x["doc_id"]: x["class_id"] for x in found}[1] == 0


def test_alignment_is_the_longest_common_subsequence():
    rng = random.Random(5)
    for _ in range(300):
        a, b = ([rng.randrange(5) for _ in range(rng.randrange(1, 25))] for _ in range(2))
        table = [[0] * (len(b) + 1) for _ in range(len(a) + 1)]
        for i, x in enumerate(a):
            for j, y in enumerate(b):
                table[i + 1][j + 1] = table[i][j] + 1 if x == y else max(table[i][j + 1], table[i + 1][j])
        assert near_copies.aligned_shingles(np.array(a, np.uint64), np.array(b, np.uint64), 30) == table[-1][-1]


def test_tiling_finds_reordered_passages(spark, docs, empty):
    first, second = sentence(20, 12), sentence(21, 12)
    items = spark.createDataFrame([(7, f"{first} {second}"), (8, sentence(22, 20)), (9, None), (10, "too short")], "item_id long, text string")
    mixed = spark.createDataFrame([(1, f"{sentence(30)} {second} {sentence(31)} {first}"), (2, sentence(32)), (3, None)], "doc_id long, text string")
    found = passage_tiling.tiled_passages(mixed, items).collect()
    assert [(x["doc_id"], x["item_id"], x["coverage"], len(x["tiles"])) for x in found] == [(1, 7, 1.0, 2)]
    assert passage_tiling.tiled_passages(empty, items).count() == passage_tiling.tiled_passages(docs, items.limit(0)).count() == 0


def test_sketches(docs, empty):
    rows = {x["doc_id"]: x for x in bottom_sketch.compare_with_edits(docs).collect()}
    texts = [x["text"] or "" for x in docs.orderBy("doc_id").collect()]
    for i, text in enumerate(texts):
        half, after = len(text) // 2, texts[(i + 1) % len(texts)]
        edited = text[:len(text) - half] + after[:half]
        assert rows[i]["edited_sha256"] == hashlib.sha256(edited.encode()).hexdigest()
    assert rows[0]["fingerprint"] == rows[1]["fingerprint"] and rows[0]["near_next"] == 1
    assert bottom_sketch.compare_with_edits(empty).count() == 0


def test_merged_sketches_estimate_sets():
    a, b = sentence(40, 4000), sentence(41, 2000)
    one, two, both = (next(iter(bottom_sketch.sketches([x]))) for x in (a, b, f"{a} {b}"))
    assert (bottom_sketch.merged(one, two)[:100] == both[:100]).mean() > 0.9 or len(np.intersect1d(bottom_sketch.merged(one, two), both)) > 120
    assert abs(bottom_sketch.distinct_shingles(one) / len(set(next(shingles_by_text([a])).tolist())) - 1) < 0.3
    assert bottom_sketch.containment(two, both) > 0.7
    assert (bottom_sketch.from_text(bottom_sketch.to_text(one)) == one).all()


def test_shards_are_balanced_and_numbered_without_gaps(spark, empty):
    rows = spark.createDataFrame([(i, sentence(i % 500, 5 + i % 7) if i % 50 else None) for i in range(2000)], "doc_id long, text string")
    found = balanced_shards.assign_shards(rows).toPandas()
    sizes = found.groupby("shard")["size"].sum()
    assert len(found) == 2000 and len(sizes) == 8 and sizes.max() < 1.1 * sizes.min()
    assert all(sorted(x) == list(range(len(x))) for _, x in found.groupby("shard")["slot"])
    assert balanced_shards.assign_shards(empty).count() == 0


def test_copies_of_a_text_share_a_shard_unless_they_overfill_it(spark):
    rows = [(i, sentence(i, 8)) for i in range(3000)] + [(5000 + i, "one text with many copies") for i in range(240)]
    rows += [(9000 + i, "another text that fills more than one shard on its own") for i in range(1500)]
    found = balanced_shards.assign_shards(spark.createDataFrame(rows, "doc_id long, text string")).toPandas()
    sizes = found.groupby("shard")["size"].sum()
    assert sizes.max() < 1.1 * sizes.min()
    assert found[found["text"].str.startswith("one")]["shard"].nunique() == 1
    assert found[found["text"].str.startswith("another")]["shard"].nunique() > 1


def test_findings_of_unpublished_texts_are_not_counted_twice(spark):
    # Made-up credential, and a run that stopped before it named the text it had scanned.
    rows = spark.createDataFrame([(1, "token=abcdefgh99"), (2, "plain")], "doc_id long, text string")
    ledger = work_path(spark, "ledger")
    secret_ledger.scan_secrets(rows.where("doc_id = 2"), ledger)
    (run,) = [x["run"] for x in spark.read.parquet(f"{ledger}/scanned").collect()]
    blob = hashlib.sha256(b"token=abcdefgh99").hexdigest()
    secret_ledger.find_spans(spark.createDataFrame([(blob, "token=abcdefgh99")], "blob string, body string")).selectExpr(
        "blob", f"{secret_ledger.RULES_VERSION} as rules", f"'{run}' as run", "kind", "rank", "start", "end").write.mode("append").parquet(f"{ledger}/found")
    found = {x["doc_id"]: x["n_assign"] for x in secret_ledger.scan_secrets(rows, ledger).collect()}
    assert found == {1: 1, 2: 0}


def test_pipeline_stages_take_odd_rows(spark, tmp_path):
    rng = random.Random(3)
    words = {lang: ["".join(rng.choices(letters, k=6)) for _ in range(400)] for lang, letters in [("aa", "abcdeéfgh"), ("bb", "rstvwxyzß")]}
    text = {i: " ".join(rng.choices(words["ab"[i % 2] * 2], k=60)) for i in range(120)}
    item = " ".join(rng.choices(words["aa"], k=50))
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    rows = [(i, t, "ab"[i % 2] * 2) for i, t in text.items()] + [(3, text[3], "bb"), (None, text[4], None), (None, item + " " + text[9], None), (7, item, "aa"), (500, None, "aa")]
    docs = spark.createDataFrame([(*r, "s", len(r[1] or ""), 1, 2) for r in rows],
                                 "doc_id long, text string, lang string, source string, n_chars long, score int, first int")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        assert stage(spark, docs.limit(0), str(tmp_path)).count() == 0, name
        kept = stage(spark, docs, str(tmp_path))
        assert kept.columns == docs.columns, name
        keys = Counter(x["doc_id"] for x in kept.collect())
        if name == "language identification":
            assert keys == Counter(r[0] for r in rows if r[1])
        elif name == "near-copy removal":
            # The row without an id that copies document 4 goes.
            assert keys[None] == 1 and keys[3] == 2 and keys[7] >= 1 and set(text) <= set(keys)
        elif name == "benchmark decontamination":
            assert keys == Counter(r[0] for r in rows if not (r[1] or "").startswith(item))


def test_secret_spans_and_ledger(spark, empty):
    # Made-up credentials.
    texts = ["é token = 'abcdefgh12' x", "PASSWORD:short secret: token: abcdefgh", "AKIA0123456789AB " + "0af" * 12, None, "plain", "plain"]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assign = re.compile(r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")
    rules = [("assign", assign, 2, 8), ("access", re.compile("AKIA[A-Z0-9]+"), 0, 16), ("hex", re.compile("[0-9a-f]+"), 0, 32)]
    ledger = work_path(spark, "ledger")
    found = {x["doc_id"]: x["spans"] for x in secret_ledger.scan_secrets(rows, ledger).collect()}
    for i, text in enumerate(texts):
        spans = sorted((m.start(), rank, f"{kind}:{m.start()}:{m.end()}") for rank, (kind, rule, group, least) in enumerate(rules)
                       for m in rule.finditer(text or "") if len(m.group(group)) >= least)
        assert found[i] == ",".join(x[2] for x in spans)
    # A second run scans only what is new.
    more = rows.union(spark.createDataFrame([(9, "token=abcdefgh99")], "doc_id long, text string"))
    assert secret_ledger.scan_secrets(more, ledger).where("n_assign > 0").count() == 2
    assert spark.read.parquet(f"{ledger}/scanned").groupBy("run").count().orderBy("count").first()["count"] == 1
    assert secret_ledger.scan_secrets(empty, work_path(spark, "ledger")).count() == 0
    masked = {x["doc_id"]: x["text"] for x in secret_ledger.mask_secrets(rows, ledger).collect()}
    assert masked[0] == "é [secret]' x" and masked[2] == "[secret] [secret]" and masked[3] is None and masked[4] == "plain"


def test_id_blocks_round_trip_and_report_damage():
    rng = np.random.default_rng(0)
    blocks = [rng.integers(0, 1 << 16, n) for n in (0, 1, 3, 500)] + [np.zeros(900, int), rng.integers(0, 4, 700)]
    packed = id_coder.pack(blocks)
    assert all((a == b).all() and len(a) == len(b) for a, b in zip(blocks, id_coder.unpack(packed), strict=True))
    damaged = bytearray(packed[3])
    damaged[40] ^= 1
    with pytest.raises(ValueError):
        id_coder.unpack([bytes(damaged)])


def test_languages_of_held_out_texts(spark, empty):
    letters = {"aa": "abcdeé ", "bb": "vwxyzß "}
    rng = random.Random(1)
    rows = [(i, "".join(rng.choices(letters[lang], k=200)), lang) for i in range(200) for lang in [("aa", "bb")[i % 2]]]
    table = spark.createDataFrame([*rows, (900, None, "aa"), (901, "12 !", None), (902, "Αυτή x12", None)], "doc_id long, text string, lang string")
    found = {x["doc_id"]: x for x in byte_gru.label_languages(table, byte_gru.fold("doc_id", 5) != 0, ["doc_id", "lang"]).collect()}
    assert np.mean([found[i]["lang_pred"] == lang for i, _, lang in rows if zlib.crc32(str(i).encode()) % 5 == 0]) > 0.95
    assert found[900]["lang_pred"] == found[901]["lang_pred"] == "und" and found[902]["lang_pred"] in letters
    assert byte_gru.label_languages(empty, byte_gru.fold("doc_id", 5) != 0, ["doc_id"]).count() == 0


def test_documents_of_no_learned_language_go(spark):
    letters = {"aa": "abcdeé ", "bb": "vwxyzß "}
    rng = random.Random(1)
    rows = [(i, "".join(rng.choices(letters[lang], k=200)), lang) for i in range(200) for lang in [("aa", "bb")[i % 2]]]
    # A made-up key, a text in another script, and a text whose language is not given.
    more = [(900, "".join(rng.choices("0123456789abcdef", k=200)), None), (901, "Αυτή είναι μια πρόταση", None), (902, rows[0][1][::-1], None)]
    table = spark.createDataFrame([*rows, *more], "doc_id long, text string, lang string")
    found = {x["doc_id"]: x["lang"] for x in corpus_pipeline.identify_language(spark, table, "").collect()}
    assert found == {i: lang for i, _, lang in rows} | {902: "aa"}


def test_code_book_stays_small():
    book = CodeBook(lambda words: (np.zeros(len(words), np.int32), np.ones(len(words), np.int64)))
    for batch in range(8):
        book.look_up([f"{batch}-{x}" for x in range(50_000)])
        assert len(book.places) <= 300_000


def test_network_gradients():
    model = byte_gru.ByteGru(["a", "b"])
    columns, labels = np.random.default_rng(1).integers(97, 120, (6, 3)).astype(np.uint8), np.array([0, 1, 1])

    def loss() -> float:
        return -np.log(model.label(columns)[:, labels, np.arange(3)]).mean()

    slopes = model.gradients(columns, labels)
    for name, at in (("forward_state", (5, 1)), ("backward_state", (18, 2)), ("out", (0, 3)), ("forward_bytes", (9, int(columns[2, 0])))):
        weight, before = model.weights[name], model.weights[name][at]
        weight[at] = before + 0.01
        up = loss()
        weight[at] = before - 0.01
        assert abs((up - loss()) / 0.02 - slopes[name][at]) < 2e-3
        weight[at] = before


def test_toxic_texts_score_high(spark, empty):
    # Made-up insults in made-up texts.
    rows = [(i, f"{sentence(i, 30)} {'you idiot moron' if i % 4 == 0 else 'fine words'} {sentence(i + 5000, 10)}") for i in range(600)]
    table = spark.createDataFrame([*rows, (700, None)], "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(400)] + [(401, None)], "doc_id long, toxic int")
    found = {x["doc_id"]: x["predicted"] for x in toxicity_trees.score_texts(table, labels).collect()}
    assert all(found[i] == int(i % 4 == 0) for i in range(400, 600)) and found[700] == 0
    assert toxicity_trees.score_texts(empty, labels).count() == 0
    assert toxicity_trees.score_texts(table, labels.limit(0)).where("score = 0").count() == 601


def test_toxic_words_with_many_endings_score_high(spark):
    # Made-up words: toxic texts share beginnings, and every ending is rare.
    rows = [(i, f"{sentence(i, 30)} " + " ".join(f"{'zorvexu' if i % 4 == 0 else 'milanto'}{x}" for x in sentence(i + 9000, 3).split())) for i in range(600)]
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(300)], "doc_id long, toxic int")
    found = {x["doc_id"]: x["predicted"] for x in toxicity_trees.score_texts(spark.createDataFrame(rows, "doc_id long, text string"), labels).collect()}
    assert all(found[i] == int(i % 4 == 0) for i in range(300, 600))


def test_revisits(spark):
    kind = "record_id long, kind string, url string, captured_at timestamp, status int, headers map<string,string>, body string"
    day = "timestamp'2026-01-0{} 10:00:00'"
    rows = [(1, "response", "http://A.org/x/", 1, 200, {"etag": '"1"', "content-length": "4", "age": "0"}, "one"),
            (2, "response", "https://a.org:443/x?utm_source=q", 3, 200, {"etag": '"2"'}, "two"), (3, "response", "http://a.org/x", 4, 500, {}, "bad"),
            (4, "revisit", "http://a.org/x#top", 2, 304, {"etag": 'W/"1"', "content-length": "0", "age": "9"}, None),
            (5, "revisit", "http://a.org/x", 5, 304, {"etag": '"1"'}, None), (6, "revisit", "http://a.org/x", 5, 304, None, None),
            (7, "revisit", "http://b.org/", 5, 304, {}, None), (8, "revisit", None, 5, 304, {}, None)]
    records = spark.createDataFrame([(*r[:3], None, *r[4:]) for r in rows], kind).drop("captured_at")
    times = spark.createDataFrame([(r[0], r[3]) for r in rows], "record_id long, day int").selectExpr(
        "record_id", f"{day.format(1)} + make_dt_interval(day - 1) as captured_at")
    found = {x["record_id"]: x for x in resolve_revisits(records.join(times, "record_id")).collect()}
    assert {i: (x["source_id"], x["outcome"], x["body"]) for i, x in found.items()} == {
        4: (1, "resolved", "one"), 5: (2, "changed", None), 6: (2, "resolved", "two"), 7: (None, "no source", None), 8: (None, "no source", None)}
    assert found[4]["headers"] == {"etag": 'W/"1"', "content-length": "4", "age": "9"}
    assert spark.range(1).select(canonical_url(F.lit("http://H.x/a/?b=2&a=1"))).first()[0] == "h.x/a?a=1&b=2"


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="no tokenizer files")
class TestTokenizers:
    def test_best_segmentations_match_brute_force(self):
        from tracemask.llm.piece_lattice import MODEL_FILE, PieceLattice, TextEncoder

        lattice = PieceLattice(os.path.join(os.environ["TOKENIZER_DIR"], MODEL_FILE))
        encoder = TextEncoder(lattice)

        def every(edges: list, end: int) -> list[int]:
            return [rest + score for start, _, score in edges[end] for rest in every(edges, start)] if end else [0]

        for text in ["ab ba", "the cat", "  x  y", "a▁b", "zé\n", " ", "\0 a", ""]:
            ids, scores, _ = next(encoder.encode([text]))
            assert lattice.decode(ids) == text
            if text:
                best = sorted(every(lattice.edges(f" {text}"), len(text) + 1), reverse=True)[:4]
                assert [round(x * 1_000_000) for x in scores] == best

    def test_every_segmentation_can_be_put_together(self, docs):
        from tracemask.llm.piece_lattice import MODEL_FILE, PieceLattice, changed_ids, segment_texts

        path = os.path.join(os.environ["TOKENIZER_DIR"], MODEL_FILE)
        lattice = PieceLattice(path)
        scores = {ids[0]: score for ids, score in lattice.pieces.values()}
        texts = {x["doc_id"]: x["text"] or "" for x in docs.collect()}
        for row in segment_texts(docs, ["doc_id"], path).collect():
            found = [changed_ids(row["ids"], x) for x in row["changes"]]
            assert found[0] == row["ids"] and len(set(map(tuple, found))) == len(found) == (4 if texts[row["doc_id"]] not in ("", "!!!") else len(row["scores"]))
            assert row["decodes"] and all(lattice.decode(np.array(x, int)) == texts[row["doc_id"]] for x in found)
            assert [len(x) for x in found] == row["pieces"]
            assert [sum(scores[i] for i in x) for x in found] == [round(x * 1_000_000) for x in row["scores"]]

    def test_token_files_give_back_the_tokenizers_ids(self, spark, docs):
        from tokenizers import Tokenizer

        from tracemask.llm import token_files

        file, path = os.path.join(os.environ["TOKENIZER_DIR"], token_files.TOKENIZER_FILE), work_path(spark, "ids")
        token_files.write_token_files(docs, path, file)
        found = {x["doc_id"]: x for x in token_files.read_token_index(spark, path).collect()}
        start = 0
        for row in docs.orderBy("doc_id").collect():
            ids = [*Tokenizer.from_file(file).encode(row["text"] or "", add_special_tokens=False).ids, token_files.END_ID]
            crc = zlib.crc32(np.array(ids, "<u4").tobytes())
            assert (found[row["doc_id"]]["start"], found[row["doc_id"]]["n_tokens"], found[row["doc_id"]]["ids_crc32"]) == (start, len(ids), crc)
            start += len(ids)


def _edited(words, changes, rng):
    words = list(words)
    for at in rng.integers(0, len(words), changes):
        words[at] = f"w{rng.integers(1 << 40)}"
    return words


def test_near_copies_match_comparing_all_pairs(spark):
    rng = np.random.default_rng(5)
    texts = []
    for length in (30, 60, 120, 300):
        base = [f"w{x}" for x in rng.integers(0, 1 << 40, length)]
        texts += [" ".join(_edited(base, int(changes), rng)) for changes in rng.integers(0, max(2, length // 25), 12)]
    shingles = list(shingles_by_text(texts))
    pairs = [(a, b) for a in range(len(texts)) for b in range(a) if near_copies.likeness(shingles[a], shingles[b]) >= near_copies.LIKENESS]
    found = {x["doc_id"]: x["class_id"] for x in near_copies.near_copy_classes(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()}
    assert len(pairs) > 50
    assert sum(found[a] == found[b] for a, b in pairs) >= 0.99 * len(pairs)
    # Every class is held together by pairs that are alike.
    label = list(range(len(texts)))
    for a, b in pairs:
        old, new = max(label[a], label[b]), min(label[a], label[b])
        label = [new if x == old else x for x in label]
    assert all(label[found[at]] == label[at] for at in found)


def test_texts_with_few_rare_shingles_in_common_are_not_compared(spark):
    rng = np.random.default_rng(8)
    template, many = [f"t{x}" for x in range(500)], 12
    phrases = {(a, b): [f"w{x}" for x in rng.integers(0, 1 << 40, 16)] for b in range(many) for a in range(b)}
    texts = [" ".join(template + [word for pair, phrase in phrases.items() if i in pair for word in phrase]) for i in range(many)]
    sizes = [len(x) for x in shingles_by_text(texts)]
    nodes = [bytes([i]) for i in range(many)]
    members = spark.createDataFrame([(nodes[i], nodes[0], sizes[i], False) for i in range(many)], "a binary, b binary, size long, linked boolean")
    pairs = near_copies.pairs_between_classes(members, spark.createDataFrame([], "node binary, component binary"),
                                              spark.createDataFrame(list(zip(nodes, texts, strict=True)), "node binary, body string"))
    assert pairs.count() == 0


def test_texts_of_one_template_are_not_compared_with_each_other(spark, monkeypatch):
    compared = []

    def counted(df, name):
        table = saved(df, name)
        if name == "compared-pairs":
            compared[-1] += table.count()
        return table

    monkeypatch.setattr(near_copies, "saved", counted)
    rng = np.random.default_rng(6)
    template = " ".join(f"t{x}" for x in range(160))
    for many in (100, 200):
        compared.append(0)
        rows = [(i, template + " " + " ".join(f"w{x}" for x in rng.integers(0, 1 << 40, 35))) for i in range(many)]
        classes = near_copies.near_copy_classes(spark.createDataFrame(rows, "doc_id long, text string"))
        assert classes.select("class_id").distinct().count() == many
    # Each text meets the leads of its samples, at most.
    assert compared[1] <= 2.5 * compared[0] and compared[1] <= 200 * near_copies.SAMPLES
