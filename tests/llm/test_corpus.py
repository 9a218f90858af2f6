"""Corpus operators against brute-force versions on the small tables and on odd rows."""

from __future__ import annotations

import hashlib
import math
import os
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
import sentencepiece
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from millrace.llm import (
    decontaminate,
    mixing,
    neardup,
    perplexity,
    pitmanyor,
    quality,
    queries,
    sharding,
    tokencount,
    tokenfiles,
    webtext,
)
from millrace.llm.words import Texts
from millrace.sources.tables import read_table
from tests.conftest import data_dir

SCHEMA = "doc_id long, text string, source string, score string, shard string, id string"
WORDS = " ".join(f"w{i}" for i in range(60))
# Made up for these tests: missing values, empty and blank texts, repeated rows and ids.
ODD = [
    (1, WORDS, "a", "x", "s", "i"),
    (1, WORDS, "a", "x", "s", "i"),
    (2, WORDS + " end", "a", None, None, None),
    (3, None, None, None, None, None),
    (4, "", "b", None, None, None),
    (5, " \n\t", "b", None, None, None),
    (None, WORDS, None, None, None, None),
    (6, "Ünï   one", "b", None, None, None),
    (7, "z " * 200_000, "b", None, None, None),
]


@pytest.fixture(scope="module")
def odd(spark):
    return spark.createDataFrame(ODD, SCHEMA)


@pytest.fixture(scope="module")
def texts(spark):
    return {r.doc_id: r.text for r in read_table(spark, data_dir("sf0.001"), "documents").collect()}


def lower(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def test_contamination_equals_brute_force(spark, texts):
    word = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
    windows = defaultdict(set)
    for row in read_table(spark, data_dir("sf0.001"), "benchmark").collect():
        words = word.findall(lower(row.text))
        for i in range(max(len(words) - 12, min(len(words), 1))):
            windows[tuple(words[i : i + 13])].add(str(row.item_id))
    lengths = {len(w) for w in windows}
    for row in queries.contaminated_documents(spark, data_dir("sf0.001")).collect():
        words, hit, items = word.findall(lower(texts[row.doc_id])), set(), set()
        for n in lengths:
            for i in range(len(words) - n + 1):
                found = windows.get(tuple(words[i : i + n]))
                if found:
                    hit.update(range(i, i + n))
                    items |= found
        digest = hashlib.sha256(",".join(sorted(items)).encode()).hexdigest()
        assert (row.n_words, row.n_hit, row.n_items, row.items_sha256) == (len(words), len(hit), len(items), digest)
        assert row.contaminated == (len(hit) > 0 and 20 * len(hit) >= len(words))


def test_a_stored_index_gives_the_same_matches(spark, odd, tmp_path):
    decontaminate.build_index(odd).write.parquet(str(tmp_path / "index"))
    phrases = decontaminate.cut_phrases(["a", "b"], pa.array([WORDS, "one"]))
    found = decontaminate.search(spark.read.parquet(str(tmp_path / "index")), phrases)
    benchmark = spark.createDataFrame([("a", WORDS), ("b", "one")], "item_id string, text string")
    whole = decontaminate.find_contamination(odd, benchmark, slack=0).select("doc_id", "n_words", "matches")
    assert sorted(map(str, map(tuple, found.collect()))) == sorted(map(str, map(tuple, whole.collect())))


def test_near_duplicates_equal_brute_force(spark, texts):
    sets = {}
    for key, text in texts.items():
        words = re.findall(r"[^\x20\x09-\x0D]+", lower(text))
        count = max(len(words) - 2, min(len(words), 1))
        sets[key] = {tuple(words[i : i + 3]) for i in range(count)}
    component = {key: key for key in sets}

    def root(key):
        while component[key] != key:
            key = component[key]
        return key

    keys = sorted(sets)
    for i, a in enumerate(keys):
        for b in keys[i + 1 :]:
            shared = len(sets[a] & sets[b])
            if shared and 100 * shared >= 85 * (len(sets[a]) + len(sets[b]) - shared):
                low, high = sorted((root(a), root(b)))
                component[high] = low
    for row in queries.near_duplicate_documents(spark, data_dir("sf0.001")).collect():
        assert (row.n_shingles, row.component_id) == (len(sets[row.doc_id]), root(row.doc_id))
        assert row.kept == (root(row.doc_id) == row.doc_id)


def test_near_duplicates_are_found_among_many_alike(spark):
    # Made up for this test: 400 texts share a passage that makes any two 84% alike; 40 pairs share
    # three more words, which makes them 87% alike.
    passage = " ".join(f"p{i}" for i in range(170))
    rows = []
    for i in range(400):
        pair = i % 200 if i % 200 < 40 else i
        own = [f"s{pair}x{j}" for j in range(3)] + [f"t{i}x{j}" for j in range(13)]
        rows.append((i, " ".join([passage, *own])))
    found = neardup.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"), width=3, percent=85)
    assert {r.doc_id: r.component_id for r in found.collect()} == {i: i % 200 if i % 200 < 40 else i for i, _ in rows}


def test_large_groups_of_near_copies_need_few_comparisons(spark, monkeypatch):
    # Made up for this test: copies of one passage with up to three words changed. Those with three
    # changes are linked with every twentieth text only, those with one.
    rng, passage = np.random.default_rng(5), [f"p{i}" for i in range(150)]
    rows = []
    for i in range(800):
        words, changes = passage.copy(), {0: 1, 1: 3, 2: 3}.get(i % 20, 2)
        for at in rng.choice(25, changes, replace=False) + 25 * (changes == 3):
            words[3 * at + 1] = f"c{i}x{at}"
        rows.append((i, " ".join(words)))
    compared, search = [], neardup._close_pairs

    def counted(*args):
        pairs = search(*args)
        compared.append(pairs.count())
        return pairs

    monkeypatch.setattr(neardup, "_close_pairs", counted)
    found = neardup.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"), width=3, percent=85)
    assert {r.component_id for r in found.collect()} == {0}
    assert compared[0] < 10 * len(rows)


def test_one_python_worker_serves_a_task(odd, monkeypatch):
    plans, check = [], neardup._linked

    def planned(*args):
        found = check(*args)
        plans.append(found)
        return found

    monkeypatch.setattr(neardup, "_linked", planned)
    neardup.near_duplicates(odd)
    assert len(plans) > 1
    plans.append(decontaminate.find_contamination(odd, odd, item_col="doc_id"))
    assert [p._jdf.queryExecution().optimizedPlan().toString().count("MapInArrow") for p in plans] == [1] * len(plans)


def test_near_duplicates_of_odd_rows(odd):
    found = [(r.doc_id, r.component_id, r.kept) for r in neardup.near_duplicates(odd).collect()]
    assert len(found) == len(ODD)
    assert {(1, 1, True), (2, 1, False), (None, 1, False), (3, 3, True), (4, 4, True), (5, 5, True)} <= set(found)


def test_shards_are_whole_and_stable(spark, odd):
    rows = queries.sharded_documents(spark, data_dir("sf0.001")).collect()
    slots = defaultdict(list)
    for row in rows:
        slots[row.shard].append(row.slot)
        assert row.grown_shard in (row.shard, 16)
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    placed = sharding.shuffle_into_shards(odd, 3, bucket_bytes=1000)
    assert placed.count() == len(ODD) and placed.columns.count("shard") == 1
    by_shard = defaultdict(list)
    for row in placed.collect():
        by_shard[row.shard].append(row.slot)
    assert all(sorted(s) == list(range(len(s))) for s in by_shard.values())


def test_whole_documents_are_stored_in_slot_order(spark, odd, scratch_dir):
    stored = sharding.store_shards(odd, f"{scratch_dir}/shards", 3, bucket_bytes=1000)
    kept = ["doc_id", "text", "source", "score", "id"]
    assert Counter(stored.select(kept).collect()) == Counter(odd.select(kept).collect())
    expected = sharding.shuffle_into_shards(odd, 3, bucket_bytes=1000)
    assert Counter(stored.collect()) == Counter(expected.collect())


def test_stored_documents_are_not_shuffled_again(spark, odd, scratch_dir):
    threshold = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(threshold)
    spark.conf.set(threshold, "-1")
    try:
        stored = sharding.store_shards(odd, f"{scratch_dir}/shards", 3)
        plan = stored._jdf.queryExecution().toString()
    finally:
        spark.conf.set(threshold, before)
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan


def test_mix_meets_targets(spark):
    rows = queries.mixed_documents(spark, data_dir("sf0.01")).collect()
    per_source = defaultdict(lambda: [0, 0, 0.0, 0])
    for row in rows:
        entry = per_source[row.source_size, row.target]
        entry[0] += row.taken
        entry[1] = max(entry[1], row.size)
        assert row.taken <= 3 * row.size
    assert all(abs(taken - target) <= largest for (_, target), (taken, largest, *_) in per_source.items())
    assert sum(t for _, t in per_source) == pytest.approx(sum(s for s, _ in per_source))
    again = {(r.doc_id, r.taken) for r in queries.mixed_documents(spark, data_dir("sf0.01")).collect()}
    assert again == {(r.doc_id, r.taken) for r in rows}


def test_targets_fill_up_to_the_limit(spark):
    sizes = spark.createDataFrame([("a", 10), ("b", 100), ("c", 190), (None, 0)], "source string, size long")
    targets = {r.source: r.target for r in mixing.source_targets(sizes, "source", "size").collect()}
    assert targets == {"a": 30.0, "b": pytest.approx(180.0), "c": pytest.approx(90.0), None: 0.0}


def test_tree_levels_keep_the_total(spark, monkeypatch):
    monkeypatch.setattr(mixing, "LEAF_ROWS", 40)
    monkeypatch.setattr(mixing, "FAN_IN", 3)
    docs = spark.range(1000).selectExpr("id doc_id", "if(id % 3 = 0, 'a', 'b') source", "id % 17 + 1 size")
    rows = mixing.mix_sources(docs).collect()
    assert len(rows) == 1000
    for source in "ab":
        mine = [r for r in rows if r.source == source]
        assert abs(sum(r.copies * r.size for r in mine) - mine[0].target) <= 17


def test_quality_separates_held_out_labels(spark):
    labels = {r.doc_id: r.quality for r in read_table(spark, data_dir("sf0.1"), "labels").collect()}
    rows = [r for r in queries.document_quality(spark, data_dir("sf0.1")).collect() if r.held_out and r.doc_id in labels]
    right = sum(r.predicted == labels[r.doc_id] for r in rows)
    assert len(rows) > 100 and right / len(rows) > 0.9


def test_quality_of_odd_rows_without_labels(spark, odd):
    none = spark.createDataFrame([], "doc_id long, quality int")
    scored = quality.score_quality(odd, quality.train(odd, none))
    assert [r.score for r in scored.collect()] == [0.5] * len(ODD)


def test_empty_tables(spark, odd):
    empty = odd.limit(0)
    items = spark.createDataFrame([], "item_id long, text string")
    assert decontaminate.find_contamination(empty, items).isEmpty()
    assert neardup.near_duplicates(empty).isEmpty()
    assert sharding.shuffle_into_shards(empty, 4).isEmpty()
    assert mixing.mix_sources(empty.selectExpr("*", "1L size")).isEmpty()
    found = decontaminate.find_contamination(odd, items)
    assert found.count() == len(ODD) and found.filter("contaminated").isEmpty()


def test_token_counts_equal_the_tokenizer(spark, texts, odd):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    for row in queries.document_token_counts(spark, data_dir("sf0.001")).collect():
        assert row.n_tokens == len(model.encode(texts[row.doc_id] or ""))
    spaced = [" a", "a ", "a  b", "  ", " ", "a▁ b", "a\n b <s> </s>", "\U0001f600 x", None, ""]
    rows = spark.createDataFrame([(t,) for t in spaced], "text string")
    for row in tokencount.count_tokens(rows, path).collect() + tokencount.count_tokens(odd, path).collect():
        assert row.n_tokens == len(model.encode(row.text or ""))


def test_token_files_round_trip(spark, texts):
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    found = {r.doc_id: r for r in queries.document_token_files(spark, data_dir("sf0.001")).collect()}
    start = 0
    for key in sorted(texts):
        ids = np.array([*tokenizer.encode(texts[key] or "", add_special_tokens=False).ids, 2], "<u4")
        row = found[key]
        assert (row.start, row.n_tokens, row.ids_crc32) == (start, len(ids), zlib.crc32(ids.tobytes()))
        start += len(ids)


def test_any_token_is_read_by_position():
    rng = np.random.default_rng(3)
    ids = (rng.integers(0, 2**32, 5000) >> rng.integers(0, 32, 5000)).astype(np.uint32)
    places = rng.permutation(5000)
    assert (tokenfiles.read_at(*tokenfiles.pack(ids), places) == ids[places]).all()


def test_rule_counts_equal_brute_force(spark, texts):
    rows = queries.documents_by_rules(spark, data_dir("sf0.001")).collect()
    for row in rows:
        text = texts[row.doc_id] or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
        places = defaultdict(list)
        for i in range(len(words) - 2):
            places[tuple(words[i : i + 3])].append(i)
        repeated = {i + k for p in places.values() if len(p) > 1 for i in p for k in range(3)}
        expected = (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated))
        assert (row.n_words, row.word_chars, row.n_symbols, row.n_dup_lines, row.n_repeat_words) == expected
        assert row.base_failed == (len(words) < 50 or 100 * len(repeated) > 50 * len(words))
        assert not (row.base_failed and row.kept)


def test_character_model_is_a_distribution():
    rng = np.random.default_rng(1)
    text = "".join(rng.choice(list("abcde "), 5000))
    data = np.frombuffer(text.encode(), np.uint8)
    codes, _ = perplexity.gram_codes(Texts(data, np.array([0, len(data)])))
    model = perplexity.kneser_ney(*np.unique(codes, return_counts=True))
    for context in (int(codes[0]) >> 16, 63 << 32 | 5 << 16 | 9):
        following = np.uint64(context << 16) | np.arange(1 << 16, dtype=np.uint64)
        assert np.exp(perplexity.log_probabilities(model, following)).sum() == pytest.approx(1)


def test_character_model_tells_all_characters_apart():
    texts = ["abc1", "abc2", "при вет", "漢字仮名", "a😀b😁", "", "é"]
    data = [t.encode() for t in texts]
    codes, owner = perplexity.gram_codes(Texts(np.frombuffer(b"".join(data), np.uint8), np.cumsum([0, *map(len, data)])))
    units = [np.frombuffer(t.encode("utf-16-le"), np.uint16).tolist() for t in texts]
    expected = [(i, sum(c << 16 * (3 - k) for k, c in enumerate(u[j : j + 4]))) for i, u in enumerate(units) for j in range(len(u) - 3)]
    assert list(zip(owner.tolist(), codes.tolist(), strict=True)) == expected


def test_rules_reject_unusual_text(spark):
    # Made-up prose of common syllables, and one text of characters that never follow one another so.
    rng = np.random.default_rng(2)
    prose = [" ".join("".join(rng.choice(["ta", "ri", "no", "mel"], 3)) for _ in range(200)) for _ in range(40)]
    noise = " ".join("".join(rng.choice(list("qxzjkvw"), 6)) for _ in range(200))
    docs = spark.createDataFrame([(t, "aa") for t in [*prose, noise]] + [(None, None), ("", None)], "text string, lang string")
    kept = {r.text: r.kept for r in perplexity.judge(docs).collect()}
    assert all(kept[t] for t in prose) and not kept[noise] and not kept[None]
    assert perplexity.judge(docs.limit(0)).isEmpty()


def test_rules_know_the_characters_of_every_script(spark):
    # Made-up words of one script, and one text of the same shape in other letters of that script.
    rng = np.random.default_rng(3)
    prose = [" ".join("".join(rng.choice(["та", "ри", "но", "мел"], 3)) for _ in range(200)) for _ in range(40)]
    noise = " ".join("".join(rng.choice(list("щъэюфц"), 6)) for _ in range(200))
    docs = spark.createDataFrame([(t, "ru") for t in [*prose, noise]], "text string, lang string")
    kept = {r.text: r.kept for r in perplexity.judge(docs).collect()}
    assert all(kept[t] for t in prose) and not kept[noise]


def test_main_text_of_pages(spark):
    article = "<nav>Menu</nav><article><h1>A &amp;  B</h1><p><b>One<br>two.<p>Three<script>x</script></p><aside>Ad</aside></article><footer>f</footer>"
    pages = [("http://a.example/1", article), ("http://a.example/2", None), (None, "")]
    # A site whose template has no telling tags or names.
    pages += [(f"http://b.example/{i}", f"<div><div>Our <i>shop</i></div><div>Story {i}</div></div>") for i in range(8)]
    found = {r.url: r.main_text for r in webtext.extract_text(spark.createDataFrame(pages, "url string, html string")).collect()}
    assert found["http://a.example/1"] == "A & B\nOne two.\nThree"
    assert found["http://a.example/2"] == found[None] == ""
    assert [found[f"http://b.example/{i}"] for i in range(8)] == [f"Story {i}" for i in range(8)]


def test_page_texts_are_not_stored_in_between(spark, monkeypatch, tmp_path):
    monkeypatch.setattr(webtext, "scratch_path", lambda *_: str(tmp_path / "kept"))
    # Made-up pages of random words, which can't be compressed much.
    rng = np.random.default_rng(3)
    stories = [" ".join(rng.bytes(4).hex() for _ in range(2000)) for _ in range(40)]
    pages = [(f"http://a.example/{i}", f"<div><div>Our shop</div><div>{story}</div></div>") for i, story in enumerate(stories)]
    found = webtext.extract_text(spark.createDataFrame(pages, "url string, html string"))
    assert {r.url: r.main_text for r in found.collect()} == {url: story for (url, _), story in zip(pages, stories, strict=True)}
    assert sum(f.stat().st_size for f in tmp_path.rglob("*.parquet") if f.is_file()) < sum(map(len, stories)) / 10


def test_names_never_silence_the_article():
    def text(html):
        return [block["text"] for block in webtext.page_blocks(html)]

    story = "<h1>Title</h1><p>Story</p><div class='ad'>Buy</div>"
    for name in ("content no-sidebar", "has-sidebar", "search-page", "search"):
        assert text(f"<div class='{name}'><article>{story}</article></div>") == ["Title", "Story"]
        assert text(f"<div class='{name}'>{story}</div>") == ["Title", "Story"]
    assert text(f"<article>{story}</article><div class='related'><article>Other</article></div>") == ["Title", "Story"]


def test_templates_are_told_by_different_pages(spark):
    menu = "<div>Home <i>shop</i></div>"
    pages = [(f"http://copies.example/{i}", f"<div>{menu}<div>Same story</div></div>") for i in range(6)]
    pages += [("http://versions.example/", f"<div><div>Same story</div><div>Seen {i}</div></div>") for i in range(6)]
    pages += [(f"http://small.example/{i}", f"<div>{menu}<div>Story {i}</div></div>") for i in range(3)]
    pages += [(f"http://large.example/{i}", f"<div>{menu if i < 6 else ''}<div>Story {i}</div></div>") for i in range(90)]
    found = webtext.extract_text(spark.createDataFrame(pages, "url string, html string")).collect()
    for row in found:
        if "copies" in row.url or "versions" in row.url:
            assert "Same story" in row.main_text
        else:
            assert row.main_text == f"Story {row.url.rsplit('/', 1)[1]}"


def test_likelihood_counts_equal_brute_force(spark, texts):
    tokens = {k: [*re.findall(r"[^\x20\x09-\x0D]+", lower(t)), None] for k, t in texts.items()}
    counts = Counter(w for k, t in tokens.items() if zlib.crc32(str(k).encode()) % 10 for w in t)
    total = sum(counts.values())
    rows = queries.document_likelihood(spark, data_dir("sf0.001")).collect()
    assert len(rows) == len(texts)
    for row in rows:
        mine = tokens[row.doc_id]
        base = sum(math.log10((counts[w] + 0.1) / (total + 0.1 * (len(counts) + 1))) for w in mine)
        assert (row.n_tokens, row.n_known, row.train_tokens) == (len(mine), sum(w in counts for w in mine), total)
        assert row.base_score == pytest.approx(base)
    held_out = [r for r in rows if r.held_out]
    assert sum(r.score for r in held_out) > sum(r.base_score for r in held_out)


def test_likelihood_is_a_distribution(spark):
    # Made-up texts of one word each: those words, the end and one unknown word are all there is.
    docs = spark.createDataFrame([(i, w) for i, w in enumerate(["a", "b", "b", "c", "", "zz"])], "doc_id int, text string")
    scores = {r.doc_id: r.score for r in pitmanyor.score_texts(docs, F.col("doc_id") < 4).collect()}
    assert len(scores) == 6 and scores[1] == scores[2] > scores[5]
    assert pitmanyor.score_texts(docs.limit(0), F.lit(True)).isEmpty()


def test_likelihood_depends_on_the_two_words_before(spark):
    # Made-up texts: what follows "a" is told only by the word before it.
    seen = ["x a b"] * 20 + ["y a c"] * 20
    texts = [*seen, "x a b", "x a c", "y a b", "y a c"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")
    found = {r.doc_id: r.score for r in pitmanyor.score_texts(docs, F.col("doc_id") < len(seen)).collect()}
    assert found[40] > found[41] + 0.5 and found[43] > found[42] + 0.5


def test_likelihood_stores_word_triples_once(spark, monkeypatch, tmp_path):
    # Made-up texts: most word triples are seen once. They are sent packed, so none is stored as a row.
    monkeypatch.setattr(pitmanyor, "scratch_path", lambda *_: str(tmp_path))
    docs = spark.createDataFrame([(i, f"a b {i} c{i} d{i} a b a b") for i in range(30)], "doc_id int, text string")
    assert pitmanyor.score_texts(docs, F.lit(True)).filter("score < 0").count() == 30
    stored = [spark.read.parquet(str(folder)) for folder in tmp_path.iterdir()]
    once = sum(rows.filter("customers = 1").count() for rows in stored if "earlier" in rows.columns)
    assert stored and once == 0


def test_likelihood_stores_less_than_the_texts(spark, monkeypatch, tmp_path):
    monkeypatch.setattr(pitmanyor, "scratch_path", lambda *_: str(tmp_path))
    # Made-up texts of few words in random order, so that most word triples differ.
    rng = np.random.default_rng(5)
    texts = [" ".join(f"w{x}" for x in rng.integers(0, 300, 2000)) for _ in range(40)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")
    assert pitmanyor.score_texts(docs, F.lit(True)).count() == 40
    assert sum(f.stat().st_size for f in tmp_path.rglob("*.parquet") if f.is_file()) < sum(map(len, texts)) / 10


def test_likelihood_hardly_depends_on_the_number_of_groups(spark, monkeypatch):
    # Made-up texts in which every word but the first follows from the one before it.
    texts = [" ".join(f"w{(i + k) % 7}" for k in range(20)) for i in range(60)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")

    def scores():
        return {r.doc_id: r for r in pitmanyor.score_texts(docs.repartition(3), F.col("doc_id") < 50).collect()}

    whole = scores()
    assert scores() == whole
    monkeypatch.setattr(pitmanyor, "GROUP_TOKENS", 150)
    parts = scores()
    assert len(parts) == len(whole) == 60
    for key, row in whole.items():
        assert (parts[key].n_tokens, parts[key].n_known, parts[key].train_tokens) == (row.n_tokens, row.n_known, row.train_tokens)
        assert parts[key].base_score == pytest.approx(row.base_score)
        assert parts[key].score == pytest.approx(row.score, rel=0.5) and parts[key].score > row.base_score


def test_pipeline_drops_rows_whatever_their_ids(spark):
    folder = data_dir("sf0.001")
    passage = max((r.text for r in read_table(spark, folder, "benchmark").collect()), key=len)
    # Made up for this test: missing ids, a repeated row, and an id shared by two different texts.
    rows = [(None, WORDS), (None, WORDS), (1, WORDS), (1, WORDS), (2, passage), (2, "a clean text of its own"), (None, passage + " end")]
    docs = spark.createDataFrame([(*row, i) for i, row in enumerate(rows)], f"doc_id long, text string, {corpus_pipeline.ROW} long")
    docs = corpus_pipeline.drop_near_duplicates(spark, docs, folder)
    assert Counter(r.text == WORDS for r in docs.collect())[True] == 1
    left = corpus_pipeline.drop_contaminated(spark, docs, folder)
    assert sorted(r.text for r in left.collect()) == ["a clean text of its own", WORDS]
