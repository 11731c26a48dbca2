"""Operators on documents against brute force, round trips and held-out rows.

All texts are made up for the tests.
"""

import math
import os
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from cartwheel.llm import language_id, license_scan, lm_scoring, mixing, ngram_join, pieces, shards

MODEL = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "piece_bpe_32k.model")
SCHEMA = "doc_id long, text string, lang string, source string, tile int, size string"
WORDS = [a + b for a in ("ka", "lo", "mi", "tu", "ser", "pon") for b in ("", "ra", "ne", "vis", "do,")]


def random_text(rng, n):
    return " ".join(rng.choice(WORDS, n))


@pytest.fixture(scope="module")
def docs(spark):
    """Random texts with copies, near copies and odd rows; `tile` and `size` clash with inner names."""
    rng = np.random.default_rng(5)
    texts = [random_text(rng, int(n)) for n in rng.integers(1, 300, 60)]
    long = random_text(rng, 400).split()
    for i in range(12):
        changed = list(long)
        changed[30 * i % 390] = "changed"
        texts.append(" ".join(changed))
    texts += [texts[3], texts[3].upper(), " ".join(long), None, "", " \t\n", "ka", "KA", "x" * 5000, "▁ é 😀  two  spaces \0", "12 34"]
    return spark.createDataFrame([(i, t, None if i % 9 == 0 else "ab", f"s{i % 4}" if i % 5 else None, 1, "z")
                                  for i, t in enumerate(texts)], SCHEMA).repartition(3).cache()


def words(text):
    return (text or "").encode().lower().split()


def test_join_finds_all_links(docs):
    texts = {r.doc_id: words(r.text) for r in docs.collect()}
    sets = {i: {tuple(w[k:k + 5]) for k in range(max(1, len(w) - 4))} if w else set() for i, w in texts.items()}
    links = {i: {j for j in sets if j != i and sets[i] and sets[j] and len(sets[i] & sets[j]) >= 0.8 * len(sets[i] | sets[j])}
             for i in sets}
    for row in ngram_join.ngram_join(docs).collect():
        group, new = {row.doc_id}, {row.doc_id}
        while new := {j for i in new for j in links[i]} - group:
            group |= new
        assert (row.n_links, row.class_id) == (len(links[row.doc_id]), min(group))


def test_tiled_join_equals_whole(docs, monkeypatch):
    whole = sorted(ngram_join.ngram_join(docs).collect())
    monkeypatch.setattr(ngram_join, "SKETCH_TILE", 4)
    monkeypatch.setattr(ngram_join, "TEXT_TILE", 3)
    assert sorted(ngram_join.ngram_join(docs).collect()) == whole


def test_operators_accept_empty_tables(spark):
    none = spark.createDataFrame([], SCHEMA)
    assert ngram_join.ngram_join(none).count() == 0
    assert mixing.mix_sources(none).count() == 0
    assert license_scan.scan_licenses(none).count() == 0
    assert language_id.learn_profiles(none).count() == 0
    assert lm_scoring.LanguageModel(none, slice_words=1 << 12).score(none).count() == 0


def test_language_model(docs):
    train = F.col("doc_id") % 3 != 0
    model = lm_scoring.LanguageModel(docs.filter(train))
    rows = docs.collect()
    counts = Counter(w for r in rows if r.doc_id % 3 for w in [*words(r.text), None])
    total, distinct = sum(counts.values()), len(counts)
    assert (model.tokens, model.distinct) == (total, distinct)
    found = {r.doc_id: r for r in model.score(docs).collect()}
    assert len(found) == len(rows)
    for r in rows:
        tokens = [*words(r.text), None]
        own = found[r.doc_id]
        assert own.n_tokens == len(tokens) and own.n_known == sum(w in counts for w in tokens)
        assert own.base_score == pytest.approx(sum(math.log10((counts[w] + 1) / (total + distinct + 1)) for w in tokens))
        assert own.score < 0
    near_copies = [r for i, r in found.items() if 60 <= i < 72 and i % 3 == 0]
    assert all(r.score > r.base_score for r in near_copies)


def test_rare_words_are_joined(docs, monkeypatch):
    whole = sorted(lm_scoring.LanguageModel(docs).score(docs).select("doc_id", "n_known").collect())
    monkeypatch.setattr(lm_scoring, "COMMON_WORDS", 5)
    assert sorted(lm_scoring.LanguageModel(docs).score(docs).select("doc_id", "n_known").collect()) == whole


def test_model_score_equals_exact_counts(docs):
    """With a filter that is all but free of false hits, the score is what counts kept whole give."""
    model = lm_scoring.LanguageModel(docs, entry_bits=2048)
    texts = {r.doc_id: [None, *words(r.text), None] for r in docs.collect()}
    singles = Counter(w for t in texts.values() for w in t[1:])
    pairs = Counter(p for t in texts.values() for p in zip(t, t[1:]))

    def rounded(counts):
        """Each count as the mean of those on its level."""
        level = {k: int(lm_scoring.level_of(np.array([n]))[0]) for k, n in counts.items()}
        mean = {v: np.mean([n for k, n in counts.items() if level[k] == v]) for v in level.values()}
        return level, {k: mean[v] for k, v in level.items()}

    (level, single), (_, pair) = rounded(singles), rounded(pairs)
    assert any(model.weight > 0)
    for r in model.score(docs).collect():
        expected = 0
        for before, word in zip(texts[r.doc_id], texts[r.doc_id][1:]):
            weight, share = model.weight[level[before]], (single[word] + 1) / (model.tokens + model.distinct + 1)
            expected += math.log10((1 - weight) * share + weight * min(pair[before, word], single[before]) / single[before])
        assert r.score == pytest.approx(expected)


def test_filter_in_slices_equals_whole(docs):
    whole, cut = (lm_scoring.LanguageModel(docs, slice_words=n) for n in (1 << 16, 64))
    assert len(whole.grams.slices) == 1 < len(cut.grams.slices)
    found = [{r.doc_id: r.score for r in m.score(docs).collect()} for m in (whole, cut)]
    assert found[0] == pytest.approx(found[1])


def test_language_profiles_on_unseen_texts(spark):
    rng = np.random.default_rng(1)
    kinds = {"aa": ["the", "thing", "with", "other"], "bb": ["être", "leur", "çela", "vous"], "cc": ["дом", "мир", "когда", "был"]}
    rows = [(i, " ".join(rng.choice(kinds[k], 12)), k) for i, k in enumerate([*kinds] * 20)]
    texts = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    odd = spark.createDataFrame([(900, None, "aa"), (901, "", "aa"), (902, "12 !?", "aa")], texts.schema)
    found = language_id.language_of(language_id.learn_profiles(texts.filter("doc_id < 30")), F.col("text"))
    for r in texts.filter("doc_id >= 30").union(odd).withColumn("found", found).collect():
        assert r.found.lang == (r.lang if r.doc_id < 900 else "und")
        assert 0 <= r.found.score <= 1


def test_profile_order_counts_word_edges(spark):
    text = spark.createDataFrame([("Ab ab-c",)], "text string").select(F.lit("x").alias("lang"), "text")
    # letters a, b, c with edges: a b ab _a b_ _ab ab_ twice or more, those with c once
    assert language_id.learn_profiles(text).count() == len({
        "a", "b", "c", "_a", "ab", "b_", "_c", "c_", "_ab", "ab_", "_c_"})


def test_encoding_equals_the_library_and_decodes(docs):
    ids = docs.select("text", pieces.encode(F.col("text"), F.col("doc_id"), MODEL).alias("ids"),
                      pieces.encode(F.col("text"), F.col("doc_id"), MODEL, 0.3, 1).alias("one"),
                      pieces.encode(F.col("text"), F.col("doc_id"), MODEL, 0.3, 2).alias("two"))
    rows = ids.select("*", *[pieces.decode(F.col(c), MODEL).alias(f"{c}_text") for c in ("ids", "one", "two")]).collect()
    library = SentencePieceProcessor(model_file=MODEL)
    for r in rows:
        assert r.ids_text == r.one_text == r.two_text == r.text
        if r.text is None:
            assert r.ids is None
        elif "▁" not in r.text:
            assert r.ids == library.encode(r.text)
    assert sum(r.one != r.two for r in rows) > len(rows) / 2
    assert sum(len(r.one or []) for r in rows) > sum(len(r.ids or []) for r in rows)


def test_dropout_differs_between_places_documents_and_turns(spark):
    texts = spark.range(40).select(F.col("id").alias("doc_id"), F.lit(" international" * 50).alias("text"))
    ids = [pieces.encode(F.col("text"), F.col("doc_id"), MODEL, 0.3, turn=F.lit(turn)) for turn in (1, 2)]
    rows = texts.select(ids[0].alias("one"), ids[1].alias("two")).collect()
    assert len({tuple(x) for r in rows for x in (r.one, r.two)}) == 80
    assert all(r.one != r.one[:len(r.one) // 50] * 50 for r in rows)


def test_joint_merges_equal_the_agenda():
    model = pieces.load_pieces(MODEL)
    rng = np.random.default_rng(3)
    parts = [" " + "".join(rng.choice(list("etaoinshr"), int(n))) for n in rng.integers(1, 60, 200)]
    data = np.frombuffer("".join(parts).encode(), np.uint8)
    bounds = np.concatenate([[0], np.cumsum([len(p) for p in parts])])
    keys = np.arange(len(parts), dtype=np.uint64)
    ids, sizes = pieces.encode_parts(model, data, bounds, keys, 0.2)
    ends = np.cumsum(sizes)
    for i, part in enumerate(parts):
        symbols = model.char[np.frombuffer(part.encode("utf-32-le"), np.uint32)]
        assert pieces.agenda_encode(model, symbols, keys[i], 0.2).tolist() == ids[ends[i] - sizes[i]:ends[i]].tolist()


def test_mix_meets_targets(docs):
    rows = mixing.mix_sources(docs).collect()
    assert sorted(rows) == sorted(mixing.mix_sources(docs).collect())
    sizes = Counter()
    for r in rows:
        sizes[r.source] += r["size"]
        assert 0 <= r.taken <= 2 * r["size"]
    order = sorted(sizes, key=lambda s: (s is None, s))
    weight = {s: (3, 1, 2)[i % 3] for i, s in enumerate(order)}
    total, held = 1.5 * sum(sizes.values()), {}
    while True:
        free = [s for s in order if s not in held]
        level = (total - sum(held.values())) / sum(weight[s] for s in free)
        over = [s for s in free if level * weight[s] > 2 * sizes[s]]
        if not over:
            break
        held |= {s: 2 * sizes[s] for s in over}
    for s in order:
        target = held.get(s, level * weight[s])
        own = [r for r in rows if r.source == s]
        assert all(r.target == pytest.approx(target) and r.source_size == sizes[s] for r in own)
        assert sum(r.taken for r in own) == pytest.approx(target, abs=len(own))


def test_license_passages(spark):
    filler = " ".join(f"word{i}" for i in range(70))
    gpl = license_scan.TEMPLATES["GPL-3.0"][1]
    changed = gpl.replace("redistribute", "share")
    texts = spark.createDataFrame([
        (1, f"{filler}\nReleased under the MIT License.\n{filler}"), (2, f"{filler} {changed} {filler}"), (3, filler), (4, None),
        (5, ""), (6, "licensed"), (7, f"{gpl} {filler} {gpl}"), (8, "Released under the"), (9, "MIT License.")],
        "doc_id long, text string")
    found = sorted((r.doc_id, r.license, r.first_word) for r in license_scan.scan_licenses(texts).collect())
    size = license_scan._shingles([gpl])[1][-1] + 4
    assert found == [(1, "MIT", 70), (2, "GPL-3.0", 70), (7, "GPL-3.0", 0), (7, "GPL-3.0", 70 + size)]


def test_license_passages_of_neighbouring_documents(spark):
    notice = license_scan.TEMPLATES["MPL-2.0"][0]
    texts = spark.createDataFrame([(i, notice) for i in range(50)], "doc_id long, text string").coalesce(1)
    found = sorted((r.doc_id, r.license, r.first_word) for r in license_scan.scan_licenses(texts).collect())
    assert found == [(i, "MPL-2.0", 0) for i in range(50)]


def test_license_passages_of_a_long_document_do_not_overlap(spark):
    gpl, rng = license_scan.TEMPLATES["GPL-3.0"][1], np.random.default_rng(4)
    text = " ".join(f"{gpl} {random_text(rng, int(n))}" for n in rng.integers(30, 90, 200))
    rows = license_scan.scan_licenses(spark.createDataFrame([(1, text)], "doc_id long, text string")).collect()
    found = sorted((r.first_word, r.last_word) for r in rows)
    assert len(found) == 200 and all(a[1] < b[0] for a, b in zip(found, found[1:]))


def test_each_notice_gives_its_own_license(spark):
    texts = [(name, text) for name, all_texts in license_scan.TEMPLATES.items() for text in all_texts]
    docs = spark.createDataFrame([(i, f"{'word ' * 20}{text}") for i, (_, text) in enumerate(texts)], "doc_id long, text string")
    found = sorted((r.doc_id, r.license) for r in license_scan.scan_licenses(docs).collect())
    assert found == [(i, name) for i, (name, _) in enumerate(texts)]
    assert {"GPL-2.0", "LGPL-2.1", "LGPL-3.0", "AGPL-3.0", "CC-BY-SA-4.0", "CC0-1.0", "Unlicense"} <= {name for name, _ in texts}


def test_permutation_is_one_to_one():
    for n in (1, 2, 5, 16, 17, 1000):
        for key in (0, 9):
            assert sorted(shards.permuted(np.arange(n), n, key).tolist()) == list(range(n))
    assert shards.permuted(np.arange(1000), 1000, 1).tolist() != shards.permuted(np.arange(1000), 1000, 2).tolist()


def test_shards_read_back(docs, tmp_path):
    stored = tmp_path / "docs"
    docs.write.parquet(str(stored))
    rows = shards.write_shards(docs.sparkSession.read.parquet(str(stored)), f"{tmp_path}/out", key=3, tokens=64, shard_records=50)
    places = {(r.doc_id, r.part): r.slot for r in rows.collect()}
    read = list(shards.read_sequences(f"{tmp_path}/out", 0, 64, 50))
    assert [places[d, p] for d, p, _ in read] == list(range(len(places)))
    assert list(shards.read_sequences(f"{tmp_path}/out", 77, 64, 50)) == read[77:]
    texts = {}
    for doc, part, ids in sorted(read):
        texts[doc] = texts.get(doc, b"") + ids
    assert texts == {r.doc_id: r.text.encode() for r in docs.collect() if r.text}


def test_broken_texts_leave_their_neighbours_alone(spark):
    """Texts of stray bytes, which are no UTF-8 on purpose, stand before, between and after good ones."""
    good = [f"Das ist ein guter Satz mit Wörtern {i} 水" for i in range(4)]
    broken = [b"\xff\x80\x80\x80 caf\xe9", b"\xe4\xbd", b"\x80" * 7]
    rows = [(0, broken[0]), (1, good[0].encode()), (2, broken[1]), (3, good[1].encode()), (4, good[2].encode()), (5, broken[2]),
            (6, good[3].encode()), (7, broken[1])]
    texts = spark.createDataFrame([(i, bytearray(b)) for i, b in rows], "doc_id long, raw binary").coalesce(1).select(
        "doc_id", "raw", F.col("raw").cast("string").alias("text"))
    profiles = language_id.learn_profiles(spark.createDataFrame([("de", " ".join(good))], "lang string, text string"))

    def results(df):
        ids = pieces.encode_checked(F.col("text"), F.col("doc_id"), MODEL, 0.2)
        out = df.select("doc_id", "raw", language_id.language_of(profiles, F.col("text")).alias("lang"), ids.alias("made"))
        back = pieces.decode(F.col("made.piece_ids"), MODEL).cast("binary").alias("back")
        return {r.doc_id: r for r in out.select("*", back).collect()}

    mixed, alone = results(texts), results(texts.filter("doc_id in (1, 3, 4, 6)"))
    for i, row in alone.items():
        assert mixed[i] == row and row.lang.lang == "de"
    assert all(r.made.lossless and r.back == r.raw for r in mixed.values())
    assert mixed[2].lang.lang == mixed[5].lang.lang == "und"


def test_shards_are_there_when_the_call_returns(docs, tmp_path):
    docs.write.parquet(f"{tmp_path}/docs")
    places = shards.write_shards(docs.sparkSession.read.parquet(f"{tmp_path}/docs"), f"{tmp_path}/out", tokens=64, shard_records=50)
    written = {name: os.stat(f"{tmp_path}/out/{name}").st_mtime_ns for name in os.listdir(f"{tmp_path}/out")}
    assert len(written) == places.agg(F.count_distinct("shard")).first()[0]
    assert {name: os.stat(f"{tmp_path}/out/{name}").st_mtime_ns for name in os.listdir(f"{tmp_path}/out")} == written
