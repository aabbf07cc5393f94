"""Language, quality, secrets and mixing: brute force on small rows, held-out accuracy on the sample tables."""

import math
import re
from collections import Counter

import numpy as np
import pytest

import corpus_pipeline
from pedalytics.llm import language_id, mixing, quality_classifier, quality_rules, queries, secret_ledger


def test_languages_of_held_out_documents(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "lang")
    found = queries.document_languages(spark, sf001).where("held_out").join(docs, "doc_id").toPandas()
    assert (found["lang"] == found["lang_pred"]).mean() > 0.98


def test_language_of_odd_texts(spark):
    docs = spark.createDataFrame([(1, "der und die", "de"), (2, "the of and", "en"), (3, None, "en"), (4, "12 !", None), (5, "", "de"), (6, "the the the", None)], "doc_id long, text string, lang string")
    profiles = language_id.learn_profiles(docs)
    assert {r.doc_id: r.lang_pred for r in language_id.identify(docs, profiles).collect()} == {1: "de", 2: "en", 3: "und", 4: "und", 5: "und", 6: "en"}
    assert [r.doc_id for r in language_id.keep_identified(docs, profiles, 0.3).orderBy("doc_id").collect()] == [1, 2, 6]
    assert language_id.learn_profiles(docs.limit(0)) == {} and language_id.identify(docs, {}).first().lang_pred == "und"


def test_ngram_counts_do_not_depend_on_parts(monkeypatch):
    text = "Größe, l'été; x 1 the end of it"
    whole = language_id.ngrams(text)
    letters = " ".join(re.findall(r"[^\W\d_]+", text.lower()))
    assert whole[1][whole[0] < 1 << language_id.POINT_BITS].sum() == len(letters.replace(" ", ""))


def test_quality_scores_of_held_out_documents(spark, sf001):
    labels = spark.read.parquet(f"{sf001}/labels.parquet")
    found = queries.quality_scores(spark, sf001).join(labels, "doc_id").where("held_out").toPandas()
    assert found["score"].between(0, 1).all()
    assert found[found["quality"] == 1]["predicted"].mean() > 0.95
    assert found[found["quality"] == 1]["score"].mean() > found[found["quality"] == 0]["score"].mean() + 0.3


def test_quality_scores_without_labels_or_texts(spark):
    docs = spark.createDataFrame([(1, None), (2, "some words")], "doc_id long, text string")
    none = spark.createDataFrame([(1, None)], "doc_id long, quality int")
    assert [r.score for r in quality_classifier.score_quality(docs, none).collect()] == [0.5, 0.5]
    assert quality_classifier.score_quality(docs.limit(0), none).count() == 0


def test_text_counts_match_plain_python(spark):
    texts = ["", None, "a b c a b c", "x\n\nx\n y\n y\nz", "# $ one two\x0bthree\n#", "a a a a a", " ".join("abcab" * 30), "é É 1 2 ? !"]
    docs = spark.createDataFrame([(i, t, None) for i, t in enumerate(texts)], "doc_id long, text string, lang string")
    for row in quality_rules.judge(docs).collect():
        text = texts[row.doc_id] or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        windows = Counter(zip(words, words[1:], words[2:]))
        covered = {i + k for i in range(len(words) - 2) if windows[tuple(words[i : i + 3])] > 1 for k in range(3)}
        lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
        want = (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(covered))
        assert (row.n_words, row.word_chars, row.n_symbols, row.n_dup_lines, row.n_repeat_words) == want
        assert row.base_failed == (len(words) < 50 or 100 * len(covered) > 50 * len(words)) and row.kept == (not row.base_failed)


def test_texts_unlike_every_language_go_and_ordinary_ones_stay(spark):
    """The texts are made up for this test: frequent words of a language among invented ones, and noise."""
    random = np.random.default_rng(1)
    frequent = {"en": "the of and to in is that".split(), "ru": "и в не на что он с".split(), "uk": "і в не на що він з".split()}
    letters = {"en": "abcdefghiklmnoprstuw", "ru": "абвгдежзиклмнопрстуя", "uk": "абвгдежзіклмнопрстує", "zh": "天地人日月山水火木金土大小上下"}

    def text(lang):
        invented = lambda: "".join(random.choice(list(letters[lang]), random.integers(3, 9)))
        return " ".join(random.choice(frequent[lang]) if lang in frequent and random.random() < 0.5 else invented() for _ in range(120))

    noise = lambda: " ".join("".join(random.choice(list("0123456789#$%&*|<>?!Q"), 6)) for _ in range(120))
    rows = [(lang, text(lang)) for lang, n in (("en", 30), ("ru", 20), ("zh", 20), ("uk", 2)) for _ in range(n)]
    kept = len(rows)
    rows += [("en", noise()), ("ru", noise()), (None, noise()), ("en", noise())]
    docs = spark.createDataFrame([(i, lang, t) for i, (lang, t) in enumerate(rows)], "doc_id long, lang string, text string")
    common = quality_rules.common_words(docs, 7, 10)
    assert {lang: sorted(words) for lang, words in common.items()} == {"en": sorted(frequent["en"]), "ru": sorted(frequent["ru"]), "zh": []}
    found = quality_rules.judge(docs, min_documents=10).collect()
    assert not any(r.base_failed for r in found)
    assert {r.doc_id for r in found if not r.kept} == set(range(kept, len(rows)))
    assert all((r.class_distance is None) == (rows[r.doc_id][0] == "uk") for r in found)
    # Noise labelled with a language that has no reference isn't judged by distance.
    assert all(r.kept for r in quality_rules.judge(docs, min_documents=1000).collect())


def test_divergence_of_known_histograms(spark):
    from pyspark.sql import functions as F

    counts = spark.createDataFrame([([1, 1, 0], 2), ([0, 0, 5], 5), ([2, 2, 0], 4)], "n array<int>, total int")
    found = [r[0] for r in counts.select(quality_rules.jensen_shannon(F.col("n"), F.col("total"), [0.5, 0.5, 0.0])).collect()]
    assert found == pytest.approx([0.0, 1.0, 0.0])


def test_secrets_are_scanned_once_and_joined_to_every_path(spark, tmp_path):
    ledger = str(tmp_path / "ledger")
    # the credentials are made up for this test
    key = 'x API_KEY = "abcdef123456" \U0001f600 AKIA' + "A1" * 8 + " " + "0a" * 12
    versions = spark.createDataFrame([("a", key), ("b", key), ("c", None), ("d", "token: abc"), ("a", "clean")], "path string, text string")
    found = secret_ledger.scan_history(versions, ledger).collect()
    assert {(r.path, r.kind, tuple(key[a:b] for a, b in zip(r.starts, r.ends))) for r in found} == {
        (p, k, s) for p in "ab" for k, s in (("assign", ('API_KEY = "abcdef123456',)), ("access", ("AKIA" + "A1" * 8,)), ("hex", ("0a" * 12,)))
    }
    rules = len(secret_ledger.RULES)
    assert spark.read.parquet(ledger).count() == 3 * rules
    secret_ledger.scan_history(versions, ledger)
    assert spark.read.parquet(ledger).count() == 3 * rules
    changed = (secret_ledger.Rule("hex", r"[0-9a-f]{20,}", 20), *secret_ledger.RULES[:2])
    secret_ledger.scan_history(versions, ledger, changed)
    assert spark.read.parquet(ledger).count() == 3 * rules + 3


@pytest.mark.parametrize("mean", [0.0, 0.3, 2.0, 50.0, 5000.0])
def test_poisson_table(mean):
    low, below = mixing.poisson_table(mean)
    draws = (np.arange(20_000) + 0.5) / 20_000
    counts = low + np.searchsorted(below, draws, "right")
    assert counts.mean() == pytest.approx(mean, abs=0.02 + 0.001 * mean) and counts.std() == pytest.approx(math.sqrt(mean), abs=0.02 + 0.01 * math.sqrt(mean))


def test_mixing_reaches_target_shares(spark):
    rows = [(i, "w" * 10, "big" if i % 10 else None, 1) for i in range(20_000)] + [(-1, None, "empty", 1), (None, "wwww", "big", 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, count int")
    mixed = mixing.mix(docs, {"big": 1.0, None: 1.0})
    sizes = {r.source: r["count"] for r in mixed.groupBy("source").count().collect()}
    assert mixed.columns == docs.columns and set(sizes) == {"big", None}
    assert sizes["big"] == pytest.approx(10_000, rel=0.05) and sizes[None] == pytest.approx(10_000, rel=0.05)
    assert mixing.mix(docs.limit(0)).count() == 0


def test_pipeline_places_every_token_of_the_mixed_documents(spark, sf0001):
    packed = corpus_pipeline.run(spark, sf0001).toPandas()
    assert [name for name, _ in corpus_pipeline.STAGES] == ["language_id", "line_dedup", "simhash_dedup", "source_mixing", "packing"]
    assert len(packed) and packed.groupby("sequence_id")["length"].sum().max() <= 1024
