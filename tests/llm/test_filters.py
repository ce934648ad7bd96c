import re
import tracemalloc
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from barwatch.llm.language_id import identify_language, letter_codes, letter_windows, train_languages
from barwatch.llm.quality_classifier import fit_preferences, score_quality, train_quality
from barwatch.llm.quality_rules import EXPECTED, RULES, TRUST, fit_votes, judge_quality

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def plain_signals(text):
    words = WORD.findall(text or "")
    windows = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    often = Counter(windows)
    inside = {i + k for i, w in enumerate(windows) if often[w] > 1 for k in range(3)}
    lines = [line for line in (text or "").split("\n") if WORD.search(line)]
    symbols = sum(c in "#*$%&|<>" for c in text or "")
    return len(words), sum(map(len, words)), symbols, len(lines) - len(set(lines)), len(inside)


def test_signals_equal_plain_counts(odd_docs, no_docs):
    judged = {r.doc_id: r for r in judge_quality(odd_docs).collect()}
    for row in odd_docs.collect():
        r = judged[row.doc_id]
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == plain_signals(row.text)
        assert 0 <= r.quality <= 1
    assert judge_quality(no_docs).count() == 0


def test_votes_are_weighed_by_estimated_accuracy():
    # Two rules against a text that agree with each other, one that is at odds with the last, for it.
    patterns = np.array([[1, 1, 0, 0], [0, 0, 1, 1], [0, 0, 0, 1], [0, 0, 0, 0]])
    good = fit_votes(patterns, np.array([500.0, 400.0, 5000.0, 10.0]))
    assert good[0] < 0.1 and good[1] > 0.5 and good[2] > 0.8 and good[3] == 0.5


def test_one_bad_value_can_be_outvoted(spark):
    # Made up for the test: plain texts, two that fail one limit slightly, and one full of symbols.
    plain = " ".join(f"{a}{b}ing" for a in ("walk", "read", "sail", "turn", "lift", "hold") for b in "abcdefghijklmnop")
    capitals = " ".join(w.upper() if i % 3 == 0 else w for i, w in enumerate(plain.split()))
    symbols = " ".join(w + " #" * (i % 8 == 0) for i, w in enumerate(plain.split()))
    rows = [*[(i, plain) for i in range(50)], (50, capitals), (51, symbols), (52, plain.replace(" ", " # "))]
    quality = {r.doc_id: r.quality for r in judge_quality(spark.createDataFrame(rows, "doc_id int, text string")).collect()}
    assert quality[0] > quality[50] > 0.5 and quality[51] > 0.5 > quality[52]


def test_the_corpus_decides_how_far_a_rule_counts():
    # The third rule votes against a text that all others are for; in the second corpus it mostly does so with a loud vote of the first.
    n = len(RULES)
    clean, junk, text = np.zeros((3, 3 * n), int)
    clean[2 * n :] = junk[2 * n :] = text[2 * n :] = 1
    junk[[0, n + 2]], junk[[2 * n, 2 * n + 2]] = 1, 0
    text[n + 2], text[2 * n + 2] = 1, 0
    patterns = np.array([clean, junk, text])
    alone, together = (fit_votes(patterns, np.array([5000.0, k, 10.0]), EXPECTED, n, TRUST)[2] for k in (0, 1500))
    assert alone > 0.5 > together


def test_preferences_separate_kinds():
    random = np.random.default_rng(3)
    good = random.random(4000) < 0.8
    features = random.normal(size=(4000, 3)) + np.outer(good, [3.0, 0.0, -2.0])
    model = fit_preferences(features, good, pairs=20_000)
    assert ((model.scores(features) >= 0.5) == good).mean() > 0.9
    assert (fit_preferences(features, good | True).scores(features) >= 0.5).all()


@pytest.fixture(scope="module")
def tables(spark, sf001):
    return spark.read.parquet(f"{sf001}/documents.parquet"), spark.read.parquet(f"{sf001}/labels.parquet")


def test_quality_of_held_out_documents(tables, odd_docs, no_docs):
    docs, labels = tables
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    model = train_quality(docs, labels, ~held_out)
    found = score_quality(docs.where(held_out), model).join(labels, "doc_id").select("score", "quality").collect()
    assert sum((r.score >= 0.5) == (r.quality == 1) for r in found) > 0.95 * len(found)
    odd = score_quality(odd_docs, model)
    assert odd.count() == odd_docs.count() and odd.where("score between 0 and 1").count() == odd.count()
    assert score_quality(no_docs, train_quality(no_docs, labels.where("false"), F.lit(True))).count() == 0


def test_every_label_counts(spark):
    # Made up for the test: among many labels only a few are bad, those whose ids have the largest hashes.
    by_hash = Window.orderBy(F.xxhash64("doc_id").desc())
    labels = spark.range(20_200).withColumnRenamed("id", "doc_id").withColumn("quality", (F.row_number().over(by_hash) > 150).cast("int")).cache()
    good, bad = "a plain sentence with some words in it", "# $ % & buy buy buy # $ % &"
    text = F.concat(F.when(F.col("quality") == 1, good).otherwise(bad), F.repeat(F.lit(" more"), F.col("doc_id").cast("int") % 3))
    model = train_quality(labels.select("doc_id", text.alias("text")), labels, F.lit(True))
    found = score_quality(spark.createDataFrame([(good,), (bad,)], "text string"), model).collect()
    assert found[0].score > 0.5 > found[1].score


def test_languages_of_held_out_documents(tables, odd_docs, no_docs):
    docs, _ = tables
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    model = train_languages(docs.where(~held_out))
    found = identify_language(docs.where(held_out & F.col("lang").isNotNull()), model).collect()
    assert sum(r.language["name"] == r.lang for r in found) > 0.97 * len(found)
    for r in identify_language(odd_docs, model).collect():
        has_letter = any(c.isalpha() for c in r.text or "")
        assert (r.language["name"] != "und") == has_letter and 0 <= r.language.score <= 1
        assert has_letter or not r.language.accepted
    nothing = train_languages(no_docs)
    assert {r.language["name"] for r in identify_language(odd_docs, nothing).collect()} == {"und"}
    assert identify_language(no_docs, model).count() == 0


def test_a_language_with_many_characters_accepts_its_texts(spark):
    # Made up for the test: random words of two out of 3,500 characters, which give about a million different keys.
    random = np.random.default_rng(5)
    words = np.array(["".join(map(chr, pair)) for pair in 0x4E00 + random.integers(0, 3500, (50_000, 2))])
    rows = [(i, "".join(words[np.minimum(random.zipf(1.2, 500), len(words)) - 1]), "zh") for i in range(2500)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, lang string").repartition(8).cache()
    model = train_languages(docs.where("doc_id >= 100"))
    assert identify_language(docs, model).where("not language.accepted").count() == 0
    # As many bits as new texts need, not as few as the texts it was trained on.
    new = docs.where("doc_id < 100").toArrow().column("text").combine_chunks()
    assert abs(model.entropies(new)[0].mean() / model.usual[0] - 1) < 0.05


def test_probabilities_of_a_language_sum_to_one(tables):
    model = train_languages(tables[0].where("lang = 'en'").limit(50))
    letters = np.unique(model.levels[0].keys)
    for context in model.levels[-1].contexts[:200:20]:
        chances = model.chances((context << np.uint64(15)) | letters)
        # What is left is kept for letters that were never seen.
        assert 0.95 < chances.sum() <= 1 + 1e-9


def test_letters_take_little_room_while_they_are_counted():
    # Made-up text; long enough that fixed costs don't matter.
    texts = pa.array(["Some words, and a few more of them. " * 1000] * 30, pa.large_string())
    letter_codes()
    tracemalloc.start()
    keys, text = letter_windows(texts)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert keys.dtype == np.uint64 and len(keys) == len(text)
    assert peak < 35 * sum(len(t) for t in texts.to_pylist())
