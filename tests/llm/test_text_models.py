"""Text models: held-out accuracy on made-up texts, and exact counts where counts are promised."""

import math
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from petmart.llm import language_id, lm_scoring, quality
from petmart.llm.common import random_share
from tests.llm.texts import documents, random_rows

SYLLABLES = {"aa": "ka no mi ra to shi", "bb": "der ung sch lich ein zen", "cc": "ción que los ado ña mente"}


def sentences(kind: str, n: int, seed: int) -> list[str]:
    rng = random.Random(seed)
    parts = SYLLABLES[kind].split()
    return [" ".join("".join(rng.choices(parts, k=rng.randint(1, 3))) for _ in range(rng.randint(8, 200))) for _ in range(n)]


def test_languages_of_unseen_texts(spark):
    rows = [(text, lang) for lang in SYLLABLES for text in sentences(lang, 120, 1)]
    network = language_id.train(spark.createDataFrame([*rows, (None, "aa"), ("x", None)], "text string, lang string"))
    unseen = [(n, text) for n, (lang, text) in enumerate((k, t) for k in SYLLABLES for t in sentences(k, 40, 2))]
    found = language_id.identify(documents(spark, [*unseen, (900, None), (901, ""), (902, "12 34 !?")]), network).collect()
    right = sum(r.lang_pred == list(SYLLABLES)[r.doc_id // 40] for r in found if r.doc_id < 900)
    assert right >= 0.95 * len(unseen)
    assert all(0 <= r.score <= 1 for r in found)
    assert {r.lang_pred for r in found if r.doc_id >= 900} == {"und"}


def test_without_labelled_text_every_language_is_unknown(spark):
    assert language_id.train(spark.createDataFrame([], "text string, lang string")) is None
    assert language_id.identify(documents(spark, [(1, "text")]), None).first().lang_pred == "und"


def test_quality_of_unseen_texts(spark):
    rng = random.Random(3)
    good = lambda: " ".join(rng.choices([f"term{i}" for i in range(500)], k=80))
    bad = lambda: " ".join(rng.choices(["BUY", "now", "$$$", "!!!", "free"], k=80))
    rows = [(i, good() if i % 2 else bad()) for i in range(400)]
    described = quality.describe(documents(spark, [*rows, (900, None), (901, "")]))
    labels = spark.createDataFrame([*[(i, i % 2) for i in range(300)], (1, None), (None, 1)], "doc_id long, quality long")
    model = quality.train(described, labels)
    scores = {r.doc_id: r.score for r in quality.score(described, model).collect()}
    assert len(scores) == 402
    assert sum((scores[i] >= 0.5) == bool(i % 2) for i in range(300, 400)) >= 95
    assert all(0 <= s <= 1 for s in scores.values())
    assert {r.score for r in quality.score(described, None).collect()} == {0.5}


def test_models_learn_from_a_share_of_many_rows_and_from_repeated_labels(spark):
    rows = [(text, lang) for lang in SYLLABLES for text in sentences(lang, 200, 4)]
    network = language_id.train(spark.createDataFrame(rows, "text string, lang string"), sample_docs=300)
    found = language_id.identify(documents(spark, list(enumerate(sentences("bb", 40, 5)))), network).collect()
    assert sum(r.lang_pred == "bb" for r in found) >= 38

    texts = [(i, "plain words of a text" if i % 2 else "$$$ !!! $$$") for i in range(600)]
    described = quality.describe(documents(spark, [*texts, texts[1], texts[1]]))
    labels = spark.createDataFrame([*[(i, i % 2) for i in range(600)], *[(1, 1)] * 200], "doc_id long, quality long")
    model = quality.train(described, labels, sample_docs=400)
    assert all((r.score >= 0.5) == bool(r.doc_id % 2) for r in quality.score(described, model).collect())


def test_a_random_share_is_about_as_large_as_asked_for_or_everything(spark):
    rows = spark.range(0, 20_000, 1, 50)
    assert 800 < random_share(rows, 1000).count() < 1200
    assert random_share(rows, 20_000).count() == 20_000


def split(text: str | None) -> list[str]:
    return [w.decode() for w in (text or "").encode().lower().split()] + ["<end>"]


@pytest.mark.parametrize("tasks", [1, 7])
def test_baseline_counts_are_exact(spark, tasks):
    rows = random_rows(7)[:-1]
    learned = Counter(w for doc, text in rows if doc % 5 for w in split(text))
    total, distinct = sum(learned.values()), len(learned)
    docs = documents(spark, rows).repartition(tasks)
    found = {r.doc_id: r for r in lm_scoring.score(docs, F.expr("doc_id % 5 != 0")).collect()}
    assert len(found) == len(rows)
    for doc, text in rows:
        words, r = split(text), found[doc]
        base = sum(math.log10((learned[w] + 0.5) / (total + 0.5 * (distinct + 1))) for w in words)
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(words), sum(w in learned for w in words), total)
        assert r.base_score == pytest.approx(base, rel=1e-9)
        assert r.score <= 0


def test_word_order_that_was_learned_is_likelier(spark):
    learned = [(i, "the cat sat on the mat and the dog lay by the door") for i in range(10, 400)]
    docs = documents(spark, [*learned, (1, "the cat sat on the mat"), (2, "mat the on sat cat the")])
    scores = {r.doc_id: (r.score, r.base_score) for r in lm_scoring.score(docs, F.col("doc_id") >= 10).collect()}
    assert scores[1][0] > scores[2][0]
    assert scores[1][1] == pytest.approx(scores[2][1])


def test_a_full_filter_segment_gives_no_level_above_the_highest_entered():
    hashes = np.arange(1, 1000, dtype=np.uint64) << np.uint64(40)
    assert set(lm_scoring._held_levels(b"\xff" * 64, 5, hashes)) == {5}


def test_filter_segments_grow_with_the_ngrams_and_tell_seen_from_unseen():
    hashes = lm_scoring.mix(np.arange(400_000, dtype=np.uint64))
    seen, unseen = np.split(hashes, 2)
    levels = np.arange(len(seen)) % 4 + 1
    segment = lm_scoring._segment(seen, levels).tobytes()
    found = lm_scoring._held_levels(segment, 4, seen)
    assert (found >= levels).all() and (found == levels).mean() > 0.98
    assert (lm_scoring._held_levels(segment, 4, unseen) == 0).mean() > 0.98


def test_a_pair_seen_once_is_likelier_than_one_never_seen(spark):
    docs = documents(spark, [(1, "red fox"), (2, "blue owl"), (3, "red fox"), (4, "red owl")])
    scores = {r.doc_id: r.score for r in lm_scoring.score(docs, F.col("doc_id") <= 2, smoothing=1.0).collect()}
    # Texts 3 and 4 differ in one pair, and all words but the end token occur once among 6 tokens.
    share = 1.5 / (6 + 0.5 * 6)
    assert scores[3] - scores[4] == pytest.approx(math.log10((1 + share) / share))


def test_probabilities_of_all_followers_sum_to_at_most_one(spark):
    n = 3000
    docs = documents(spark, [*((i, f"a w{i}") for i in range(n)), *((n + i, f"w{i}") for i in range(n))])
    scores = {r.doc_id: r.score for r in lm_scoring.score(docs, F.col("doc_id") < n, smoothing=1.0).collect()}
    # "a w" and "w" differ by the chance of w after "a", and by what may come first: always "a" in learning, never w.
    level = lm_scoring._level(np.array(n))
    often, context, scale = lm_scoring._count_of(level), lm_scoring._count_of(level + 1), 3 * n + 0.5 * (n + 3)
    a_first, w_first = (often + (often + 0.5) / scale) / (context + 1), 1.5 / scale / (context + 1)
    after_a = [10 ** (scores[i] - scores[n + i]) * w_first / a_first for i in range(n)]
    assert 0.5 < sum(after_a) <= 1


def test_nothing_learned_and_no_texts(spark):
    found = lm_scoring.score(documents(spark, [(1, "a b"), (2, None)]), F.lit(None).cast("boolean")).collect()
    assert {(r.doc_id, r.n_tokens, r.n_known, r.train_tokens) for r in found} == {(1, 3, 0, 0), (2, 1, 0, 0)}
    assert lm_scoring.score(documents(spark, []), F.lit(True)).count() == 0
