"""Resampling, SentencePiece encoding and collocations against plain versions of the same rules."""

import hashlib
import math
import os
import re
import tracemalloc
from collections import Counter
from zlib import crc32

import numpy as np
import sentencepiece

from petmart.llm import collocations, piece_bpe, resampling
from tests.llm.texts import documents, random_rows


def lower(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def test_ngram_crcs_follow_from_running_ones():
    for text in ["", " . ", "one", "One two,three--ÉTÉ 日本 x", "a" * 70_000 + " b " + "c" * 5000 + " d"]:
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower(text))
        runs = [" ".join(words[i:i + k]) for k in (1, 2, 3) for i in range(len(words) - k + 1)]
        n, crcs = resampling.feature_crcs(text, 3)
        assert n == len(words) and crcs.tolist() == [crc32(r.encode()) for r in runs]


def expected_draw(rows, target, percent):
    def buckets(text):
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower(text))
        return len(words), [crc32(" ".join(words[i:i + k]).encode()) % 10_000 for k in (1, 2) for i in range(len(words) - k + 1)]

    corpus, wanted = (Counter(b for t in texts for b in buckets(t)[1]) for texts in ([t for _, t in rows], target))
    totals = sum(corpus.values()) + 10_000, sum(wanted.values()) + 10_000
    scored = []
    for doc, text in rows:
        n_words, found = buckets(text)
        gains = [math.floor(1000 * math.log((wanted[b] + 1) * totals[0] / ((corpus[b] + 1) * totals[1]))) for b in found]
        weight = sum(gains) // len(gains) if gains else 0
        h = int(hashlib.sha256(f"7:{doc}".encode()).hexdigest()[:8], 16)
        scored.append((doc, n_words, len(found), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32)))))
    eligible = sorted((-s[4], s[0]) for s in scored if s[1] >= 20)
    ranks = {doc: i for i, (_, doc) in enumerate(eligible[:len(eligible) * percent // 100], start=1)}
    return {(doc, f, w, s, ranks.get(doc)) for doc, _, f, w, s in scored}


def test_documents_like_the_target_are_drawn(spark):
    rows = random_rows(11)[:-1]  # without the repeated row
    target = ["w1 w2 w3 w4", "w1 w2. w1", None, "ÉTÉ"]
    benchmark = spark.createDataFrame([(t,) for t in target], "text string")
    docs = documents(spark, rows).withColumnRenamed("n", "rank")
    got = resampling.resample(docs, benchmark, 25).select("doc_id", "n_features", "weight", "score", "rank").collect()
    assert {tuple(r) for r in got} == expected_draw(rows, target, 25) and len(got) == len(rows)
    repeated = documents(spark, [*rows, rows[3], (None, None), (None, rows[3][1])])
    assert resampling.resample(repeated, benchmark, 25).count() == len(rows) + 3
    assert resampling.resample(docs.limit(0), benchmark.limit(0), 25).count() == 0


def test_pieces_agree_with_the_library(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    library = sentencepiece.SentencePieceProcessor(model_file=path)
    with open(path, "rb") as file:
        model = file.read()
    rows = [*random_rows(12), (900, " " * 50_000), (901, "no" * 50_000), (902, "▁ a▁b  ▁"), (903, "<s> </s><0x41>\t\r\n"),
            (904, "x²..__, 👩‍💻 ａｂ １２ 12,345.6"), (905, "\n" * 3000), (906, "http://www.example.org/?q=1&&r='t'")]
    expected = {doc: (ids := library.encode(text or ""), library.decode(ids)) for doc, text in rows}
    docs = documents(spark, rows).withColumnRenamed("key", "decoded")
    decoded = piece_bpe.decode_texts(piece_bpe.encode_texts(docs, model), model)
    assert {r.doc_id: (r.ids, r.decoded) for r in decoded.collect()} == expected
    assert piece_bpe.encode_texts(docs.limit(0), model).count() == 0


def expected_phrases(rows, least, top):
    counts, totals = {}, Counter()
    for text, lang in rows:
        lang = lang or "und"
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lower(text)):
            words = re.findall(r"[^\x20\x09]+", piece)
            totals[lang] += len(words)
            for k in (1, 2, 3):
                for i in range(len(words) - k + 1):
                    counts.setdefault(lang, Counter())[tuple(words[i:i + k])] += 1
    expected = set()
    for lang, found in counts.items():
        candidates = {p: a for p, a in found.items() if len(p) > 1 and a >= least}
        covered = {p for longer, b in candidates.items() if len(longer) == 3 for p in (longer[:2], longer[1:])
                   if 100 * b >= 50 * found[p]}
        scored = []
        for p, a in candidates.items():
            if p not in covered:
                cuts = [(10**6 * a * a // (found[p[:k]] * found[p[k:]]), k) for k in range(1, len(p))]
                score, k = min(cuts)
                scored.append((-score, -a, " ".join(p).encode(), found[p[:k]], found[p[k:]]))
        for rank, (score, a, phrase, left, right) in enumerate(sorted(scored)[:top], start=1):
            expected.add((lang, rank, phrase.decode(), -a, left, right, totals[lang], -score))
    return expected


def test_collocations_equal_a_plain_count(spark, monkeypatch):
    monkeypatch.setattr(collocations, "SHARD_WORDS", 700)
    texts = [t for _, t in random_rows(13, n=80, vocabulary=12)] + ["a b\tc, A B c! a  b\x0bc " * 9, "\x00 x\x00 y " * 20]
    rows = [(t, [None, "en", "de"][i % 3]) for i, t in enumerate(texts)]
    docs = spark.createDataFrame([(*r, "x", 1) for r in rows], "text string, lang string, phrase string, n int").repartition(3)
    for top in (2000, 7):
        got = [tuple(r) for r in collocations.mine_collocations(docs, top=top).collect()]
        assert set(got) == expected_phrases(rows, 10, top) and len(got) == len(set(got)) > 20
    assert collocations.mine_collocations(docs.limit(0)).count() == 0


def test_an_index_counts_phrases_of_any_depth():
    words = np.random.default_rng(1).integers(0, 5, 3000).astype(np.int32)
    words[-1] = 0
    expected = Counter(tuple(words[i:i + k].tolist()) for k in range(1, 6) for i in range(len(words) - k + 1)
                       if 0 not in words[i:i + k])
    index = collocations.PhraseIndex(collocations.transform(words, 5))
    got = {}
    for length in range(1, 6):
        starts, _, _, counts = index.phrases(length)
        runs = zip(*(w.tolist() for w in index.words_from(starts, length)), strict=True)
        got |= {run: n for run, n in zip(runs, counts.tolist(), strict=True) if 0 not in run}
    assert got == expected


def test_ordering_holds_few_copies_of_the_words():
    words = np.random.default_rng(2).integers(0, 1000, 200_000).astype(np.int32)
    tracemalloc.start()
    order = collocations.stable_order(words)
    _, most = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert np.array_equal(order, np.argsort(words, kind="stable"))
    assert most < 20 * len(words)
