"""The text jobs over the stored tables, against plain Python versions of what they promise."""

import hashlib
import math
import os
import re
import zlib
from collections import Counter, defaultdict

import pytest
import sentencepiece
import tokenizers
import xxhash

from petmart.llm import jobs
from petmart.sources.tables import read_table

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
SPACES = " \t\n\x0b\f\r"


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text)


@pytest.fixture(scope="module")
def source(data_root):
    return f"{data_root}/sf0.001"


@pytest.fixture(scope="module")
def texts(spark, source):
    return {r.doc_id: r.text or "" for r in read_table(spark, source, "documents").select("doc_id", "text").collect()}


def found(df, *columns):
    rows = [tuple(r) for r in df.select(*columns).collect()]
    assert len({r[0] for r in rows}) == len(rows)
    return {r[0]: r[1:] for r in rows}


def test_shared_lines(spark, source, texts):
    holders = defaultdict(set)
    for doc, text in texts.items():
        for line in text.split("\n"):
            holders[line.strip(SPACES).translate(LOWER)].add(doc)
    expected = {}
    for doc, text in texts.items():
        lines = text.split("\n")
        keys = [line.strip(SPACES).translate(LOWER) for line in lines]
        kept = [line for line, key in zip(lines, keys) if len(key) < 10 or min(holders[key]) == doc]
        expected[doc] = (len(lines), len(lines) - len(kept), sha("\n".join(kept)))
    assert found(jobs.shared_lines(spark, source), "doc_id", "n_lines", "n_dropped", "kept_sha256") == expected


def test_exact_copies(spark, source, texts):
    groups = defaultdict(list)
    for doc, text in texts.items():
        groups[text.translate(LOWER)].append(doc)
    expected = {doc: (max(g), len(g), doc == max(g), sha(text)) for text, g in groups.items() for doc in g}
    assert found(jobs.exact_copies(spark, source), "doc_id", "keep_id", "group_size", "kept", "text_sha256") == expected


def test_repeated_passages(spark, source, texts):
    split = {doc: words(text) for doc, text in texts.items()}
    seen = Counter(tuple(w[i:i + 35]) for w in split.values() for i in range(len(w) - 34))
    expected = {}
    for doc, own in split.items():
        covered = {j for i in range(len(own) - 34) if seen[tuple(own[i:i + 35])] > 1 for j in range(i, i + 35)}
        expected[doc] = (len(own), len(covered), sha(" ".join(w for i, w in enumerate(own) if i not in covered)))
    assert found(jobs.repeated_passages(spark, source), "doc_id", "n_words", "n_removed", "kept_sha256") == expected


def test_near_copies(spark, source, texts):
    prints = {}
    for doc, text in texts.items():
        own = words(text.translate(LOWER))
        shingles = [" ".join(own[i:i + 3]) for i in range(max(1, len(own) - 2))] if own else []
        hashes = [xxhash.xxh64_intdigest(s.encode(), seed=42) for s in shingles]
        prints[doc] = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
    component = {}
    for first in sorted(prints):
        reached = [first] if first not in component else []
        while reached:
            doc = reached.pop()
            component[doc] = first
            reached += [d for d in prints if d not in component and d not in reached and (prints[d] ^ prints[doc]).bit_count() <= 2]
    expected = {doc: (f"{p:016x}", component[doc]) for doc, p in prints.items()}
    assert found(jobs.near_copies(spark, source), "doc_id", "fingerprint", "component_id") == expected


def digests(ids, decoded):
    return len(ids), sha(",".join(map(str, ids))), sha(decoded)


def test_token_round_trips(spark, source, texts):
    folder, columns = os.environ["TOKENIZER_DIR"], ("doc_id", "n_tokens", "ids_sha256", "decoded_sha256")
    bytewise = tokenizers.Tokenizer.from_file(f"{folder}/byte_bpe_50k.json")
    bytewise.no_truncation()
    bytewise.no_padding()
    ids = {doc: bytewise.encode(text, add_special_tokens=False).ids for doc, text in texts.items()}
    assert found(jobs.token_round_trips(spark, source), *columns) == {
        doc: digests(i, bytewise.decode(i, skip_special_tokens=False)) for doc, i in ids.items()}
    pieces = sentencepiece.SentencePieceProcessor(model_file=f"{folder}/piece_bpe_32k.model")
    ids = {doc: pieces.encode(text) for doc, text in texts.items()}
    assert found(jobs.piece_round_trips(spark, source), *columns) == {doc: digests(i, pieces.decode(i)) for doc, i in ids.items()}


def test_text_probabilities(spark, source, texts):
    split = {doc: [*words(text.translate(LOWER)), None] for doc, text in texts.items()}
    held_out = {doc: zlib.crc32(str(doc).encode()) % 5 == 1 for doc in texts}
    learned = Counter(w for doc, own in split.items() if not held_out[doc] for w in own)
    total, scale = learned.total(), learned.total() + 0.5 * (len(learned) + 1)
    result = found(jobs.text_probabilities(spark, source), "doc_id", "held_out", "n_tokens", "n_known", "train_tokens", "base_score", "score")
    assert {doc: r[:4] for doc, r in result.items()} == {
        doc: (held_out[doc], len(own), sum(w in learned for w in own), total) for doc, own in split.items()}
    for doc, own in split.items():
        assert result[doc][4] == pytest.approx(sum(math.log10((learned[w] + 0.5) / scale) for w in own))
    unseen = [r for r in result.values() if r[0]]
    assert sum(r[5] for r in unseen) > sum(r[4] for r in unseen)  # pairs help on texts not learned from


@pytest.mark.parametrize("job, columns", [("text_quality", ["doc_id", "held_out", "score", "predicted"]),
                                          ("text_languages", ["doc_id", "held_out", "lang_pred", "score"])])
def test_models_keep_a_quarter_out(spark, source, texts, job, columns):
    rows = getattr(jobs, job)(spark, source)
    assert rows.columns == columns
    rows = rows.collect()
    assert {r.doc_id: r.held_out for r in rows} == {doc: zlib.crc32(str(doc).encode()) % 4 == 2 for doc in texts}
    assert len(rows) == len(texts) and all(0 <= r.score <= 1 for r in rows)
    if job == "text_quality":
        assert all(r.predicted == (r.score >= 0.7) for r in rows)
