"""Archives and tokens read back as they were written, and benchmark items found where they were put."""

import hashlib
import os

import pytest
from tokenizers import Tokenizer

from petmart.llm import bpe, decontamination, warc
from petmart.llm.jobs import read_tokenizer
from tests.llm.texts import documents, random_rows


@pytest.mark.parametrize("chunk_bytes", [7, 1 << 20])
def test_archives_give_back_every_payload(spark, scratch, chunk_bytes):
    html = {1: None, 2: "", 3: "small", 4: "small", 5: "x\r\n\r\ny\n" * 30, 6: "x\r\n\r\ny\n" * 30,
            7: "WARC/1.0\r\nContent-Length: 3\r\n\r\n\r" * 9, 8: "é\n" * 400, 9: "x\r\n\r\ny\n" * 30}
    pages = spark.createDataFrame([(i, f"http://example.org/{i}", h) for i, h in html.items()], "page_id long, url string, html string")
    path = f"{scratch}/archives"
    warc.write_archives(warc.with_revisits(pages), path, chunk_bytes)
    expected = {(str(i), len((h or "").encode()), hashlib.sha256((h or "").encode()).hexdigest(),
                 "revisit" if i in (6, 9) else "response", "5" if i in (6, 9) else None) for i, h in html.items()}
    assert {tuple(r) for r in warc.read_records(spark, path).collect()} == expected
    chunks = {}
    for r in warc.read_archives(spark, path).collect():
        assert len(r.data) <= chunk_bytes
        chunks.setdefault(r.page_id, {})[r.chunk] = bytes(r.data)
    for i in (5, 7, 8):
        assert b"".join(chunks[str(i)][c] for c in sorted(chunks[str(i)])).decode() == html[i]


def test_pages_that_share_an_id_keep_their_own_lengths(spark, scratch):
    rows = [(1, "a" * 200), (1, "b" * 300), (2, "a" * 200), (3, "b" * 300), (1, "a" * 200)]
    pages = spark.createDataFrame([(i, None, h) for i, h in rows], "page_id int, url string, html string")
    warc.write_archives(warc.with_revisits(pages), f"{scratch}/shared")
    found = sorted((r.page_id, r.payload_bytes, r.record_type, r.refers_to) for r in warc.read_records(spark, f"{scratch}/shared").collect())
    assert found == [("1", 200, "response", None)] * 2 + [("1", 300, "response", None), ("2", 200, "revisit", "1"), ("3", 300, "revisit", "1")]
    heads = [r.value for r in spark.read.text(f"{scratch}/shared").collect()]
    assert sum(h.startswith("WARC-Profile: ") for h in heads) == 2


def test_empty_archives_can_be_read(spark, scratch):
    pages = spark.createDataFrame([], "page_id long, url string, html string")
    warc.write_archives(warc.with_revisits(pages), f"{scratch}/none")
    assert warc.read_records(spark, f"{scratch}/none").count() == 0


def test_tokens_agree_with_encoding_the_whole_text(spark):
    passage = " ".join(f"word{i % 97} it's {i * 7919} ..." for i in range(900))
    rows = [*random_rows(5), (905, "a" + "\n" * 1_200_000),
            (906, " " * 30_000 + "b" + "\n \t" * 9000 + "c\n" + "\u3000" * 12_000 + " d"), (900, passage), (901, "before " + passage), (902, passage.replace(" ", "  ")),
            (903, "<|endoftext|> and " + "no-space" * 500), (904, "  \n\n \t x 👩‍💻 é ")]
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    tokenizer.no_truncation()
    tokenizer.no_padding()
    expected = {}
    for doc, text in rows:
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids
        expected[doc] = (ids, tokenizer.decode(ids, skip_special_tokens=False))
    docs, vocabulary = documents(spark, rows), read_tokenizer()
    apart = bpe.decode_texts(bpe.encode_texts(docs, vocabulary), vocabulary)
    assert {r.doc_id: (r.ids, r.decoded) for r in apart.collect()} == expected
    together = bpe.encode_texts(docs, vocabulary, decode=True)
    assert together.columns == [*docs.columns, "ids"]
    assert {r.doc_id: (r.ids, r.text) for r in together.collect()} == expected


ITEM = ("Which of the seven rivers that cross the old border town of Varn carries most water in spring\n"
        "the northern Ilse below the mill")


def test_leaked_items_are_found_and_clean_texts_are_not(spark):
    filler = " ".join(f"filler{i}" for i in range(4000))
    rows = [*random_rows(6), (800, f"{filler} {ITEM.upper()} {filler}"), (801, ITEM.replace("spring", "autumn")),
            (802, ITEM.split("\n")[0]), (803, ITEM.split("\n")[1]), (804, " ".join(sorted(ITEM.split())))]
    items = [(1, ITEM), (2, None), (3, ""), (4, "too short"), *[(i, f"What is {i} plus {i} in base {i}\nit is {2 * i} exactly") for i in range(10, 300)]]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    docs = documents(spark, rows)
    for group_words in (2_000_000, 500):
        found = decontamination.find_leaks(docs, benchmark, group_words).collect()
        assert {(r.doc_id, r.item_id) for r in found} == {(800, 1), (801, 1)}
        kept = decontamination.drop_leaks(docs, benchmark, group_words)
        assert sorted(r.doc_id for r in kept.collect()) == sorted(d for d, _ in rows if d not in (800, 801))
    assert decontamination.find_leaks(docs, benchmark.limit(0)).count() == 0
    assert decontamination.drop_leaks(docs.limit(0), benchmark).count() == 0


def test_a_short_answer_is_found_with_punctuation_around_its_words(spark):
    question = ITEM.split("\n")[0]
    benchmark = spark.createDataFrame([(1, f"{question}?\nthe old Ilse")], "item_id int, text string")
    # The characters around the words are made up for the test.
    docs = documents(spark, [(1, f"{question}\nthe old Ilse.&&&"), (2, f"«{question}» “the old Ilse”…"), (3, f"{question}\nthe old Varn")])
    assert {r.doc_id for r in decontamination.find_leaks(docs, benchmark).collect()} == {1, 2}
    assert [r.doc_id for r in decontamination.drop_leaks(docs, benchmark).collect()] == [3]
