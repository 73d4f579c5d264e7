"""The corpus pipeline over the stored document tables."""

from pyspark.sql import functions as F

import corpus_pipeline
from petmart.sources.tables import read_table


def test_pipeline_keeps_clean_documents_and_adds_tokens(spark, data_root):
    source = f"{data_root}/sf0.001"
    before = read_table(spark, source, "documents")
    after = corpus_pipeline.run(spark, source)
    assert after.columns == [*before.columns, "ids", "n_tokens"]
    rows = after.collect()
    assert {r.doc_id for r in rows} <= {r.doc_id for r in before.select("doc_id").collect()}
    assert len(rows) > before.count() // 2
    assert all(r.n_tokens == len(r.ids) for r in rows)


def test_a_stage_accepts_an_empty_table(spark, data_root):
    docs = read_table(spark, f"{data_root}/sf0.001", "documents").limit(0)
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs, f"{data_root}/sf0.001").count() == 0


def test_without_known_languages_texts_without_letters_still_go(spark, data_root):
    source = f"{data_root}/sf0.001"
    docs = read_table(spark, source, "documents").where(F.col("text").rlike("[a-z]")).limit(4).withColumn("lang", F.lit(None).cast("string"))
    odd = docs.limit(1)
    odd = odd.withColumn("text", F.explode(F.array(F.lit(None).cast("string"), F.lit(""), F.lit("12 34 !?"), F.lit("Ж 1"))))
    kept = corpus_pipeline.identify_languages(spark, docs.unionByName(odd.select(*docs.columns)), source).collect()
    assert len(kept) == 5 and "Ж 1" in {r.text for r in kept}


def test_copies_and_leaked_items_go_and_the_rest_stays(spark, data_root):
    source = f"{data_root}/sf0.001"
    item = read_table(spark, source, "benchmark").orderBy("item_id").first()
    words = [f"word{i}" for i in range(900)]
    texts = {1: " ".join(words), 2: " ".join(words).upper(), 3: " ".join(reversed(words)),
             4: " ".join([*words[::3], item.text, *words[::5]])}  # made up around one benchmark item
    schema = read_table(spark, source, "documents").select("doc_id", "text").schema
    docs = spark.createDataFrame(list(texts.items()), schema)
    unique = corpus_pipeline.drop_near_duplicates(spark, docs, source)
    kept = {r.doc_id for r in unique.collect()}
    assert len(kept & {1, 2}) == 1 and kept >= {3, 4}
    assert {r.doc_id for r in corpus_pipeline.drop_benchmark_leaks(spark, unique, source).collect()} == kept - {4}
