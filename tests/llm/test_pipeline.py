"""The whole pipeline on a table with made-up copies, a leak and odd rows."""

import corpus_pipeline


def test_stages_take_effect(spark, root):
    folder = f"{root}/sf0.001"
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    item = spark.read.parquet(f"{folder}/benchmark.parquet").orderBy("item_id").first().text
    good = docs.where("lang = 'en' AND n_chars BETWEEN 1500 AND 3000").orderBy("doc_id").first()
    extra = [(900_001, good.text, "en", "src1", 0), (900_002, good.text.split("\n")[0][::-1] + " " + item, "en", "src1", 0),
             (900_003, None, None, None, None), (None, "a short text without an id", "en", None, 5)]
    docs = docs.union(spark.createDataFrame(extra, docs.schema))
    kept = [docs]
    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept.append(stage(spark, kept[-1], folder).cache())
        assert kept[-1].columns == docs.columns and kept[-1].count() <= kept[-2].count(), name
    assert 900_001 in {r.doc_id for r in kept[1].collect()} and 900_001 not in {r.doc_id for r in kept[2].collect()}
    left = {r.doc_id for r in corpus_pipeline.drop_benchmark_leaks(spark, docs, folder).collect()}
    assert 900_002 not in left and {900_001, 900_003, None} < left
    mixed = corpus_pipeline.STAGES[-1][1](spark, kept[-1], folder)
    assert mixed.count() == kept[-1].count() > 0.5 * docs.count()


def test_stages_keep_clashing_columns_and_own_replacement_characters(spark):
    # Made-up texts: both hold the author's own U+FFFD, and the second repeats a passage that ends inside a character.
    passage = "a passage of more than fifty bytes that two of the documents share é"
    rows = [(1, passage, "mine", 0.1, 3), (2, "� own ﷐ words, " + passage[:-1] + "è and more �", "yours", 0.2, 4)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, empty string, quality_score double, n_chars long")
    first, second = sorted(corpus_pipeline.cut_repeated_passages(spark, docs, "").collect())
    assert first[:4] == (1, passage, "mine", 0.1) and second[2:4] == ("yours", 0.2)
    assert second.text == "� own ﷐ words,  and more �"
