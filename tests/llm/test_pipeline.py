"""The corpus pipeline on a small folder of documents."""

import os

import corpus_pipeline


def test_stages_keep_the_columns_and_pack_what_is_left(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for _, stage in corpus_pipeline.STAGES[1:4]:
        kept = stage(spark, docs, folder)
        assert kept.columns == docs.columns
        assert 0.7 * docs.count() < kept.count() <= docs.count()
        docs = kept.checkpoint()
    pieces = corpus_pipeline.STAGES[-1][1](spark, docs, folder)
    assert pieces.select("doc_id").distinct().count() == docs.count()


def test_repeated_lines_go_unless_the_document_is_a_near_copy(spark):
    """Made-up documents: an original, its near copy, one that is mostly shared lines, one that repeats itself."""
    line = lambda name, i: f"{name} {i} " + " ".join(f"{name}{i}x{k}" for k in range(12))
    original = [line("first", i) for i in range(10)]
    texts = {
        1: original, 2: [*original[:9], line("changed", 1)], 3: [*original[:4], line("own", 1)], 4: [line("again", 1)] * 5,
        5: original[:3], 6: [line("other", 1)],
    }
    rows = [(i, "\n".join(x), len("\n".join(x))) for i, x in texts.items()]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n_chars long")
    cut = corpus_pipeline.drop_repeated_lines(spark, docs, "").checkpoint()
    left = {1: texts[1], 2: texts[2], 3: [line("own", 1)], 4: [line("again", 1)], 6: texts[6]}
    assert {r.doc_id: r.text.split("\n") for r in cut.collect()} == left
    assert all(r.n_chars == len(r.text) for r in cut.collect())
    assert {r.doc_id for r in corpus_pipeline.drop_near_duplicates(spark, cut, "").collect()} == {1, 3, 4, 6}


def test_columns_of_any_name_stay_apart(spark):
    """Made-up documents that have columns named like those of the library's own steps."""
    rows = [(1, "some words that two rows share exactly", 1, 5), (1, "some words that two rows share exactly", 2, 5), (2, "quite another text of its own here", 3, 5)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, row_id long, row_code long")
    kept = corpus_pipeline.drop_near_duplicates(spark, docs, "")
    assert kept.columns == docs.columns and sorted(r.doc_id for r in kept.collect()) == [1, 2]


def test_toxic_documents_go(spark, tmp_path):
    """Made-up insults mark the toxic texts."""
    calm, rude = "a calm note about boats and rivers", "you rotten stinking fool of a boat"
    rows = [(i, f"{rude if i % 4 == 0 else calm} number {i}", "en", i) for i in range(600)] + [(600, None, None, 0)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, toxic_words long")
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(600)], "doc_id long, toxic int")
    labels.write.parquet(f"{tmp_path}/labels.parquet")
    kept = corpus_pipeline.drop_toxic(spark, docs, str(tmp_path))
    assert kept.columns == docs.columns
    assert {r.doc_id for r in kept.collect()} == {i for i in range(601) if i % 4 or i == 600}
