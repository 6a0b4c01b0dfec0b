"""What each stage of the corpus pipeline keeps, on small built documents."""

import random

import pytest

import corpus_pipeline as pipeline

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def prose(seed, words=60):
    """Made-up English-looking text for the test."""
    draw = random.Random(seed)
    return " ".join(draw.choices("the of and river stone garden window light under over many people walk slowly through old town streets".split(), k=words))


def docs(spark, *rows):
    return spark.createDataFrame([(i, text, lang, "s", len(text or "")) for i, (text, lang) in enumerate(rows)], SCHEMA)


def test_unlabelled_documents_stay(spark):
    kept = pipeline.known_language(spark, docs(spark, (prose(1), None), ("12 34", None), (None, None), ("", None)), "")
    assert [(r["doc_id"], r["lang"]) for r in kept.collect()] == [(0, None)]


def test_a_missing_language_is_filled_in(spark):
    german = "der die und das ist nicht ein eine mit auf dem fluss garten fenster licht unter viele leute gehen langsam durch die alten strassen"
    some = docs(spark, *[(prose(i), "en") for i in range(20)], *[(german, "de")] * 20, (prose(99), None), (german[10:90], None), ("!?", "en"))
    kept = {r["doc_id"]: r["lang"] for r in pipeline.known_language(spark, some, "").collect()}
    assert len(kept) == 42 and kept[40] == "en" and kept[41] == "de"


def test_one_copy_stays(spark):
    text = prose(1)
    some = docs(spark, (text, "en"), (text, "en"), (text + " end", "en"), (prose(2), "en"), (None, "en"))
    assert sorted(r["doc_id"] for r in pipeline.one_of_each_group(spark, some, "").collect()) == [0, 3, 4]


def test_repeated_lines_are_cut(spark):
    shared = "\n".join(prose(i, 12) for i in range(3))
    some = docs(spark, (shared, "en"), ("own words first\n" + shared + "\nown words last", "en"), (shared, "en"))
    kept = {r["doc_id"]: r["text"] for r in pipeline.without_repeated_lines(spark, some, "").collect()}
    assert sorted(kept) == [0, 1] and kept[0] == shared and "own words first" in kept[1] and shared not in kept[1]


def test_documents_with_a_question_go(spark, tmp_path):
    question = "Which of the two rivers that meet below the old stone bridge carries more water in spring"
    spark.createDataFrame([(1, question)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    some = docs(spark, (prose(1) + " " + question + "? " + prose(2), "en"), (prose(3), "en"))
    assert [r["doc_id"] for r in pipeline.without_benchmark(spark, some, str(tmp_path)).collect()] == [1]


@pytest.mark.parametrize("stage", [s for s in pipeline.STAGES if s[0] != "benchmark"], ids=lambda s: s[0])
def test_stages_accept_no_documents(spark, stage):
    assert stage[1](spark, docs(spark, (None, None)).where("false"), "").count() == 0
