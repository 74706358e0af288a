"""Stages of the corpus pipeline on small made-up documents: null, empty and repeated rows, and further columns."""

from __future__ import annotations

import random

import pytest

import corpus_pipeline

SCHEMA = ("doc_id long, text string, lang string, source string, n_chars long, "
          "row string, overlap string, Found string, node string, sequence string")
TONGUES = {"xx": ["tha", "ing", "ou", "er"], "yy": ["ção", "mi", "lho", "ar"]}
PASSAGE = "a benchmark question of more than ten words that no clean document should hold"
# a credential made up for the test
SECRET = "password = hunter2222"


def speak(seed: int, lang: str) -> str:
    return " ".join("".join(random.Random(seed * 999 + i).choices(TONGUES[lang], k=3)) for i in range(60))


def document(key, text, lang="xx"):
    return (key, text, lang, None, None if text is None else len(text), "r", "o", "f", "n", "s")


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    base = str(tmp_path_factory.mktemp("tables"))
    clean = [document(i, speak(i, "xy"[i % 2] * 2), "xy"[i % 2] * 2) for i in range(40)]
    rows = [*clean, clean[3], document(None, speak(900, "xx")), document(50, speak(50, "xx") + " " + PASSAGE),
            document(51, speak(51, "xx") + " " + SECRET), document(52, None), document(53, ""), document(54, "12 34!"),
            document(55, speak(5, "yy") + " mi", "yy")]
    spark.createDataFrame(rows, SCHEMA).repartition(3).write.parquet(f"{base}/documents.parquet")
    spark.createDataFrame([(1, PASSAGE), (2, None)], "item_id long, text string").write.parquet(f"{base}/benchmark.parquet")
    return base


def ids(rows) -> list:
    return sorted((r.doc_id for r in rows), key=str)


def test_each_stage_takes_effect_and_keeps_clean_documents(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    before = docs.collect()
    known, single, clean, redacted = (stage(spark, docs, folder) for _, stage in corpus_pipeline.STAGES[:-1])
    assert all(stage.columns == docs.columns for stage in (known, single, clean, redacted))
    assert ids(known.collect()) == ids(r for r in before if r.doc_id not in (52, 53, 54))
    assert ids(single.collect()) == sorted([*range(40), *range(50, 55), None], key=str)
    assert ids(clean.collect()) == ids(r for r in before if r.doc_id != 50)
    after = redacted.collect()
    changed = [r for r in after if r not in before]
    assert len(after) == len(before) and [(r.doc_id, r.text, r.n_chars) for r in changed] == [
        (51, speak(51, "xx") + " [secret]", len(speak(51, "xx")) + 9)]
    assert {(r["row"], r["overlap"], r["Found"]) for r in after} == {("r", "o", "f")}


def test_all_stages_in_turn(spark, folder):
    packed = corpus_pipeline.run(spark, folder).toPandas()
    assert set(packed["doc_id"].dropna()) == {*range(40), 51} and packed["doc_id"].isna().sum() == 1
    assert packed.groupby("sequence_id")["length"].sum().max() <= 1024


def test_stages_of_an_empty_table(spark, folder):
    empty = spark.createDataFrame([], SCHEMA)
    assert all(stage(spark, empty, folder).count() == 0 for _, stage in corpus_pipeline.STAGES)
