"""The language classifier on files that it wasn't trained on."""

from __future__ import annotations

from tallyloom.operators.classify import fit_language_model
from tallyloom.plans import classify


def test_held_out_files_get_their_language(spark, tables_small):
    files = spark.read.parquet(f"{tables_small}/code_files.parquet").where("content IS NOT NULL")
    known = {r.file_id: r.lang for r in files.select("file_id", "lang").collect()}
    got = {r.file_id: r.predicted_lang for r in classify.file_language_classifier(spark, tables_small).collect()}
    assert set(got) == {i for i, lang in known.items() if lang is None or i % 5 == 0}
    assert set(got.values()) <= {lang for i, lang in known.items() if lang and i % 5}
    held_out = [i for i in got if known[i]]
    assert sum(got[i] == known[i] for i in held_out) >= 0.85 * len(held_out)


def test_one_language_and_empty_files(spark):
    schema = "file_id long, lang string, content string"
    train = spark.createDataFrame([(1, "c", "int x;"), (2, "c", "")], schema)
    model = fit_language_model(train)
    files = spark.createDataFrame([(3, None, "fn main"), (4, None, "")], schema)
    assert [r.predicted_lang for r in model.predict(files, ["file_id"]).collect()] == ["c", "c"]
