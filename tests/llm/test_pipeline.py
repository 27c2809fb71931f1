"""The whole preparation of a small made-up corpus: what each stage must take out and leave."""

from __future__ import annotations

import os
import random

import pytest

import corpus_pipeline
from quotewin.sources.tables import read_table


def prose(seed: int, words: int) -> str:
    rng = random.Random(seed)
    return " ".join("".join(rng.choices("abdegilmnorstu", k=rng.randint(2, 8))) for _ in range(words))


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    item, line = prose(90_000, 50), prose(90_001, 20)
    texts = {i: prose(i, 80) for i in range(300)}
    texts |= {1000 + i: prose(1000 + i, 40) + " vilething " + prose(2000 + i, 40) for i in range(150)}
    texts |= {
        5000: None, 5001: "", 5002: " \n ", 5003: texts[3], 5004: texts[3].replace(" ", "\n", 40), 5005: prose(1, 5) + " " + item,
        5006: f"{line}\n{prose(5006, 60)}", 5007: f"{prose(5007, 60)}\n{line}", 5008: line,
    }
    folder = tmp_path_factory.mktemp("tables")
    # Columns that are named like ones the stages make.
    schema = "doc_id long, text string, lang string, source string, n_chars long, label string, wanted int, left_text string, row int"
    rows = [(i, t, "en", "web", len(t or ""), "x", 1, "y", 2) for i, t in texts.items()]
    spark.createDataFrame(rows, schema).repartition(4).write.parquet(f"{folder}/documents.parquet")
    labels = [(i, int(i < 1000), 0) for i in texts if i < 5000 and i % 3]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    spark.createDataFrame([(1, item), (2, None)], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    return str(folder), texts


def test_stages_take_out_what_they_should(spark, tables, tmp_path):
    folder, texts = tables
    docs, left = read_table(spark, folder, "documents"), []
    for i, (_, stage) in enumerate(corpus_pipeline.STAGES[:-1]):
        columns = docs.columns
        stage(spark, docs, folder).write.parquet(f"{tmp_path}/{i}")
        docs = spark.read.parquet(f"{tmp_path}/{i}")
        assert docs.columns == columns
        left.append({r.doc_id: r.text for r in docs.collect()})
    good, lines, unique, clean = left
    assert set(good) == {i for i in texts if i < 1000 or i > 5002}
    assert set(good) - set(lines) == {5003, 5008}
    assert lines[5007] == texts[5007].split("\n")[0] and lines[5006] == texts[5006]
    assert set(lines) - set(unique) == {5004}
    assert set(unique) - set(clean) == {5005}


def test_tokens_give_the_texts_back(spark, tables):
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR names no tokenizer files")
    folder, texts = tables
    tokens = corpus_pipeline.to_tokens(spark, read_table(spark, folder, "documents"), folder).collect()
    assert {r.doc_id: r.text for r in tokens} == {i: t or "" for i, t in texts.items()}
