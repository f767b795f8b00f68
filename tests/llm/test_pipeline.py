"""Tests for the corpus pipeline, using synthetic documents with a case targeting each stage."""

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tests.llm.support import documents, replace_random_words, library_ids, random_text
from tests.support import make_df, rows

ITEM = random_text(5_000, 30)
FOOTER = "\n".join(random_text(6_000 + n, 8) for n in range(3))


def write_tables(spark, directory, values, labels):
    docs = documents(spark, values).withColumn(
        "n_chars", F.length("text").cast("bigint")
    )
    tables = {
        "documents": docs,
        "labels": make_df(spark, labels, "doc_id bigint, toxic int"),
        "benchmark": make_df(spark, [(0, ITEM)], "item_id bigint, text string"),
    }
    for name, table in tables.items():
        table.write.parquet(f"{directory}/{name}.parquet")
    return spark.read.parquet(f"{directory}/documents.parquet")


def test_each_stage_removes_expected_documents(spark, tmp_path):
    texts = {n: random_text(n, 40) + ("" if n % 5 else " grumph") for n in range(200)}
    texts |= {
        200: f"{random_text(200, 40)}\n{FOOTER}",
        201: f"{random_text(201, 40)}\n{FOOTER}",
        202: FOOTER,
        203: random_text(203, 20_000),
        204: replace_random_words(random_text(203, 20_000), 0, 20),
        205: f"{random_text(205, 40)} {ITEM}",
        206: None,
        207: "",
    }
    values = [*texts.items(), (1, texts[1]), (None, random_text(208, 40))]
    docs = write_tables(
        spark, tmp_path, values, [(n, int(n % 5 == 0)) for n in range(150)]
    )
    schema, removed = docs.schema, {}
    for name, stage in corpus_pipeline.STAGES:
        assert (
            docs.schema == schema and docs.filter("n_chars != length(text)").isEmpty()
        )
        stage(spark, docs, str(tmp_path)).write.parquet(f"{tmp_path}/{name}")
        input_docs, docs = docs, spark.read.parquet(f"{tmp_path}/{name}")
        removed[name] = {
            n for (n,) in set(rows(input_docs, "doc_id")) - set(rows(docs, "doc_id"))
        }
    assert removed == {
        "toxicity": set(range(0, 200, 5)),
        "line_dedup": {202},
        "near_duplicates": {204},
        "decontamination": {205},
        "bpe": set(),
    }
    texts |= {201: random_text(201, 40), None: random_text(208, 40)}
    result = docs.collect()
    assert len(result) == len(values) - 43
    assert all(
        row.ids == library_ids(texts[row.doc_id]) and row.round_trips for row in result
    )


@pytest.mark.parametrize("values", [[], [(1, "a b"), (2, "A  b")]])
def test_end_to_end_run_returns_final_output(spark, tmp_path, values):
    write_tables(spark, tmp_path, values, [])
    result = corpus_pipeline.run(spark, str(tmp_path), str(tmp_path / "out"))
    assert rows(result, "doc_id", "ids") == [
        (n, library_ids(text)) for n, text in values[:1]
    ]
