"""Test corpus queries on the sample tables against reference SQL or the tokenizers library."""

import hashlib
import zlib
from itertools import accumulate

import duckdb
import numpy as np
import pyarrow.parquet as pq
import pytest

from pagetide.llm import queries
from pagetide.llm.__main__ import main
from pagetide.plans.statements import load_statements
from tests.llm.support import library, library_ids
from tests.support import data_dir, rows

STATEMENTS = load_statements(queries.SQL_FOLDER)


def table(tables_dir: str, name: str, *columns: str) -> list[tuple]:
    return rows(pq.read_table(f"{tables_dir}/{name}.parquet"), *columns)


def pack_token_ids(token_ids: list[int]) -> bytes:
    return np.array(token_ids, "<u4").tobytes()


@pytest.mark.parametrize(
    "name", [name for name in STATEMENTS if hasattr(queries, name)]
)
def test_query_matches_reference_sql(spark, name):
    tables_dir = data_dir("sf0.01")
    with duckdb.connect() as conn:
        for table_name in ("documents", "pages", "benchmark"):
            conn.read_parquet(f"{tables_dir}/{table_name}.parquet").create_view(
                table_name
            )
        expected = conn.sql(STATEMENTS[name]).to_arrow_table()
    actual = getattr(queries, name)(spark, tables_dir).toArrow()
    assert actual.column_names == expected.column_names
    assert actual.schema.types == expected.schema.types
    assert rows(actual) == rows(expected)


def test_bpe_round_trip_matches_tokenizers_library(spark, sample_tables):
    def build_expected_row(doc_id, text):
        token_ids = library_ids(text)
        decoded = library().decode(token_ids, skip_special_tokens=False).encode()
        return (
            doc_id,
            len(token_ids),
            *(
                hashlib.sha256(x).hexdigest()
                for x in (pack_token_ids(token_ids), decoded)
            ),
        )

    documents = table(sample_tables, "documents", "doc_id", "text")
    assert rows(queries.bpe_round_trip(spark, sample_tables)) == [
        build_expected_row(*row) for row in documents
    ]


def test_stored_tokens_match_tokenizers_library(spark, sample_tables):
    documents = table(sample_tables, "documents", "doc_id", "text")
    token_ids_by_doc = {doc_id: [*library_ids(text), 2] for doc_id, text in documents}
    offsets = accumulate(map(len, token_ids_by_doc.values()), initial=0)
    assert rows(queries.stored_tokens(spark, sample_tables)) == [
        (doc_id, offset, len(token_ids), zlib.crc32(pack_token_ids(token_ids)))
        for (doc_id, token_ids), offset in zip(token_ids_by_doc.items(), offsets)
    ]


def test_cli_writes_each_document_to_exactly_one_shard(spark, sample_tables, tmp_path):
    options = ["--shards", "3", "--keep-in", f"{tmp_path}/shards"]
    main(["sharded_documents", sample_tables, f"{tmp_path}/result.parquet", *options])
    documents = table(sample_tables, "documents", "doc_id", "text")
    stored_rows = table(str(tmp_path), "result", "doc_id", "text_bytes")
    assert stored_rows == [(doc_id, len(text.encode())) for doc_id, text in documents]
    assert len(list(tmp_path.glob("shards/shard=*"))) == 3


def test_language_detection_accuracy_on_holdout_set(spark):
    tables_dir = data_dir("sf0.01")
    labels = dict(table(tables_dir, "documents", "doc_id", "lang"))
    result = rows(queries.document_languages(spark, tables_dir))
    assert [row[:2] for row in result] == [
        (doc_id, zlib.crc32(b"%d" % doc_id) % 5 == 0) for doc_id in labels
    ]
    assert all(0 <= score <= 1 for *_, score in result)
    assert (
        np.mean(
            [labels[doc_id] == lang for doc_id, held_out, lang, _ in result if held_out]
        )
        > 0.97
    )


def test_toxicity_precision_and_recall_on_holdout_set(spark):
    tables_dir = data_dir("sf0.1")
    labels = dict(table(tables_dir, "labels", "doc_id", "toxic"))
    result = rows(queries.toxicity_scores(spark, tables_dir))
    assert all(
        0 <= score <= 1 and predicted == (score >= 0.5)
        for *_, score, predicted in result
    )
    outcomes = [
        (labels[doc_id], predicted)
        for doc_id, held_out, _, predicted in result
        if held_out and doc_id in labels
    ]
    true_positives = outcomes.count((1, 1))
    assert true_positives > 9 * outcomes.count(
        (1, 0)
    ) and true_positives > 9 * outcomes.count((0, 1))
