"""Tests for the BPE lexicon, merges and codec, using the tokenizers library as the reference."""

import os
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from pagetide.llm.arrays import ListBuilder
from pagetide.llm.bpe import BpeCodec
from pagetide.llm.library_tokenizer import load_library_tokenizer
from pagetide.llm.merges import Vocabulary
from pagetide.llm.pieces import encode_by_pieces, read_tokenizer
from pagetide.llm.transducer import Transducer
from tests.llm.support import documents, library, library_ids, random_text
from tests.support import rows

FRAGMENTS = [
    *" \t\n\r\v\x1c\x85\xa0\u1680\u2003\u2028\u202f\u205f\u3000\u200b\0",
    *"aZ9é×ſß²語🙂\u0301.,;!?)\"'-<|>",
    *(
        "  ",
        "'s",
        "'ll",
        "the",
        "aaaa",
        "<|endoftext|>",
        "<|endoftext",
        "ab" * 30,
        "=" * 70,
    ),
]
TEXTS = st.lists(st.sampled_from(FRAGMENTS), max_size=25).map("".join) | st.text(
    max_size=30
)


@pytest.fixture(scope="module")
def vocabulary():
    return Vocabulary(read_tokenizer())


@pytest.fixture(scope="module")
def remembering(spark):
    return load_library_tokenizer(spark)


def look_up(lexicon: Transducer, words: list[bytes]) -> list:
    results = ListBuilder(len(words))
    accepted = lexicon.look_up(pa.array(words, pa.binary()), results)
    return [
        (is_known, tuple(ids))
        for is_known, ids in zip(accepted, results.build().to_pylist())
    ]


@settings(max_examples=300, deadline=None, database=None)
@given(st.lists(TEXTS, min_size=1, max_size=8))
def test_encoding_matches_library(vocabulary, remembering, texts):
    ids = encode_by_pieces(pa.array(texts), vocabulary.encode_pieces)
    assert ids.to_pylist() == list(map(library_ids, texts))
    assert vocabulary.decode(ids).to_pylist() == texts
    assert remembering(pa.array(texts)) == ids


@settings(deadline=None, database=None)
@given(st.lists(st.integers(0, 255) | st.integers(0, 50256), max_size=12))
def test_decoding_arbitrary_ids_matches_library(vocabulary, ids):
    decoded = vocabulary.decode(pa.array([ids], pa.list_(pa.int32())))
    assert decoded.to_pylist() == [library().decode(ids, skip_special_tokens=False)]


WORDS = st.lists(st.sampled_from([0, 97, 98, 255]), max_size=5).map(bytes)


@settings(deadline=None, database=None)
@given(
    st.dictionaries(WORDS, st.lists(st.integers(0, 2), max_size=4).map(tuple)),
    st.lists(WORDS),
)
def test_transducer_accepts_exactly_the_compiled_words(entries, other_words):
    words = [*entries, *other_words]
    expected = [(word in entries, entries.get(word, ())) for word in words]
    assert look_up(Transducer.compile(entries), words) == expected


def test_memory_mapped_transducer_preserves_shared_suffixes(tmp_path):
    entries = {
        stem + suffix: (stem_id, *suffix_ids)
        for stem_id, stem in enumerate([b"walk", b"talk", b"balk"])
        for suffix, suffix_ids in {b"": (), b"ed": (7,), b"ing": (8,)}.items()
    }
    (tmp_path / "lexicon").write_bytes(Transducer.compile(entries).to_bytes())
    mapped = Transducer.map_file(str(tmp_path / "lexicon"))
    assert len(mapped.keys) == len("wtb" + "alk" + "ed" + "ing") + 2
    assert look_up(mapped, [b"talking", b"talki"]) == [(True, (1, 8)), (False, ())]


@pytest.mark.parametrize("lexicon_words", [0, 500])
def test_edge_case_documents_round_trip(spark, lexicon_words):
    texts = [
        None,
        "",
        " ",
        "a<|endoftext|> b",
        random_text(1, 60_000),
        "ab" * 50_000,
        "語" * 3_000,
    ]
    values = [*enumerate(texts), (3, texts[3]), (None, "no id")]
    docs = documents(spark, values)
    codec = BpeCodec.compile(docs, lexicon_words=lexicon_words)
    encoded = docs.select("doc_id", "text", codec.encode("text").alias("ids"))
    result = encoded.withColumn("decoded", codec.decode("ids")).collect()
    assert len(result) == len(values)
    assert all(
        (row.ids, row.decoded) == (library_ids(row.text), row.text or "")
        for row in result
    )


def test_codec_compiled_from_empty_corpus_still_encodes(spark):
    empty_docs = documents(spark, [])
    codec = BpeCodec.compile(empty_docs)
    assert rows(empty_docs.select(codec.encode("text"))) == []
    # Deliberately invalid UTF-8.
    encoded = codec.encode(F.lit(b"ok \xff").cast("string"))
    assert rows(spark.range(1).select(encoded)) == [(library_ids("ok \ufffd"),)]


def test_rejects_unsupported_tokenizer():
    with pytest.raises(ValueError, match="not a plain byte-level"):
        read_tokenizer(str(Path(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")))
