"""Variable-length coding, and token files read back."""

import json
from collections import Counter
from itertools import accumulate

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from pagetide.llm import varbyte
from pagetide.llm.library_tokenizer import load_library_tokenizer
from pagetide.llm.token_files import read_token_files, write_token_files
from tests.llm.support import documents, library_ids, random_text

EOS_TOKEN_ID = 2


@pytest.fixture(scope="module")
def tokenize(spark):
    return load_library_tokenizer(spark)


def test_controls_hold_the_sizes_and_data_only_the_needed_bytes():
    controls, data = varbyte.encode(np.array([255, 256, 65_536, 2**32 - 1]))
    assert controls.tolist() == [0b11_10_01_00]
    assert data.tolist() == [255, 0, 1, 0, 0, 1, 255, 255, 255, 255]


@settings(deadline=None, database=None)
@given(st.lists(st.tuples(*[st.integers(0, 2**32 - 1)] * 4)))
def test_any_values_make_the_round_trip(groups):
    values = np.array(groups, np.uint32).ravel()
    assert varbyte.decode(*varbyte.encode(values)).tolist() == values.tolist()


def test_odd_documents_come_back_in_order(spark, tokenize, tmp_path):
    values = [(None, "no id"), (-5, None), (0, ""), (1, "a<|endoftext|>\xa0 b")]
    values += [(2, "twice"), (2, "twice"), (3, random_text(0, 250_000))]
    values += [(2**40 + n, random_text(n, 30)) for n in range(200)]
    write_token_files(
        documents(spark, values[::-1]),
        str(tmp_path),
        tokenize,
        EOS_TOKEN_ID,
        file_bytes=1,
    )

    ids = [[*library_ids(text), EOS_TOKEN_ID] for _, text in values]
    starts = accumulate(map(len, ids), initial=0)
    stored = read_token_files(spark, str(tmp_path)).orderBy("start").collect()
    assert list(map(tuple, stored)) == list(
        zip([doc_id for doc_id, _ in values], starts, ids)
    )

    uses = Counter(token for own in ids for token in own)
    ranked = json.loads((tmp_path / "_manifest/ids_by_rank.json").read_text())
    assert ranked == sorted(uses, key=lambda token: (-uses[token], token))
    files = list(tmp_path.glob("*.tokens"))
    assert (
        len(files) > 16
        and sum(file.stat().st_size for file in files) < 1.5 * uses.total()
    )


def test_no_documents_give_no_files(spark, tokenize, tmp_path):
    write_token_files(documents(spark, []), str(tmp_path), tokenize, EOS_TOKEN_ID)
    assert read_token_files(spark, str(tmp_path)).collect() == []


def test_a_damaged_block_is_noticed(spark, tokenize, tmp_path):
    write_token_files(
        documents(spark, [(1, "some words")]), str(tmp_path), tokenize, EOS_TOKEN_ID
    )
    (file,) = tmp_path.glob("*.tokens")
    file.write_bytes(file.read_bytes()[:-1] + b"\x01")
    with pytest.raises(Exception, match="is damaged"):
        read_token_files(spark, str(tmp_path)).collect()
