import os
import random
import string
from unittest.mock import patch

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from feedloom.errors import InputError
from feedloom.llm import queries
from feedloom.llm.bpe import load_bpe
from feedloom.llm.token_counts import count_tokens, tokens_per_source
from tests.helpers import rows_of
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    documents,
    sort_rows,
    random_text,
    fetch_sql_rows,
)

FRAGMENTS = [*" \n\t\x1c\x85\xa0　\0'stda1!=é中😀́٣", "  ", "re", "'ll", "'ve", "aaa"]
FRAGMENTS += ["<|endoftext|>", "<|endo", "ftext|>"]
SYLLABLES = [*"abe01=- \n中", "ab", "the", "ing", "nation"]


@pytest.fixture(scope="module")
def library():
    tokenizer = Tokenizer.from_file(queries.tokenizer_path())
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


@pytest.fixture(scope="module")
def bpe():
    return load_bpe(queries.tokenizer_path())


@settings(deadline=None, database=None, max_examples=400, derandomize=True)
@given(
    st.lists(
        st.lists(st.sampled_from(FRAGMENTS) | st.text(max_size=3)).map("".join),
        min_size=1,
    )
)
def test_ids_equal_those_of_the_library(bpe, library, texts):
    ids, offsets = bpe.encode(pa.array(texts))
    assert [
        ids[start:end].tolist() for start, end in zip(offsets, offsets[1:])
    ] == list(map(library, texts))


@settings(deadline=None, database=None, max_examples=300, derandomize=True)
@given(
    st.integers(2, 9),
    st.lists(st.tuples(st.sampled_from(SYLLABLES), st.integers(1, 40)), min_size=1),
)
def test_ids_stay_the_same_when_words_are_merged_in_stretches_so_short_that_seams_tear(
    bpe, library, stretch, runs
):
    text = "".join(syllable * times for syllable, times in runs)
    with patch.multiple("feedloom.llm.bpe", _STRETCH=stretch, _LONGEST_UNCUT=stretch):
        assert bpe.encode(pa.array([text]))[0].tolist() == library(text)


@pytest.mark.parametrize(
    "alphabet",
    [
        string.ascii_lowercase,
        string.digits,
        "中文字符",
        ["nation", "al", "the", "s"],
        "a",
    ],
)
def test_steps_do_not_grow_with_the_length_of_a_word(bpe, library, alphabet):
    text = "x" + "".join(random.Random(1).choices(alphabet, k=50_000))
    with patch.object(bpe, "_ranks", wraps=bpe._ranks) as steps:
        assert bpe.encode(pa.array([text]))[0].tolist() == library(text)
    assert steps.call_count < 400


def test_sample_counts_equal_those_of_the_library(spark, sample_dir, library):
    texts = fetch_sql_rows(sample_dir, "SELECT doc_id, text FROM documents")
    counts = [
        (doc_id, len(text.encode()), len(library(text))) for doc_id, text in texts
    ]
    assert rows_of(queries.document_token_counts(spark, sample_dir)) == [
        (*row, row[2] > 1024) for row in counts
    ]


def test_odd_rows_and_very_long_texts_and_words(spark, library):
    draw = random.Random(1)
    long_texts = [
        random_text(draw, 450_000),
        random_text(draw, 4000).replace(" ", ""),
        "a" * 100_001,
        " " * 50_000 + "x",
    ]
    rows = [*EDGE_CASE_ROWS, *enumerate(long_texts)]
    expected = sort_rows(
        (doc_id, len((text or "").encode()), len(library(text)))
        for doc_id, text in rows
    )
    assert (
        rows_of(count_tokens(documents(spark, rows), queries.tokenizer_path()))
        == expected
    )


def test_broken_bytes_count_as_the_replacement_character(spark, library):
    # The text is corrupted on purpose for the test.
    docs = documents(spark, [(1, "")]).withColumn(
        "text", F.lit(b"caf\xe9!").cast("string")
    )
    assert rows_of(count_tokens(docs, queries.tokenizer_path())) == [
        (1, 5, len(library("caf�!")))
    ]


def test_totals_per_source(spark):
    docs = documents(
        spark,
        [(1, "one two", "a"), (2, "three", "a"), (3, None, None)],
        more="source string",
    )
    assert rows_of(tokens_per_source(docs, queries.tokenizer_path(), 1)) == [
        (None, 1, 0, 0, 0),
        ("a", 2, 12, 3, 1),
    ]


def test_empty_table(spark):
    assert count_tokens(documents(spark, []), queries.tokenizer_path()).collect() == []


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "piece_bpe_32k.model"])
def test_other_kinds_of_tokenizer_are_refused(name):
    with pytest.raises(InputError, match="byte-level"):
        load_bpe(os.path.join(os.environ["TOKENIZER_DIR"], name))
