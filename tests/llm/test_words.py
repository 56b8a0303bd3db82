"""Tests for vectorised text splitting, checked against plain Python implementations."""

import re

import pyarrow as pa
import regex
from hypothesis import given
from hypothesis import strategies as st

from lendspark.llm.words import extract_letter_words, split_words, iter_text_blocks

texts = st.lists(st.text("aAbZ é É世’7\t\n\x0b\x00\xa0", max_size=12), max_size=6)


def decode_words(words) -> list[list]:
    vocabulary = words.vocabulary.to_pylist()
    return [
        [vocabulary[i] for i in words.ids[start:end]]
        for start, end in zip(words.offsets, words.offsets[1:])
    ]


@given(texts)
def test_splits_words_on_ascii_whitespace_and_text_boundaries(texts):
    sliced = pa.array(["left out", *texts], pa.string()).slice(1)
    assert decode_words(split_words(sliced)) == [
        re.findall(rb"[^\x20\x09-\x0d]+", text.encode().lower()) for text in texts
    ]


@given(texts)
def test_extract_letter_words_returns_runs_of_unicode_letters(texts):
    assert decode_words(extract_letter_words(pa.array(texts, pa.string()))) == [
        regex.findall(r"\p{L}+", t.lower()) for t in texts
    ]


@given(texts, st.integers(1, 20))
def test_blocks_preserve_all_texts_and_exceed_block_size_by_at_most_one_text(
    texts, block_size
):
    batch = pa.record_batch({"text": pa.array(texts, pa.string())})
    blocks = [
        block["text"].to_pylist() for block in iter_text_blocks([batch], block_size)
    ]
    assert sum(blocks, []) == texts
    assert all(len("".join(block[:-1]).encode()) < block_size for block in blocks)
