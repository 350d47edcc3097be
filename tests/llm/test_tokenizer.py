import json
import tracemalloc
from functools import cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.llm.corpus import library_tokenizer, generate_text, vocabulary_path
from voltmart.llm import tokenizer

EDGE_CASE_FRAGMENTS = [
    *" \n\t\r'.,_-0aZsé \u0085 ́\x00\x1c中😀",
    "  ",
    "'s",
    "'ll",
    "the",
    "<|endoftext",
    "|>",
]


@cache
def encoder(name, remembered):
    return tokenizer.Encoder(
        Path(vocabulary_path(name)).read_text(encoding="utf-8"), remembered
    )


def assert_same_ids(texts, name="byte_bpe_50k.json", remembered=10_000):
    ids, lengths = encoder(name, remembered).encode(pa.array(texts, pa.string()))
    expected = [
        library_tokenizer(name).encode(text or "", add_special_tokens=False).ids
        for text in texts
    ]
    assert [
        part.tolist() for part in np.split(ids, np.cumsum(lengths)[:-1])
    ] == expected


@settings(deadline=None, database=None, max_examples=500)
@given(
    st.lists(
        st.none()
        | st.text()
        | st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS), max_size=40).map("".join),
        min_size=1,
    )
)
def test_cached_word_encoding_matches_full_text_encoding(texts):
    assert_same_ids(texts)


def test_full_cache_does_not_change_token_ids():
    for seed in range(3):
        assert_same_ids(
            [generate_text(seed, 2000, "de"), "a <|endoftext|> b", "y" * 5000],
            remembered=50,
        )


@pytest.mark.parametrize("texts", [["Hello,  World", None, "", "ça va"], [None]])
def test_word_bpe_matches_library_tokenizer(texts):
    assert_same_ids(texts, "word_bpe_49k.json")


def test_no_cache_collisions_for_words_differing_only_in_suffix_or_length():
    texts = [
        stem * repeats + suffix
        for stem in ("a", "qz", "\x00", "ж")
        for repeats in range(30)
        for suffix in ("", "b", "\x00")
    ]
    texts += [
        f"a{chr(codepoint)}b {chr(codepoint)}{chr(codepoint)}"
        for codepoint in range(0x80, 0x500)
    ]
    for cache_size in (1, 1, 10_000, 10_000):
        assert_same_ids(texts, remembered=cache_size)


def test_ignore_merges_model_matches_library_tokenizer():
    definition = json.loads(
        Path(vocabulary_path("byte_bpe_50k.json")).read_text(encoding="utf-8")
    )
    definition["model"] |= {"ignore_merges": True, "merges": []}
    text = "the words unheardof"
    definition = json.dumps(definition)
    ids, _ = tokenizer.Encoder(definition).encode(pa.array([text]))
    assert (
        ids.tolist()
        == Tokenizer.from_str(definition).encode(text, add_special_tokens=False).ids
    )


def test_caching_words_retains_no_extra_memory():
    caching_encoder = encoder("byte_bpe_50k.json", 100_000)
    texts = pa.array([" ".join(map(str, range(50_000)))])
    caching_encoder.encode(pa.array(["first use"]))
    tracemalloc.start()
    caching_encoder.encode(texts)
    retained_bytes, _ = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert retained_bytes < 500_000
