"""Test that word-by-word encoding gives the same token IDs as the libraries' full-text encoding."""

import json
import os
from functools import cache
from itertools import pairwise

import pyarrow as pa
import pytest
import sentencepiece
import tokenizers
from hypothesis import given, settings
from hypothesis import strategies as st

from loanscope.llm import tokenizing
from loanscope.llm.tokenizing import Tokenizer

TOKENIZER_FILES = ("byte_bpe_50k.json", "word_bpe_49k.json", "piece_bpe_32k.model")

FRAGMENTS = (
    *" \t\n\r\v\f\x1c\x00\x85\xa0   　​̸́",
    *".,!?\"'#)<|>=1aZéΣİ日😀",
    *("  ", "\n\n", "the", "'s", "'ll", "...", "<|endoftext|>", "<|startoftext|>"),
)

load_cached_tokenizer = cache(Tokenizer.from_file)


@cache
def library_encoder(name):
    path = os.path.join(os.environ["TOKENIZER_DIR"], name)
    if name.endswith(".model"):
        return sentencepiece.SentencePieceProcessor(model_file=path).encode
    hf_tokenizer = tokenizers.Tokenizer.from_file(path)
    return lambda text: hf_tokenizer.encode(text, add_special_tokens=False).ids


def encode(tokenizer, texts):
    ids, offsets = tokenizer.encode(pa.array(texts, pa.string()))
    return [ids[start:end].tolist() for start, end in pairwise(offsets)]


@pytest.mark.parametrize("name", TOKENIZER_FILES)
@settings(deadline=None, max_examples=400)
@given(
    texts=st.lists(
        st.none() | st.text() | st.lists(st.sampled_from(FRAGMENTS)).map("".join)
    )
)
def test_arbitrary_texts_match_library(name, texts):
    expected = [library_encoder(name)(text or "") for text in texts]
    assert encode(load_cached_tokenizer(name), texts) == expected


def test_word_cache_eviction_does_not_change_output(sample_rows, monkeypatch):
    monkeypatch.setattr(tokenizing, "MEMO_WORDS", 300)
    tokenizer = Tokenizer.from_file(TOKENIZER_FILES[0])
    for _, text in sample_rows[:40]:
        assert encode(tokenizer, [text]) == [library_encoder(TOKENIZER_FILES[0])(text)]


def test_unrecognized_tokenizer_falls_back_to_full_text_encoding():
    spec = json.loads(load_cached_tokenizer(TOKENIZER_FILES[0]).content)
    spec["pre_tokenizer"]["add_prefix_space"] = True
    modified_tokenizer = Tokenizer("tokenizers", json.dumps(spec).encode())
    expected = (
        tokenizers.Tokenizer.from_buffer(modified_tokenizer.content)
        .encode("one,\ntwo")
        .ids
    )
    assert encode(modified_tokenizer, ["one,\ntwo"]) == [expected]
    assert (
        modified_tokenizer.digest()
        != load_cached_tokenizer(TOKENIZER_FILES[0]).digest()
    )
