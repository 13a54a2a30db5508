"""Encoding by words gives the tokenizer's own ids."""

from __future__ import annotations

import os

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from mixspark.llm.tokens import WordEncoder

FILE = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
ENCODER, TOKENIZER = WordEncoder(FILE), Tokenizer.from_file(FILE)


@settings(max_examples=400, deadline=None)
@given(st.text(st.one_of(st.sampled_from(" \n\t.,'!?sİßé́ \x1c1a한ﬁ"), st.characters(exclude_categories=["Cs"])), max_size=40))
def test_same_ids(text):
    assert np.frombuffer(ENCODER.encode([text])[0], "<u4").tolist() == TOKENIZER.encode(text, add_special_tokens=False).ids


@pytest.mark.parametrize("text", ["it's the cat's.", "a<|endoftext|>b, <|startoftext|>", "İstanbul, ΣΑΣ! word... word?!", "x" * 3_000])
def test_marks_and_special_tokens(text):
    test_same_ids.hypothesis.inner_test(text)
