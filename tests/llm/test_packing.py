"""Token ids of the packer's encoder against the plain tokenizer."""

from __future__ import annotations

import os
import random

import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from ownerlens.llm import packing


@pytest.mark.parametrize("remembered", [5, 300, 250_000])
def test_ids_equal_the_plain_tokenizers(monkeypatch, remembered):
    """Also while the encoder forgets chunks.  Odd strings are drawn for the test."""
    monkeypatch.setattr(packing, "REMEMBERED", remembered)
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    coder, plain = packing.ChunkEncoder(path), Tokenizer.from_file(path)
    draw = random.Random(remembered)
    marks = ["a", "B", "the", "Été", "ß", "İ", "'s", ".", ",", "!?", "...", "#1", "$5", "&", "*", "<|", "|>", "-", "日本", "🙂", "́", " ", "​"]
    spaces = [" ", "  ", "\n", "\t", "", "", "\r\n"]
    for _ in range(60):
        texts = ["".join(draw.choice(marks) + draw.choice(spaces) for _ in range(draw.randint(0, 40))) for _ in range(30)]
        ids, at = coder.encode(pa.array(texts))
        for i, text in enumerate(texts):
            assert ids[at[i] : at[i + 1]].tolist() == plain.encode(text, add_special_tokens=False).ids, text
        assert len(coder.places) <= max(remembered, 0) + 1500
