"""Test the encoders against their reference tokenizer libraries, without Spark."""

import json
from functools import cache
from pathlib import Path

import numpy as np
import pytest
import sentencepiece
import tokenizers
from hypothesis import given, settings
from hypothesis import strategies as st

from labtrail.llm import vocabularies
from labtrail.llm.blocks import TextBlock
from labtrail.llm.bpe import BytePairCodec
from labtrail.llm.queries import BYTE_TOKENIZER, COUNTING_TOKENIZER, PACKING_TOKENIZER
from labtrail.llm.vocabularies import PieceEncoder, WordEncoder, tokenizer_path
from tests.llm import corpus

ENCODER_CLASSES = {
    COUNTING_TOKENIZER: PieceEncoder,
    PACKING_TOKENIZER: WordEncoder,
    BYTE_TOKENIZER: BytePairCodec,
}
FRAGMENTS = [*" \n\t\r.,'<|▁ ́ éÿµ1A", "  ", "'s", "the", "<|endoftext|>"]
TEXTS = st.lists(st.sampled_from(FRAGMENTS) | st.text(max_size=3), max_size=25).map(
    "".join
)


@cache
def load_reference_encoder(name):
    """Return a function that encodes text to token IDs using the reference library."""
    if name.endswith(".model"):
        return sentencepiece.SentencePieceProcessor(
            model_file=tokenizer_path(name)
        ).encode
    tokenizer = tokenizers.Tokenizer.from_file(tokenizer_path(name))
    return lambda text: tokenizer.encode(text, add_special_tokens=False).ids


@cache
def load_encoder(name):
    return ENCODER_CLASSES[name](Path(tokenizer_path(name)).read_bytes())


def encode_texts(name, texts):
    ids, offsets = load_encoder(name).encode(
        TextBlock([text.encode() for text in texts])
    )
    return [text_ids.tolist() for text_ids in np.split(ids, offsets[1:-1])]


@pytest.mark.parametrize("name", ENCODER_CLASSES)
def test_token_ids_match_reference_for_edge_case_and_sample_texts(name, sample_texts):
    texts = [text or "" for _, text in corpus.make_edge_case_rows()] + list(
        sample_texts.values()
    )
    assert encode_texts(name, texts) == list(map(load_reference_encoder(name), texts))


@pytest.mark.parametrize("name", ENCODER_CLASSES)
@settings(max_examples=300, deadline=None, database=None, derandomize=True)
@given(texts=st.lists(TEXTS, min_size=1, max_size=4))
def test_token_ids_match_reference_for_arbitrary_texts(name, texts):
    assert encode_texts(name, texts) == list(map(load_reference_encoder(name), texts))


def test_cache_is_bounded_and_does_not_affect_token_ids(monkeypatch):
    monkeypatch.setattr(vocabularies, "CACHE_GENERATION", 20)
    for text in map(corpus.generate_text, range(5)):
        assert encode_texts(BYTE_TOKENIZER, [text]) == [
            load_reference_encoder(BYTE_TOKENIZER)(text)
        ]
    encoder = load_encoder(BYTE_TOKENIZER)
    assert len(encoder._recent) + len(encoder._older) <= 40


def test_rejects_incompatible_tokenizers():
    with pytest.raises(ValueError, match="byte-level"):
        BytePairCodec(Path(tokenizer_path(PACKING_TOKENIZER)).read_bytes())
    with pytest.raises(ValueError, match="around a word"):
        WordEncoder(Path(tokenizer_path(BYTE_TOKENIZER)).read_bytes())


def test_ignores_truncation_in_tokenizer_config():
    config = json.loads(Path(tokenizer_path(PACKING_TOKENIZER)).read_bytes())
    config["truncation"] = {"max_length": 2, "strategy": "LongestFirst", "stride": 0}
    ids, _ = WordEncoder(json.dumps(config).encode()).encode(TextBlock([b"1-2-3"]))
    assert len(ids) == 5
