"""Worker-side encoders, with pre-tokenization and a cache of encoded pre-tokens.

A pre-token is a span of text whose boundaries no token crosses, so its ids don't depend on context.
A small set of pre-tokens covers most of a corpus, and a worker encodes each only once.
"""

import os
from abc import ABC, abstractmethod
from array import array
from collections.abc import Callable, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import sentencepiece
import tokenizers
import xxhash
from pyspark import Broadcast
from pyspark.sql import SparkSession

from labtrail.llm.blocks import Spans, TextBlock, flatten_strings, is_letter
from labtrail.storage.files import read_bytes, get_total_bytes

# Token ids are serialized as unsigned little-endian 32-bit integers.
ID_TYPE = np.dtype("<u4")
MAX_FILE_BYTES = 64 * 2**20
# Larger blocks have more duplicate pre-tokens, which saves cache lookups.
ENCODING_BLOCK_BYTES = 2 * 2**20
# A worker's cache has two generations of this many entries, and takes about 100 MB when full.
CACHE_GENERATION = 340_000
MAX_CACHED_PRE_TOKEN_BYTES = 48

# Synthetic text used to check that encoding by pre-token matches encoding the full text.
_PROBE_TEXT = " Two  spaces,\ta tab\r\nand it's 1234 ﬁne cafés ▁ .\n\n Yes, so."
_LATIN_LETTERS = "".join(filter(str.isalpha, map(chr, range(256))))
_WORD_MARK = "▁"


def tokenizer_path(name: str) -> str:
    """Return the path of a file in the directory set by the TOKENIZER_DIR environment variable."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


class Encoder(ABC):
    """Base class for encoding texts into token ids, one pre-token at a time."""

    def __init__(self) -> None:
        self._recent: dict[bytes, bytes] = {}
        self._older: dict[bytes, bytes] = {}

    @abstractmethod
    def pre_tokens(self, block: TextBlock) -> Spans:
        """Split each text at boundaries that no token crosses."""

    @abstractmethod
    def encode_anew(self, pre_tokens: Sequence[bytes]) -> list[bytes]:
        """Return the packed ids of each pre-token, bypassing the cache."""

    def encode_cached(self, pre_tokens: Sequence[bytes]) -> list[bytes]:
        """Return the packed ids of each pre-token, using `encode_anew` only for cache misses."""
        if len(self._recent) >= CACHE_GENERATION:
            self._recent, self._older = {}, self._recent
        encoded = list(map(self._recent.get, pre_tokens))
        miss_indices = [i for i, ids in enumerate(encoded) if ids is None]
        misses = [pre_tokens[i] for i in miss_indices]
        old_ids = list(map(self._older.get, misses))
        new_ids = iter(
            self.encode_anew([key for key, ids in zip(misses, old_ids) if ids is None])
        )
        for i, pre_token, ids in zip(miss_indices, misses, old_ids):
            encoded[i] = ids = next(new_ids) if ids is None else ids
            if (
                len(pre_token) <= MAX_CACHED_PRE_TOKEN_BYTES
                and len(self._recent) < CACHE_GENERATION
            ):
                self._recent[pre_token] = ids
        return encoded

    def encode(self, block: TextBlock) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts, and each text's offset into them."""
        spans = self.pre_tokens(block)
        codes, distinct = spans.distinct()
        encoded = pa.array(self.encode_cached(distinct.to_pylist()), pa.large_binary())
        ids, offsets = flatten_strings(encoded.take(codes))
        return ids.view(ID_TYPE), offsets[spans.offsets] // ID_TYPE.itemsize

    def _require_agreement(
        self, reference_encode: Callable[[str], list[int]], *words: str
    ) -> None:
        probe = " ".join([_PROBE_TEXT, _LATIN_LETTERS, *words, ""])
        if self.encode(TextBlock([probe.encode()]))[0].tolist() != reference_encode(
            probe
        ):
            raise ValueError("This tokenizer's ids depend on the text around a word.")


class PieceEncoder(Encoder):
    """Encoder for SentencePiece models that preserve whitespace and have no multi-word pieces."""

    def __init__(self, content: bytes):
        super().__init__()
        self._model = sentencepiece.SentencePieceProcessor(model_proto=content)
        pieces = self._model.id_to_piece(list(range(self._model.vocab_size())))
        if any(_WORD_MARK in piece.lstrip(_WORD_MARK) for piece in pieces):
            raise ValueError("This model has pieces that span words.")
        self._lone_space = [self._model.piece_to_id(_WORD_MARK)]
        self._require_agreement(self._model.encode)

    def pre_tokens(self, block: TextBlock) -> Spans:
        # The model prepends a space to each text, and treats a literal word marker as a space.
        prefixed = TextBlock([text and b" " + text for text in block.texts])
        is_start = prefixed.data == ord(" ")
        is_start[1:] &= ~is_start[:-1] & (prefixed.data[:-1] != _WORD_MARK.encode()[-1])
        return prefixed.cut(is_start)

    def encode_anew(self, pre_tokens: Sequence[bytes]) -> list[bytes]:
        words = [pre_token[1:].decode(errors="replace") for pre_token in pre_tokens]
        encoded = self._model.encode(words, num_threads=1) if words else []
        return [array("I", ids or self._lone_space).tobytes() for ids in encoded]


class WordEncoder(Encoder):
    """Encoder for Hugging Face tokenizers that drop whitespace and split off punctuation."""

    def __init__(self, content: bytes):
        super().__init__()
        self._tokenizer = tokenizers.Tokenizer.from_buffer(content)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._spellings = {
            ord(letter): self._spell(letter) for letter in _LATIN_LETTERS
        }
        added_tokens = self._tokenizer.get_added_tokens_decoder().values()
        self._require_agreement(
            self._encode_text, *(token.content for token in added_tokens)
        )

    def pre_tokens(self, block: TextBlock) -> Spans:
        """Split texts into words, separating a trailing comma or period that follows a letter."""
        data, words = block.data, block.words()
        last = data[words.ends - 1]
        second_last = data[words.ends - 2]
        has_punct = ((last == ord(",")) | (last == ord("."))) & is_letter(second_last)
        indices = np.flatnonzero(has_punct)
        punct_offsets = words.ends[has_punct] - 1
        starts = np.insert(words.starts, indices + 1, punct_offsets)
        return Spans(block, starts, np.insert(words.ends, indices, punct_offsets))

    def encode_anew(self, pre_tokens: Sequence[bytes]) -> list[bytes]:
        tokenize = self._tokenizer.model.tokenize
        encoded = []
        for pre_token in pre_tokens:
            word = pre_token.decode(errors="replace")
            # Fast path: alphabetic Latin-1 words skip the normalizer and pre-tokenizer, which take
            # most of the library's time.
            if word.isalpha() and max(word) <= _LATIN_LETTERS[-1]:
                ids = [token.id for token in tokenize(word.translate(self._spellings))]
            else:
                ids = self._encode_text(word)
            encoded.append(array("I", ids).tobytes())
        return encoded

    def _spell(self, letter: str) -> str:
        """Apply the normalizer and pre-tokenizer to a single letter."""
        normalizer = self._tokenizer.normalizer
        splitter = self._tokenizer.pre_tokenizer
        text = normalizer.normalize_str(letter) if normalizer else letter
        return (
            "".join(part for part, _ in splitter.pre_tokenize_str(text))
            if splitter
            else text
        )

    def _encode_text(self, text: str) -> list[int]:
        return self._tokenizer.encode(text, add_special_tokens=False).ids


_encoder_cache: dict[tuple[type, int], Encoder] = {}


@dataclass(frozen=True)
class BroadcastEncoder:
    """A handle to a broadcast tokenizer file. Created by `broadcast_encoder`."""

    kind: type[Encoder]
    content: Broadcast
    digest: int

    def get(self) -> Encoder:
        """Return this process's encoder.

        The encoder and its cache are reused across tasks until a different one is requested.
        """
        key = (self.kind, self.digest)
        if key not in _encoder_cache:
            _encoder_cache.clear()
            _encoder_cache[key] = self.kind(self.content.value)
        return _encoder_cache[key]


def read_tokenizer(spark: SparkSession, path: str) -> bytes:
    """Read a tokenizer file of at most `MAX_FILE_BYTES`. Paths without a scheme are local."""
    location = path if "://" in path else f"file://{os.path.abspath(path)}"
    if get_total_bytes(spark, location) > MAX_FILE_BYTES:
        raise ValueError(f"{path} is too large for a tokenizer file.")
    return read_bytes(spark, location)


def broadcast_encoder(
    spark: SparkSession, kind: type[Encoder], content: bytes
) -> BroadcastEncoder:
    """Broadcast a tokenizer file after validating on the driver that `kind` supports it."""
    kind(content)
    digest = xxhash.xxh3_128_intdigest(content)
    return BroadcastEncoder(kind, spark.sparkContext.broadcast(content), digest)
