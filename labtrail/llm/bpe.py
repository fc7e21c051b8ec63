"""Byte-level BPE encoding and decoding that matches the output of the tokenizers library.

Each pre-token starts as a doubly linked list of byte symbols. A priority queue orders candidate
merges by rank and position; entries invalidated by an earlier merge are skipped when popped.
Decoding concatenates the ids' vocabulary strings. All processing is map-side.

Every input row produces one output row, even if its id is null or duplicated. A null or empty text
encodes to no ids, and a null or empty id list decodes to empty text. Texts are never truncated.
"""

import json
import re
from array import array
from collections.abc import Iterator, Sequence
from heapq import heapify, heappop, heappush
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col
from tokenizers.pre_tokenizers import ByteLevel

from labtrail.llm.blocks import (
    Spans,
    TextBlock,
    flatten_strings,
    is_letter,
    is_space,
    to_list_array,
    lengths_to_offsets,
)
from labtrail.llm.vocabularies import (
    ENCODING_BLOCK_BYTES,
    Encoder,
    BroadcastEncoder,
    read_tokenizer,
    broadcast_encoder,
)
from labtrail.llm.workers import (
    BLOCK_BYTES,
    Columns,
    map_batches,
    map_texts,
    split_batch,
)

# Vocabularies map printable Latin-1 bytes to themselves and the rest, in order, to U+0100 onward.
_PRINTABLE = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
_CHAR_TO_BYTE = {chr(byte): byte for byte in _PRINTABLE} | {
    chr(0x100 + index): byte
    for index, byte in enumerate(sorted({*range(256)} - {*_PRINTABLE}))
}
# UTF-8 lead bytes of characters that can't be Unicode whitespace.
_IS_VISIBLE_LEAD_BYTE = np.isin(
    range(256), [*range(0x21, 0x7F), *range(0xC3, 0xE1), *range(0xE4, 0xF5)]
)
_UNSUPPORTED_OPTIONS = (
    "dropout",
    "continuing_subword_prefix",
    "end_of_word_suffix",
    "ignore_merges",
)
# A queue entry packs the rank into the high bits and the left symbol's position into the low bits.
_POSITION_BITS = 32
_POSITION_MASK = 2**_POSITION_BITS - 1
# Sentinel for both ends of a symbol list and for symbols removed by a merge.
_NO_SYMBOL = -1


def encode(docs: DataFrame, tokenizer_file: str) -> DataFrame:
    """Return `doc_id` and token `ids`. Special tokens in the text are recognized; none are added.

    Rows map one-to-one, so empty input gives empty output. A null or empty text has no ids.
    """
    codec = _share_codec(docs.sparkSession, tokenizer_file)
    return map_texts(
        docs.select("doc_id", "text"),
        lambda block: {"ids": to_list_array(*codec.get().encode(block))},
        "ids array<int>",
        ENCODING_BLOCK_BYTES,
    )


def decode(encoded_df: DataFrame, tokenizer_file: str) -> DataFrame:
    """Decode `ids` to `doc_id` and `text`. Skips null and unknown ids; invalid UTF-8 is U+FFFD."""
    codec = _share_codec(encoded_df.sparkSession, tokenizer_file)

    def decode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in batches:
            for chunk in split_batch(
                batch, pc.list_value_length(batch["ids"]).to_numpy(), BLOCK_BYTES
            ):
                ids = chunk["ids"].flatten().fill_null(_NO_SYMBOL).to_numpy()
                offsets = lengths_to_offsets(
                    pc.list_value_length(chunk["ids"]).to_numpy()
                )
                yield {
                    "doc_id": chunk["doc_id"],
                    "text": codec.get().decode(ids, offsets),
                }

    ids = coalesce("ids", F.array()).cast("array<long>")
    ids_df = encoded_df.select(col("doc_id").cast("long"), ids.alias("ids"))
    return map_batches(ids_df, decode_batches, "doc_id long, text string")


def round_trip(docs: DataFrame, tokenizer_file: str) -> DataFrame:
    """Encode and decode in one pass, returning `doc_id`, `ids` and the `decoded` text."""
    codec = _share_codec(docs.sparkSession, tokenizer_file)

    def encode_and_decode(block: TextBlock) -> Columns:
        ids, offsets = codec.get().encode(block)
        return {
            "ids": to_list_array(ids, offsets),
            "decoded": codec.get().decode(ids, offsets),
        }

    added_schema = "ids array<int>, decoded string"
    return map_texts(
        docs.select("doc_id", "text"),
        encode_and_decode,
        added_schema,
        ENCODING_BLOCK_BYTES,
    )


def is_byte_level(config: dict) -> bool:
    """Check whether a parsed tokenizer file is plain byte-level BPE, as `BytePairCodec` requires."""
    model = config["model"]
    pre_tokenizer = config.get("pre_tokenizer") or {}
    return (
        model.get("type") == "BPE"
        and not any(map(model.get, _UNSUPPORTED_OPTIONS))
        and not config.get("normalizer")
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer.get("add_prefix_space")
        and not any(
            token["lstrip"] or token["rstrip"] or token["single_word"]
            for token in config["added_tokens"]
        )
    )


class BytePairCodec(Encoder):
    """Encoder and decoder built from the merges and vocabulary of a byte-level BPE file."""

    def __init__(self, content: bytes):
        super().__init__()
        config = json.loads(content)
        if not is_byte_level(config):
            raise ValueError("This is not a plain byte-level BPE tokenizer.")
        vocab = config["model"]["vocab"]
        self._byte_ids = [
            vocab[char] for char in sorted(_CHAR_TO_BYTE, key=_CHAR_TO_BYTE.get)
        ]
        self._splitter = ByteLevel(add_prefix_space=False)

        self._added = {
            token["content"].encode(): token["id"] for token in config["added_tokens"]
        }
        longest_first = map(re.escape, sorted(self._added, key=len, reverse=True))
        self._added_pattern = re.compile(
            b"(%s)" % (b"|".join(longest_first) or b"(?!)")
        )

        # Both id-indexed lists end with a sentinel entry, which `_NO_SYMBOL` indexes.
        strings = [b""] * (max(*vocab.values(), *self._added.values()) + 2)
        for token, token_id in vocab.items():
            is_byte_mapped = set(token) <= _CHAR_TO_BYTE.keys()
            strings[token_id] = (
                bytes(map(_CHAR_TO_BYTE.get, token))
                if is_byte_mapped
                else token.encode()
            )
        for token, token_id in self._added.items():
            strings[token_id] = token
        self._strings = pa.array(strings, pa.large_binary())

        self._merges: list[tuple[int, int, int]] = []
        self._priorities: list[dict[int, int]] = [{} for _ in strings]
        for rank, merge in enumerate(config["model"]["merges"]):
            left, right = merge.split(" ") if isinstance(merge, str) else merge
            self._merges.append((vocab[left], vocab[right], vocab[left + right]))
            self._priorities[vocab[left]][vocab[right]] = rank << _POSITION_BITS

    def pre_tokens(self, block: TextBlock) -> Spans:
        """Split at guaranteed pre-tokenizer boundaries. `encode_anew` makes any remaining splits."""
        data = block.data
        is_alpha = is_letter(data)
        is_printable = data - np.uint8(0x21) < 0x7F - 0x21
        is_start = np.zeros(len(data), bool)
        is_start[:-1] = (data[:-1] == ord(" ")) & _IS_VISIBLE_LEAD_BYTE.take(data[1:])
        is_start[1:] |= is_alpha[:-1] & ~is_alpha[1:] & (data[1:] < 0x80)
        is_start[1:] |= is_printable[:-1] & is_space(data[1:])
        # An added token terminates the preceding text, so a space before it doesn't start a word.
        for match in self._added_pattern.finditer(block.buffer):
            is_start[max(match.start() - 1, 0) : match.end()] = False
        return block.cut(is_start)

    def encode_anew(self, pre_tokens: Sequence[bytes]) -> list[bytes]:
        return [
            array("I", self._encode_one(pre_token)).tobytes()
            for pre_token in pre_tokens
        ]

    def decode(self, ids: np.ndarray, offsets: np.ndarray) -> list[str]:
        """Decode each sequence of `ids`, delimited by `offsets`, to text."""
        sentinel_id = len(self._strings) - 1
        safe_ids = np.where((ids >= 0) & (ids < sentinel_id), ids, sentinel_id)
        data, byte_offsets = flatten_strings(self._strings.take(safe_ids))
        return [
            str(data[start:end], "utf-8", "replace")
            for start, end in pairwise(byte_offsets[offsets])
        ]

    def _encode_one(self, text: bytes) -> list[int]:
        if text.removeprefix(b" ").isalpha():
            return self._merge(text)
        ids = []
        for part in self._added_pattern.split(text):
            if part in self._added:
                ids.append(self._added[part])
                continue
            for word, _ in self._splitter.pre_tokenize_str(
                part.decode(errors="replace")
            ):
                ids += self._merge(bytes(map(_CHAR_TO_BYTE.get, word)))
        return ids

    def _merge(self, word: bytes) -> list[int]:
        """Apply BPE merges to one word, lowest rank first, breaking ties by leftmost position."""
        priorities = self._priorities
        merges = self._merges
        byte_ids = self._byte_ids
        symbols = [byte_ids[byte] for byte in word]
        queue = [
            priority + position
            for position, (left_id, right_id) in enumerate(pairwise(symbols))
            if (priority := priorities[left_id].get(right_id)) is not None
        ]
        heapify(queue)
        symbols.append(_NO_SYMBOL)
        next_pos = list(range(1, len(word) + 1))
        prev_pos = list(range(-1, len(word)))
        while queue:
            entry = heappop(queue)
            left_id, right_id, merged_id = merges[entry >> _POSITION_BITS]
            left = entry & _POSITION_MASK
            right = next_pos[left]
            if symbols[left] != left_id or symbols[right] != right_id:
                continue
            symbols[left], symbols[right] = merged_id, _NO_SYMBOL
            before, after = prev_pos[left], next_pos[right]
            next_pos[left], prev_pos[after] = after, left
            if (priority := priorities[symbols[before]].get(merged_id)) is not None:
                heappush(queue, priority + before)
            if (priority := priorities[merged_id].get(symbols[after])) is not None:
                heappush(queue, priority + left)
        return [symbol for symbol in symbols if symbol != _NO_SYMBOL]


def _share_codec(spark: SparkSession, path: str) -> BroadcastEncoder:
    return broadcast_encoder(spark, BytePairCodec, read_tokenizer(spark, path))
