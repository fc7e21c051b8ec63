"""Select the encoder implementation for a tokenizer file."""

import json

from pyspark.sql import SparkSession

from labtrail.llm.bpe import BytePairCodec, is_byte_level
from labtrail.llm.vocabularies import (
    PieceEncoder,
    BroadcastEncoder,
    WordEncoder,
    read_tokenizer,
    broadcast_encoder,
)


def load_tokenizer(spark: SparkSession, path: str) -> BroadcastEncoder:
    """Load and broadcast a SentencePiece `.model` or Hugging Face tokenizers `.json` file.

    Raises ValueError if the tokenizer can't encode pre-tokens independently.
    """
    content = read_tokenizer(spark, path)
    if not path.endswith(".json"):
        return broadcast_encoder(spark, PieceEncoder, content)
    encoder_cls = BytePairCodec if is_byte_level(json.loads(content)) else WordEncoder
    return broadcast_encoder(spark, encoder_cls, content)
