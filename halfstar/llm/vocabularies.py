"""A common interface over tokenizer libraries: encode texts to token ids, and map ids to bytes."""

import json
import os
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from halfstar.llm.batches import encode_by_word, text_bytes
from halfstar.llm.byte_pairs import (
    DEFAULT_TOKENIZER,
    TokenizeFn,
    vocab_entry_to_bytes,
    broadcast_tokenizer,
)
from halfstar.llm.sentence_pieces import DEFAULT_MODEL, SPACE_BYTE, SPACE_MARKER


@dataclass(frozen=True)
class Vocabulary:
    """A tokenizer for executors. ``encode`` expects a leading space and parses no special tokens."""

    encode: TokenizeFn
    surfaces: Broadcast[pa.BinaryArray]


def load_byte_level_vocabulary(
    spark: SparkSession, path: str | None = None
) -> Vocabulary:
    """Load a byte-level vocabulary from a Hugging Face ``tokenizers`` file."""
    path = path or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER)
    config = json.loads(Tokenizer.from_file(path).to_str()) | {"added_tokens": []}
    id_to_token = {
        token_id: token for token, token_id in config["model"]["vocab"].items()
    }
    token_bytes = pa.array(
        [
            vocab_entry_to_bytes(id_to_token.get(token_id, ""))
            for token_id in range(max(id_to_token) + 1)
        ]
    )
    encode = broadcast_tokenizer(spark, Tokenizer.from_str(json.dumps(config)))
    return Vocabulary(encode, spark.sparkContext.broadcast(token_bytes))


def load_sentence_piece_vocabulary(
    spark: SparkSession, path: str | None = None
) -> Vocabulary:
    """Load a SentencePiece vocabulary. Its dummy prefix replaces the text's own leading space."""
    path = path or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL)
    processor = sentencepiece.SentencePieceProcessor(model_file=path)

    def piece_to_bytes(piece_id: int) -> bytes:
        piece = processor.id_to_piece(piece_id)
        if processor.is_byte(piece_id):
            return bytes([int(piece[1:-1], 16)])
        return piece.replace(SPACE_MARKER, " ").encode()

    token_bytes = list(map(piece_to_bytes, range(len(processor))))
    broadcast_processor = spark.sparkContext.broadcast(processor)
    # A space starts a new word unless some piece contains the preceding byte followed by a space.
    bytes_before_space = {
        left
        for token in token_bytes
        for left, right in zip(token, token[1:])
        if right == SPACE_BYTE
    }
    ends_word = ~np.isin(range(256), list(bytes_before_space))
    space_token_ids = [processor.piece_to_id(SPACE_MARKER)]

    def encode_words(words: pa.Array) -> pa.ListArray:
        stripped = pc.binary_replace_slice(words, 0, 1, "").cast(pa.string())
        token_ids = broadcast_processor.value.encode(
            stripped.to_numpy(zero_copy_only=False).tolist(), num_threads=1
        )
        return pa.array(
            [ids or space_token_ids for ids in token_ids], pa.list_(pa.int32())
        )

    def encode(texts: pa.Array) -> pa.ListArray:
        data, offsets = text_bytes(texts)
        starts_word = data == SPACE_BYTE
        starts_word[1:] &= ends_word[data[:-1]]
        return encode_by_word(data, offsets, starts_word, encode_words)

    return Vocabulary(encode, spark.sparkContext.broadcast(pa.array(token_bytes)))
