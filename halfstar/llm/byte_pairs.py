"""Fast, corpus-scale tokenization using a ``tokenizers`` file."""

import json
import os
from collections.abc import Callable

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from halfstar.llm.batches import encode_by_word, sizes_to_offsets, text_bytes

TokenizeFn = Callable[[pa.Array], pa.ListArray]

DEFAULT_TOKENIZER = "byte_bpe_50k.json"
# The byte-level pre-tokenizer's split regex, and the bytes that it maps to themselves.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
PRINTABLE_BYTES = (*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100))
CODEPOINT_TO_BYTE = dict(
    enumerate((byte for byte in range(256) if byte not in PRINTABLE_BYTES), start=256)
)
# UTF-8 lead bytes of whitespace and control characters.
WHITESPACE_LEAD_BYTES = (*range(0x21), 0xC2, 0xE1, 0xE2, 0xE3)


def _is_plain_byte_bpe(spec: dict) -> bool:
    model = spec["model"]
    pre_tokenizer = spec["pre_tokenizer"] or {}
    added_tokens = spec["added_tokens"]
    if (model["type"], pre_tokenizer.get("type")) != ("BPE", "ByteLevel"):
        return False
    unsupported_options = [
        *(spec[name] for name in ("normalizer", "truncation", "padding")),
        *map(model.get, ("dropout", "continuing_subword_prefix", "end_of_word_suffix")),
        *(
            token[name]
            for token in added_tokens
            for name in ("single_word", "lstrip", "rstrip")
        ),
        *(" " in token["content"] for token in added_tokens),
        pre_tokenizer["add_prefix_space"],
        not pre_tokenizer.get("use_regex", True),
    ]
    merge_ids = [
        model["vocab"]["".join(pair).replace(" ", "")] for pair in model["merges"]
    ]
    return not any(unsupported_options) and merge_ids == sorted(merge_ids)


def vocab_entry_to_bytes(entry: str) -> bytes:
    """Decode a byte-level vocabulary entry to its raw bytes."""
    return entry.translate(CODEPOINT_TO_BYTE).encode("latin-1")


def _build_tiktoken_encoding(
    spec: dict,
) -> tuple[tiktoken.Encoding, np.ndarray, np.ndarray]:
    """Return the encoding, each token's byte length, and a mask of plain bytes.

    A space followed by a plain byte always starts a word.
    """
    added_tokens = {token["content"]: token["id"] for token in spec["added_tokens"]}
    ranks = {
        vocab_entry_to_bytes(token): token_id
        for token, token_id in spec["model"]["vocab"].items()
        if token not in added_tokens
    }
    token_to_id = ranks | {
        token.encode(): token_id for token, token_id in added_tokens.items()
    }
    lengths = np.zeros(max(token_to_id.values()) + 1, dtype=np.int32)
    lengths[list(token_to_id.values())] = list(map(len, token_to_id))
    is_plain = ~np.isin(
        range(256),
        [*WHITESPACE_LEAD_BYTES, *(token.encode()[0] for token in added_tokens)],
    )
    encoding = tiktoken.Encoding(
        "halfstar",
        pat_str=SPLIT_PATTERN,
        mergeable_ranks=ranks,
        special_tokens=added_tokens,
    )
    return encoding, lengths, is_plain


def _encode_with_tiktoken(
    texts: pa.Array,
    encoding: tiktoken.Encoding,
    lengths: np.ndarray,
    is_plain: np.ndarray,
) -> pa.ListArray:
    """Tokenize texts word by word with tiktoken.

    A space before a plain byte always starts a token, so texts can be split and concatenated there.
    """

    def mark_word_starts(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        is_start = data == ord(" ")
        is_start[:-1] &= is_plain[data[1:]]
        is_start[offsets[offsets > 0] - 1] = False
        return is_start

    def encode(words: pa.Array) -> pa.ListArray:
        data, offsets = text_bytes(words)
        can_concat = mark_word_starts(data, offsets)[offsets[:-1]]
        runs = (
            run.tobytes().decode() for run in np.split(data, offsets[:-1][~can_concat])
        )
        ids = np.concatenate(
            [encoding.encode_to_numpy(run, allowed_special="all") for run in runs]
        )
        id_offsets = sizes_to_offsets(lengths[ids]).searchsorted(offsets)
        return pa.ListArray.from_arrays(id_offsets.astype(np.int32), ids.view(np.int32))

    data, offsets = text_bytes(texts)
    return encode_by_word(data, offsets, mark_word_starts(data, offsets), encode)


def load_tokenizer(spark: SparkSession, path: str | None = None) -> TokenizeFn:
    """Load a ``tokenizers`` file and return a function that maps texts to token ids on executors.

    No special tokens are added. A byte-level vocabulary whose ids are in merge order uses tiktoken,
    which produces the same ids several times faster. The vocabulary is broadcast, so only the
    driver needs the file, and each worker initializes it once.
    """
    path = path or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER)
    return broadcast_tokenizer(spark, Tokenizer.from_file(path))


def broadcast_tokenizer(spark: SparkSession, tokenizer: Tokenizer) -> TokenizeFn:
    """Like ``load_tokenizer``, but for a tokenizer already loaded on the driver."""
    tokenizer_bc = spark.sparkContext.broadcast(tokenizer)
    spec = json.loads(tokenizer.to_str())

    def tokenize_generic(texts: pa.Array) -> pa.ListArray:
        results = (
            tokenizer_bc.value.encode(text.as_py(), add_special_tokens=False)
            for text in texts
        )
        return pa.array(
            [np.int32(result.ids) for result in results], pa.list_(pa.int32())
        )

    if not _is_plain_byte_bpe(spec):
        return tokenize_generic
    tiktoken_bc = spark.sparkContext.broadcast(_build_tiktoken_encoding(spec))

    def tokenize_fast(texts: pa.Array) -> pa.ListArray:
        try:
            return _encode_with_tiktoken(texts, *tiktoken_bc.value)
        except ValueError:
            # tiktoken's regex engine fails on a run of about a million characters of one class.
            return tokenize_generic(texts)

    return tokenize_fast
