"""SentencePiece encoding with a streaming Viterbi search, and decoding.

The search consumes a text byte by byte. Its *window* holds the active piece prefixes, at most one
per byte of the longest piece. Only paths to their start positions can be extended; once all those
paths converge on one boundary, the ids before it are final and their backpointers are dropped.
Splitting at positions that no piece can span does not change the result, so a batch's distinct
words are concatenated into one stream and split into *lanes*, which advance together in vectorized
operations. The few straggler lanes, such as a gene sequence, are searched one at a time.

A unigram model scores a path by its pieces' log-probabilities. A BPE model has none; instead, a
transition is allowed only if merging would leave the two pieces unchanged, so the surviving path is
the BPE segmentation. In both cases the ids match those of the SentencePiece library.
"""

import os
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from halfstar.llm.batches import (
    encode_by_word,
    map_texts,
    sizes_to_offsets,
    find_run_starts,
    chunk_by_size,
    text_bytes,
)
from halfstar.llm.columns import with_struct_fields
from halfstar.llm.merges import MergeTable

DEFAULT_MODEL = "piece_bpe_32k.model"
SPACE_MARKER = "▁"
SPACE_BYTE = ord(" ")
# This byte never occurs in valid UTF-8, so no piece contains it.
SEPARATOR = b"\xff"
FALLBACK_PENALTY = 10.0

# Larger chunks contain more duplicate words, which are encoded only once.
TOKENIZE_CHUNK_BYTES = 1 << 24
IDS_PER_CHUNK = 1 << 18
LANE_BYTES = 240
BYTES_PER_COMMIT = 32
# The lane count at which vectorization pays off, and the LRU cache size of the scalar search.
MIN_LANES = 48
TRANSITION_CACHE_SIZE = 1 << 14
MAX_PIECE_BYTES = 63

# An arc is packed into one integer: a fixed-point score, the inverted piece length, then the id.
# The maximum arc therefore has the best score, with ties going to the shortest piece.
ID_BITS = 20
ID_MASK = (1 << ID_BITS) - 1
POINTER_BITS = 26
POINTER_MASK = (1 << POINTER_BITS) - 1
SCORE_SCALE = 1 << 20
NO_ARC = -(1 << 62)
ROOT_NODE = 1


def _pack_arc(score: float, length: int, piece_id: int) -> int:
    pointer = (MAX_PIECE_BYTES - length) << ID_BITS | piece_id
    return round(score * SCORE_SCALE) << POINTER_BITS | pointer


@dataclass(frozen=True)
class PieceModel:
    """A vocabulary stored as a trie over nibbles, in which node 0 is the dead state.

    ``depths`` and ``arcs`` are indexed by node, ``fallbacks`` holds the arcs of the byte pieces,
    ``joined`` marks byte pairs that are adjacent in some piece, and ``surfaces`` maps ids to bytes.
    """

    trie: np.ndarray
    depths: np.ndarray
    arcs: np.ndarray
    fallbacks: np.ndarray
    joined: np.ndarray
    surfaces: pa.Array
    merges: MergeTable | None

    @classmethod
    def load(cls, path: str | None = None) -> Self:
        """Load a model file. It must have byte fallback and no normalization but a prefix space."""
        path = path or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL)
        processor = sentencepiece.SentencePieceProcessor(model_file=path)
        byte_ids = [processor.piece_to_id(f"<0x{byte:02X}>") for byte in range(256)]
        if (
            not all(processor.is_byte(byte_ids))
            or processor.normalize("A  ﬁ\n") != "▁A▁▁ﬁ\n"
        ):
            raise ValueError(
                f"{path} lacks byte fallback or normalizes text, so it is lossy"
            )
        special_checks = (
            processor.is_control,
            processor.is_unknown,
            processor.is_unused,
            processor.is_byte,
        )
        ids = [
            index
            for index in range(len(processor))
            if not any(check(index) for check in special_checks)
        ]
        scores = processor.get_score(ids)
        pieces = dict(zip(ids, zip(processor.id_to_piece(ids), scores)))
        return cls.of(
            pieces, byte_ids, ranked=all(score.is_integer() for score in scores)
        )

    @classmethod
    def of(
        cls,
        pieces: dict[int, tuple[str, float]],
        byte_ids: list[int],
        ranked: bool = False,
    ) -> Self:
        """Build a model from each non-special id's piece and score, and the byte fallback ids.

        Scores are log-probabilities or, if ``ranked``, BPE merge priorities (highest first).
        """
        merges = MergeTable.of(pieces, max(*pieces, *byte_ids) + 1) if ranked else None
        surfaces = {piece_id: bytes([byte]) for byte, piece_id in enumerate(byte_ids)}
        edges, depths, arcs = {}, [0, 0], [NO_ARC, NO_ARC]
        joined = np.zeros((256, 256), dtype=bool)
        for piece_id, (piece, score) in pieces.items():
            surface = surfaces[piece_id] = piece.replace(SPACE_MARKER, " ").encode()
            if len(surface) > MAX_PIECE_BYTES or piece_id >> ID_BITS:
                raise ValueError(f"piece {piece_id} is too long or its id too large")
            node = ROOT_NODE
            for depth, byte in enumerate(surface, start=1):
                for nibble in divmod(byte, 16):
                    node = edges.setdefault(node * 16 + nibble, len(depths))
                    if node == len(depths):
                        depths.append(depth)
                        arcs.append(NO_ARC)
            if not ranked or piece_id in merges.reachable:
                arcs[node] = _pack_arc(0.0 if ranked else score, len(surface), piece_id)
            joined[list(surface[:-1]), list(surface[1:])] = True
        trie = np.zeros(16 * len(depths), dtype=np.int32)
        trie[list(edges)] = list(edges.values())
        # An out-of-vocabulary character is penalized once, on its first byte.
        unknown_score = (
            0.0 if ranked else min(score for _, score in pieces.values())
        ) - FALLBACK_PENALTY
        fallbacks = [
            _pack_arc(0.0 if byte >> 6 == 0b10 else unknown_score, 1, piece_id)
            for byte, piece_id in enumerate(byte_ids)
        ]
        surface_table = [
            surfaces.get(piece_id, b"") for piece_id in range(max(surfaces) + 1)
        ]
        surface_table = pa.array([*surface_table, "�".encode()])
        node_arrays = np.uint64(depths), np.array(arcs)
        return cls(
            trie, *node_arrays, np.array(fallbacks), joined, surface_table, merges
        )

    def encode(self, texts: pa.Array) -> pa.ListArray:
        texts = texts.cast(pa.binary())
        prefix = pc.if_else(pc.equal(texts, b""), b"", b" ")
        data, offsets = text_bytes(pc.binary_join_element_wise(prefix, texts, b""))
        is_word_start = data == SPACE_BYTE
        is_word_start[1:] &= ~self.joined[:, SPACE_BYTE][data[:-1]]
        ids = encode_by_word(data, offsets, is_word_start, self._encode_words)
        return pa.ListArray.from_arrays(ids.offsets, ids.values, mask=texts.is_null())

    def _encode_words(self, words: pa.Array) -> pa.ListArray:
        data, offsets = text_bytes(pc.binary_join_element_wise(SEPARATOR, words, b""))
        piece_ids = _viterbi_search(
            self, np.append(data, np.frombuffer(SEPARATOR, np.uint8))
        )
        piece_ids[offsets] = -1
        ends = np.flatnonzero(piece_ids >= 0)
        return pa.ListArray.from_arrays(
            ends.searchsorted(offsets).astype(np.int32), piece_ids[ends]
        )

    def decode(self, ids: pa.ListArray) -> pa.BinaryArray:
        chunks = chunk_by_size(
            ids.value_lengths().fill_null(0).to_numpy(), IDS_PER_CHUNK
        )
        return pa.concat_arrays([self._decode(ids[chunk]) for chunk in chunks])

    def _decode(self, ids: pa.ListArray) -> pa.BinaryArray:
        flat_ids = ids.flatten().fill_null(-1).to_numpy()
        invalid_id = len(self.surfaces) - 1
        piece_bytes = self.surfaces.take(
            np.where((flat_ids < 0) | (flat_ids > invalid_id), invalid_id, flat_ids)
        )
        offsets = sizes_to_offsets(ids.value_lengths().fill_null(0).to_numpy()).astype(
            np.int32
        )
        texts = pc.binary_join(
            pa.ListArray.from_arrays(offsets, piece_bytes, mask=ids.is_null()), b""
        )
        without_prefix = pc.binary_replace_slice(texts, 0, 1, "")
        return pc.if_else(pc.starts_with(texts, " "), without_prefix, texts)


class _ViterbiWindow:
    """The active prefixes of all lanes: their trie nodes, and the best paths to their starts.

    A path is packed like an arc: its cumulative score, then the length and id of its last piece.
    """

    def __init__(self, model: PieceModel, num_lanes: int) -> None:
        self.model = model
        self.best = np.full(num_lanes, model.fallbacks[SEPARATOR[0]])
        self.lane = self.node = self.path = np.zeros(0, dtype=np.int64)

    def read(self, block: np.ndarray) -> np.ndarray:
        """Advance by a block of bytes, one lane per column; return each byte's backpointer."""
        backpointers = np.empty(block.shape, dtype=np.int32)
        for row, lane_bytes in enumerate(block):
            self._advance(lane_bytes)
            backpointers[row] = self.best & POINTER_MASK
        # Rebase scores on the current boundary's score, so they cannot overflow on long texts.
        self.path -= (self.best & ~POINTER_MASK)[self.lane]
        self.best &= POINTER_MASK
        return backpointers

    def _advance(self, lane_bytes: np.ndarray) -> None:
        model = self.model
        lane = np.concatenate([self.lane, np.arange(len(lane_bytes))])
        node = np.concatenate([self.node, np.full(len(lane_bytes), ROOT_NODE)])
        for nibble in (lane_bytes >> 4, lane_bytes & 15):
            node = model.trie.take(node * 16 + nibble.take(lane))
        active = np.flatnonzero(node != 0)
        self.lane, self.node = lane.take(active), node.take(active)
        self.path = np.concatenate([self.path, self.best]).take(active)
        arcs = model.arcs.take(self.node)
        matches = np.flatnonzero(arcs != NO_ARC)
        if model.merges:
            adjacent_ids = (
                self.path.take(matches) & ID_MASK,
                arcs.take(matches) & ID_MASK,
            )
            matches = matches.compress(model.merges.stable(*adjacent_ids))
        self.best = (self.best & ~POINTER_MASK) + model.fallbacks.take(lane_bytes)
        extended = (self.path.take(matches) & ~POINTER_MASK) + arcs.take(matches)
        np.maximum.at(self.best, self.lane.take(matches), extended)

    def converged(self, backpointers: np.ndarray) -> np.ndarray:
        """Return a mask of the latest backpointers that lie on all surviving paths.

        The paths are backtracked together, using a bitset of the boundaries they have reached.
        """
        reached = np.ones(backpointers.shape[1], dtype=np.uint64)
        np.bitwise_or.at(reached, self.lane, 1 << self.model.depths[self.node])
        lengths = (MAX_PIECE_BYTES - (backpointers >> ID_BITS)).astype(np.uint64)
        is_final = np.empty(backpointers.shape, dtype=bool)
        for row in reversed(range(len(backpointers))):
            is_final[row] = reached == 1
            reached = (reached | (reached & 1) << lengths[row]) >> 1
        return is_final

    def keep(self, lane_mask: np.ndarray) -> None:
        """Retain only the lanes selected by ``lane_mask``."""
        prefix_mask = lane_mask[self.lane]
        self.lane = (np.cumsum(lane_mask) - 1)[self.lane[prefix_mask]]
        self.node, self.path, self.best = (
            self.node[prefix_mask],
            self.path[prefix_mask],
            self.best[lane_mask],
        )


def _viterbi_search_scalar(
    model: PieceModel, lanes: list[bytes]
) -> Iterator[np.ndarray]:
    """Run ``_viterbi_search`` one lane at a time, using scalars instead of a ``_ViterbiWindow``."""
    trie, depths, arcs, fallbacks = map(
        memoryview, (model.trie, model.depths, model.arcs, model.fallbacks)
    )
    is_stable = model.merges.is_stable if model.merges else lambda left, right: True

    @lru_cache(TRANSITION_CACHE_SIZE)
    def advance(window: tuple, last_pointer: int, byte: int) -> tuple[tuple, int]:
        best, active = fallbacks[byte], []
        for node, path in (*window, (ROOT_NODE, last_pointer)):
            if node := trie[trie[node * 16 + (byte >> 4)] * 16 + (byte & 15)]:
                active.append((node, path))
                extended = (path & ~POINTER_MASK) + arcs[node]
                if extended > best and is_stable(path & ID_MASK, extended & ID_MASK):
                    best = extended
        score = best & ~POINTER_MASK
        return tuple([(node, path - score) for node, path in active]), best - score

    for data in lanes:
        piece_ids = np.full(len(data), -1, dtype=np.int32)
        pending = []
        start = 0
        window, last_pointer = (), fallbacks[SEPARATOR[0]] & POINTER_MASK
        while start < len(data):
            end = start + 2 * len(pending) + LANE_BYTES
            for byte in data[start + len(pending) : end]:
                window, last_pointer = advance(window, last_pointer, byte)
                pending.append(last_pointer)
            reached = 1 + sum(
                1 << depths[node] for node, _ in window if end < len(data)
            )
            n_committed = 0
            for row in reversed(range(len(pending))):
                if reached == 1:
                    piece_ids[start + row], n_committed = (
                        pending[row] & ID_MASK,
                        n_committed or row + 1,
                    )
                length = MAX_PIECE_BYTES - (pending[row] >> ID_BITS)
                reached = (reached | (reached & 1) << length) >> 1
            start = start + n_committed
            pending = pending[n_committed:]
        yield piece_ids


def _viterbi_search(model: PieceModel, data: np.ndarray) -> np.ndarray:
    """Return, for each byte, the id of the best path's piece that ends there, or -1 if none."""
    split_points = np.flatnonzero(np.append(True, ~model.joined[data[:-1], data[1:]]))
    starts = split_points[find_run_starts(split_points // LANE_BYTES)]
    ends = np.append(starts[1:], len(data))
    piece_ids = np.full(len(data), -1, dtype=np.int32)
    length_cutoff = np.sort(np.pad(ends - starts, (MIN_LANES, 0)))[-MIN_LANES]
    is_long = ends - starts > max(length_cutoff, 2 * LANE_BYTES)
    long_lanes = list(map(slice, starts[is_long], ends[is_long]))
    for lane, ids in zip(
        long_lanes,
        _viterbi_search_scalar(model, [data[lane].tobytes() for lane in long_lanes]),
    ):
        piece_ids[lane] = ids
    starts, ends = starts[~is_long], ends[~is_long]
    window = _ViterbiWindow(model, len(starts))
    pending = np.empty((0, len(starts)), dtype=np.int32)
    while len(starts):
        # Back off convergence checks exponentially while paths diverge, to keep the runtime linear.
        block_offsets = range(len(pending), 2 * len(pending) + 1, BYTES_PER_COMMIT)
        block_indices = starts + np.arange(BYTES_PER_COMMIT)[:, None]
        pointer_blocks = [
            window.read(data.take(block_indices + offset, mode="clip"))
            for offset in block_offsets
        ]
        pending = np.vstack([pending, *pointer_blocks])
        rows = np.arange(len(pending))[:, None]
        is_final = window.converged(pending) & (starts + rows < ends)
        piece_ids[(starts + rows)[is_final]] = pending[is_final] & ID_MASK
        n_committed = np.max(is_final * (rows + 1), axis=0)
        unfinished = starts + n_committed < ends
        n_dropped = n_committed[unfinished].min(initial=len(pending))
        window.keep(unfinished)
        pending = pending[n_dropped:, unfinished]
        starts = starts[unfinished] + n_dropped
        ends = ends[unfinished]
    return piece_ids


def encode(docs: DataFrame, model: PieceModel) -> DataFrame:
    """Add each text's piece ``ids``, and a ``lossless`` flag for whether they round-trip exactly.

    A null text gets null ids and an empty text an empty array; both are ``lossless``. An
    out-of-vocabulary character falls back to byte pieces. So does a literal space marker, which the
    library would convert to a space, and user-defined symbols get no precedence. Ties between paths
    go to the one with the shorter last piece. Rows are encoded independently and in full, so
    duplicate rows are preserved. Existing output columns are overwritten.
    """

    def encode_batch(texts: pa.Array) -> pa.Array:
        ids = model.encode(texts)
        lossless = pc.equal(model.decode(ids), texts.cast(pa.binary())).fill_null(True)
        return pa.StructArray.from_arrays([ids, lossless], ["ids", "lossless"])

    text = F.col("text").cast("string")
    schema = "ids array<int>, lossless boolean"
    return with_struct_fields(
        docs, map_texts(text, schema, encode_batch, TOKENIZE_CHUNK_BYTES)
    )


def decode(df: DataFrame, model: PieceModel) -> DataFrame:
    """Decode each row's ``ids`` into ``text``, overwriting it if present; null ids give null text.

    Control ids decode to an empty string. Null or out-of-range ids and invalid UTF-8 become U+FFFD.
    """

    @F.arrow_udf("binary")
    def decode_batch(ids: pa.Array) -> pa.Array:
        return model.decode(ids)

    return df.withColumn("text", F.make_valid_utf8(decode_batch("ids").cast("string")))
