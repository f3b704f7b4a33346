"""Vectorised SentencePiece byte-pair encoding (BPE) and decoding.

Pieces never cross word boundaries, so a batch's distinct words are flattened into one array of
symbols. Each round finds every word's best-ranked pair with a segmented minimum, applies all merges at
once, and drops finished words from the array. The sentencepiece library is only used when loading
the model file.
"""

from __future__ import annotations

import heapq
import re
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from changetide.llm.batches import (
    code_points,
    filter_segments,
    to_list_array,
    slice_by_size,
    to_string_array,
    utf8_bytes,
    sanitize_text,
)
from changetide.llm.frames import temp_column_name

_WORD_BOUNDARY_MARKER = "▁"
_NO_PAIR = 2**30
# Each round merges one pair per word. Words with more pairs than this use a heap to avoid stalling the batch.
_MAX_ROUNDS = 256
_PROBE_TEXT = "  Two  spaces,\ta tab, ﬁ Ａ é 123 \U0001f9ff\x00\r\n "


class PieceModel:
    """Lookup tables for a SentencePiece model. Only BPE with byte fallback and no normalisation is accepted."""

    def __init__(self, path: str):
        processor = sentencepiece.SentencePieceProcessor(model_file=path)
        ids = list(range(processor.get_piece_size()))
        self.size = len(ids)
        self.unknown = processor.unk_id()
        self.is_control = np.array(processor.is_control(ids))
        self.byte_ids = np.array(
            processor.piece_to_id([f"<0x{byte:02X}>" for byte in range(256)]), np.int32
        )
        special_ids = {
            self.unknown,
            *self.byte_ids.tolist(),
            *np.flatnonzero(self.is_control).tolist(),
        }
        vocab = {
            processor.id_to_piece(id_).replace(_WORD_BOUNDARY_MARKER, " "): id_
            for id_ in ids
            if id_ not in special_ids
        }
        self._index_symbols(vocab)
        self._index_pairs(
            vocab,
            np.unique(-np.array(processor.get_score(ids)), return_inverse=True)[1],
        )
        self._index_surfaces(vocab, processor.decode([self.unknown]))
        spans_words = any(" " in piece.lstrip(" ") for piece in vocab)
        if spans_words or self.encode(
            pa.array([_PROBE_TEXT])
        ).to_pylist() != processor.encode([_PROBE_TEXT]):
            raise ValueError(
                f"{path} is not a BPE model with byte fallback and without normalisation"
            )

    def _index_symbols(self, vocab: dict[str, int]) -> None:
        codepoint_to_id = {
            ord(piece): id_ for piece, id_ in vocab.items() if len(piece) == 1
        }
        self.symbol_of = np.full(max(codepoint_to_id) + 2, self.unknown, np.int32)
        self.symbol_of[list(codepoint_to_id)] = list(codepoint_to_id.values())

    def _index_pairs(self, vocab: dict[str, int], ranks: np.ndarray) -> None:
        """Build the merge table, sorted by pair key. The last entry is a sentinel for unmergeable pairs."""
        pairs = sorted(
            (vocab[piece[:split]] * self.size + vocab[piece[split:]], ranks[id_], id_)
            for piece, id_ in vocab.items()
            for split in range(1, len(piece))
            if piece[:split] in vocab and piece[split:] in vocab
        )
        table = np.array([*pairs, (self.size**2, _NO_PAIR, self.unknown)], np.int64)
        self.pair_keys, self.pair_ranks, self.pair_results = np.ascontiguousarray(
            table.T
        )

    def _index_surfaces(self, vocab: dict[str, int], unknown_surface: str) -> None:
        """Build the id-to-bytes table. Entry `id + size` is the text-initial form, without the prefix space."""
        regular_forms = [b""] * self.size
        initial_forms = [b""] * self.size
        for piece, id_ in vocab.items():
            regular_forms[id_], initial_forms[id_] = (
                piece.encode(),
                piece.removeprefix(" ").encode(),
            )
        for byte, id_ in enumerate(self.byte_ids):
            regular_forms[id_] = initial_forms[id_] = bytes([byte])
        regular_forms[self.unknown] = initial_forms[self.unknown] = (
            unknown_surface.encode()
        )
        self.surfaces = pa.array(regular_forms + initial_forms, pa.binary())

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Encode each text as token ids, without BOS or EOS tokens."""
        prefixes = pc.if_else(pc.equal(texts, ""), "", " ")
        prefixed = pc.binary_join_element_wise(
            prefixes, pc.replace_substring(texts, _WORD_BOUNDARY_MARKER, " "), ""
        )
        data, offsets = utf8_bytes(prefixed)
        is_word_start = np.zeros(len(data) + 1, bool)
        is_word_start[1:-1] = (data[1:] == ord(" ")) & (data[:-1] != ord(" "))
        is_word_start[offsets] = True
        word_offsets = np.flatnonzero(is_word_start)
        words = to_string_array(data, word_offsets).dictionary_encode()
        encoded = self._encode_words(words.dictionary).take(words.indices)
        return to_list_array(
            encoded.values,
            encoded.offsets.to_numpy()[np.searchsorted(word_offsets, offsets)],
        )

    def decode(self, id_lists: pa.ListArray) -> pa.Array:
        """Decode each list of token ids. Control tokens are dropped, and each invalid UTF-8 byte becomes U+FFFD."""
        ids = id_lists.flatten().to_numpy()
        offsets = id_lists.offsets.to_numpy()
        if len(ids) and not 0 <= ids.min() <= ids.max() < self.size:
            raise ValueError(f"ids must be from 0 to {self.size - 1}")
        ids, offsets = filter_segments(ids, offsets - offsets[0], ~self.is_control[ids])
        ids[offsets[:-1][np.diff(offsets) > 0]] += self.size
        data, piece_offsets = utf8_bytes(self.surfaces.take(ids))
        raw = to_string_array(data, piece_offsets[offsets]).view(pa.binary())
        try:
            return raw.cast(pa.string())
        except pa.ArrowInvalid:
            escaped = [
                text.decode(errors="surrogateescape") for text in raw.to_pylist()
            ]
            return pa.array([re.sub("[\udc80-\udcff]", "�", text) for text in escaped])

    def _encode_words(self, words: pa.Array) -> pa.ListArray:
        """Encode words with byte fallback. A piece's id is stored at its first byte; its other bytes are masked."""
        data, byte_offsets = utf8_bytes(words)
        codepoints, offsets = code_points(words)
        symbols = self.symbol_of.take(codepoints, mode="clip")
        first_bytes = np.flatnonzero(data & 0xC0 != 0x80)
        is_known = symbols != self.unknown
        ids = np.where(
            np.repeat(is_known, np.diff(first_bytes, append=len(data))),
            -1,
            self.byte_ids[data],
        )
        ids[first_bytes[is_known]] = self._merge(symbols, offsets)[is_known]
        return to_list_array(*filter_segments(ids, byte_offsets, ids >= 0))

    def _merge(self, symbols: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Apply BPE merges and return the id of the piece starting at each symbol position, or -1 if none."""
        pieces = symbols.copy()
        positions = np.arange(len(symbols))
        is_word_end = np.zeros(len(symbols), bool)
        is_word_end[offsets[1:] - 1] = True
        pairs = self._find_pairs(symbols, np.roll(symbols, -1), is_word_end)
        mergeable_counts = np.add.reduceat(
            self.pair_ranks[pairs] < _NO_PAIR, offsets[:-1]
        )
        for word_idx in np.flatnonzero(mergeable_counts > _MAX_ROUNDS):
            span = slice(offsets[word_idx], offsets[word_idx + 1])
            pieces[span], pairs[span] = self._merge_by_heap(symbols[span].tolist()), -1
        lengths = np.diff(offsets)
        while len(positions):
            ends = np.cumsum(lengths)
            # Pack the index into the low bits so that ties in rank resolve to the leftmost pair.
            best = np.minimum.reduceat(
                self.pair_ranks[pairs] << 32 | np.arange(len(positions)), ends - lengths
            )
            has_merge = best >> 32 < _NO_PAIR
            left = best[has_merge] & 0xFFFFFFFF
            pieces[positions[left]], pieces[positions[left + 1]] = (
                self.pair_results[pairs[left]],
                -1,
            )
            is_word_end[left] = is_word_end[left + 1]
            keep_mask = np.repeat(has_merge, lengths)
            stale_mask = np.zeros(len(positions), bool)
            keep_mask[left + 1], stale_mask[left], stale_mask[left - 1] = (
                False,
                True,
                True,
            )
            positions = positions[keep_mask]
            pairs = pairs[keep_mask]
            is_word_end = is_word_end[keep_mask]
            lengths = lengths[has_merge] - 1
            stale_idx = np.flatnonzero(stale_mask[keep_mask])
            next_pieces = pieces[positions.take(stale_idx + 1, mode="clip")]
            pairs[stale_idx] = self._find_pairs(
                pieces[positions[stale_idx]], next_pieces, is_word_end[stale_idx]
            )
        return pieces

    def _find_pairs(
        self, left: np.ndarray, right: np.ndarray, is_word_end: np.ndarray
    ) -> np.ndarray:
        keys = left.astype(np.int64) * self.size + right
        indices = np.searchsorted(self.pair_keys, keys)
        return np.where((self.pair_keys[indices] == keys) & ~is_word_end, indices, -1)

    def _merge_by_heap(self, pieces: list[int]) -> list[int]:
        """Merge a single long word using a heap, applying the same merges in the same order as `_merge`."""
        end, heap = len(pieces), []
        prev_pos = list(range(-1, end))
        next_pos = list(range(1, end + 1))

        def push_candidate(left: int) -> None:
            if left >= 0 and next_pos[left] < end:
                key = pieces[left] * self.size + pieces[next_pos[left]]
                pair_idx = self.pair_keys.searchsorted(key)
                if self.pair_keys[pair_idx] == key:
                    heapq.heappush(
                        heap,
                        (
                            int(self.pair_ranks[pair_idx]),
                            left,
                            key,
                            int(self.pair_results[pair_idx]),
                        ),
                    )

        for pos in range(end):
            push_candidate(pos)
        while heap:
            _, left, key, merged_id = heapq.heappop(heap)
            right = next_pos[left]
            if (
                pieces[left] >= 0
                and right < end
                and key == pieces[left] * self.size + pieces[right]
            ):
                pieces[left], pieces[right] = merged_id, -1
                next_pos[left], prev_pos[next_pos[right]] = next_pos[right], left
                push_candidate(prev_pos[left])
                push_candidate(left)
        return pieces


def encode_documents(
    docs: DataFrame, model: PieceModel, decode: bool = False
) -> DataFrame:
    """Replace `text` with its token `ids`. If `decode` is set, also add the round-tripped text as `decoded`.

    All rows are preserved, including duplicates. Text is not truncated; null or empty text yields an empty array.
    """

    def encode_batch(texts: pa.Array) -> list[pa.Array]:
        ids = model.encode(texts.cast(pa.string()))
        return [ids, model.decode(ids).cast(texts.type)] if decode else [ids]

    result_ddl = "ids array<int>, decoded string" if decode else "ids array<int>"
    return _map_column_in_slices(
        docs, "text", sanitize_text("text"), pc.binary_length, encode_batch, result_ddl
    )


def decode_documents(encoded: DataFrame, model: PieceModel) -> DataFrame:
    """Replace `ids` with the decoded `text`. Null arrays and ids decode as empty; an out-of-range id fails the job."""
    ids = F.array_compact(F.coalesce(F.col("ids").cast("array<int>"), F.array()))
    return _map_column_in_slices(
        encoded,
        "ids",
        ids,
        pc.list_value_length,
        lambda id_lists: [model.decode(id_lists)],
        "text string",
    )


def _map_column_in_slices(
    df: DataFrame,
    column: str,
    input_expr: Column,
    size_fn: Callable[[pa.Array], pa.Array],
    map_fn: Callable[[pa.Array], list[pa.Array]],
    result_ddl: str,
) -> DataFrame:
    """Replace `column` with the `result_ddl` columns, yielding one batch per slice since they are as large as the input."""
    result_schema = StructType.fromDDL(result_ddl)
    input_df = df.withColumn(temp_column_name(), input_expr).drop(
        column, *result_schema.names
    )
    schema = StructType(input_df.schema.fields[:-1] + result_schema.fields)

    def map_slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice in slice_by_size(size_fn(batch.columns[-1]), 2 << 20):
                *passthrough_cols, values = batch[row_slice].columns
                yield pa.RecordBatch.from_arrays(
                    [*passthrough_cols, *map_fn(values)], schema.names
                )

    # Use positional column names because `mapInArrow` would parse a name such as "a.b" as a nested field.
    return input_df.toDF(*[f"c{i}" for i in range(len(input_df.columns))]).mapInArrow(
        map_slices, schema
    )
