"""Encode and decode text with a SentencePiece byte-pair encoding (BPE) model.

A sequence of pieces is the encoding of its text if and only if every adjacent pair, encoded in isolation, yields
the same two pieces. Each prefix of a text therefore has exactly one possible last piece: the one that ends there
and is compatible with the last piece of the preceding prefix. The encoder fills a dynamic programming table of
last pieces from left to right, then backtracks through it to recover the ids.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterable
from functools import cached_property
from itertools import groupby, pairwise

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, array_compact, coalesce, col
from sentencepiece import SentencePieceProcessor

from threadlens.llm.tasks import (
    Columns,
    byte_view,
    select_ids_and_texts,
    to_list_array,
    map_slices,
    broadcast_with_code,
)
from threadlens.llm.word_memo import MEMO_SLICE_SIZE, WordMemo, split_at_boundaries

_SPACE_MARK = "▁"
_PAIR_CACHE_SIZE = 1 << 18
_ESCAPED_BYTE = re.compile("[\udc80-\udcff]")

# Detects unsupported models: any other normalization, whitespace handling or model type encodes this differently.
_PROBE_TEXT = "  Unbelievably ﬁne\u00a0Ａ  tokenization,\te\u0301 12345 \U000e0041\n "


def encode_texts(
    docs: DataFrame, model_path: str, with_decoded: bool = False
) -> DataFrame:
    """Return `doc_id` and the piece `ids` (no BOS or EOS) per row, plus the `decoded` text if `with_decoded` is set.

    Null and empty texts produce no ids, and texts are never truncated. Pieces with equal scores merge left to
    right. Rows are processed independently, so null or duplicate document ids pass through and empty input
    produces empty output. No shuffle is required.
    """
    codec = broadcast_with_code(docs.sparkSession, PieceCodec(model_path))

    def encode_batch(batch: pa.RecordBatch) -> Columns:
        ids = codec.value.encode(batch["text"])
        return (
            (batch["doc_id"], ids, codec.value.decode(ids))
            if with_decoded
            else (batch["doc_id"], ids)
        )

    schema = "doc_id long, ids array<int>" + (
        ", decoded string" if with_decoded else ""
    )
    return map_slices(select_ids_and_texts(docs), encode_batch, schema, MEMO_SLICE_SIZE)


def decode_ids(encoded: DataFrame, model_path: str) -> DataFrame:
    """Return `doc_id` and the `text` decoded from each row's `ids`.

    Null arrays, null ids and control ids produce no text. Invalid UTF-8 bytes become replacement characters,
    and an out-of-vocabulary id raises an error.
    """
    codec = broadcast_with_code(encoded.sparkSession, PieceCodec(model_path))
    ids = coalesce(array_compact("ids"), array()).cast("array<int>").alias("ids")

    def decode_batch(batch: pa.RecordBatch) -> Columns:
        return batch["doc_id"], codec.value.decode(batch["ids"])

    return map_slices(
        encoded.select(col("doc_id").cast("long"), ids),
        decode_batch,
        "doc_id long, text string",
    )


class PrefixTable:
    """Splits words into the same pieces as applying BPE merges in descending score order."""

    def __init__(self, scores: dict[str, float]):
        self._scores = scores
        self._histories: dict[str, list[tuple[float, str, str]]] = {}
        self._verdicts: dict[tuple[str, str], bool] = {}

    @cached_property
    def _automaton(self) -> ahocorasick.Automaton:
        automaton = ahocorasick.Automaton()
        for piece in self._scores:
            if len(piece) > 1:
                automaton.add_word(piece, piece)
        automaton.make_automaton()
        return automaton

    def split(self, word: str) -> list[str]:
        """Split `word` into pieces. An out-of-vocabulary character is returned as its own piece."""
        # Each prefix's last piece defaults to its last character unless a longer piece is compatible.
        last_pieces = ["", *word]
        pair_cache, resolved_position = self._verdicts, -1
        for position, piece in self._automaton.iter(word):
            if position != resolved_position:
                pair = last_pieces[position + 1 - len(piece)], piece
                is_compatible = pair_cache.get(pair)
                if is_compatible is None:
                    is_compatible = self._judge(pair)
                if is_compatible:
                    last_pieces[position + 1], resolved_position = piece, position
        pieces, end = [], len(word)
        while end:
            pieces.append(last_pieces[end])
            end -= len(last_pieces[end])
        return pieces[::-1]

    def _judge(self, pair: tuple[str, str]) -> bool:
        if len(self._verdicts) >= _PAIR_CACHE_SIZE:
            self._verdicts.clear()
        left, right = pair
        is_reachable = self._history(right)[-1][1] == right
        is_compatible = self._verdicts[pair] = is_reachable and (
            not left or self._stay_apart(left, right)
        )
        return is_compatible

    def _stay_apart(self, left: str, right: str) -> bool:
        """Replay the merges of both pieces and check that no merge across their boundary takes priority."""
        left_steps = iter(self._history(left))
        right_steps = iter(self._history(right))
        (left_score, _, left_symbol), (right_score, right_symbol, _) = next(
            left_steps
        ), next(right_steps)
        while True:
            boundary_score = self._scores.get(left_symbol + right_symbol, -math.inf)
            if boundary_score > left_score and boundary_score >= right_score:
                return False
            if left_score == right_score == -math.inf:
                return True
            if left_score >= right_score:
                left_score, _, left_symbol = next(left_steps)
            else:
                right_score, right_symbol, _ = next(right_steps)

    def _history(self, piece: str) -> list[tuple[float, str, str]]:
        """Return (next merge score, first symbol, last symbol) for each step of merging the piece's characters."""
        if piece not in self._histories:
            symbols, steps = list(piece), []
            while True:
                scores = [
                    self._scores.get(left + right, -math.inf)
                    for left, right in pairwise(symbols)
                ]
                best_score = max(scores, default=-math.inf)
                steps.append((best_score, symbols[0], symbols[-1]))
                if best_score == -math.inf:
                    break
                merge_index = scores.index(best_score)
                symbols[merge_index : merge_index + 2] = [
                    symbols[merge_index] + symbols[merge_index + 1]
                ]
            self._histories[piece] = steps
        return self._histories[piece]


class PieceCodec:
    """Encoder and decoder for a SentencePiece BPE model.

    The model must have byte fallback and apply no normalization beyond a leading space. Other models are rejected.
    """

    def __init__(self, model_path: str):
        model = SentencePieceProcessor(model_file=model_path)
        self._ids: dict[str, list[int]] = {}
        self._byte_ids: dict[int, int] = {}
        surface_forms = []
        for piece_id in range(len(model)):
            piece = model.id_to_piece(piece_id).replace(_SPACE_MARK, " ")
            if model.is_byte(piece_id):
                surface_forms.append(
                    bytes.fromhex(piece.removeprefix("<0x").removesuffix(">"))
                )
                self._byte_ids[surface_forms[-1][0]] = piece_id
            elif model.is_control(piece_id) or model.is_unknown(piece_id):
                surface_forms.append(model.decode([piece_id]).encode())
            else:
                surface_forms.append(piece.encode())
                self._ids[piece] = [piece_id]
        self._surfaces = pa.array(surface_forms, pa.large_binary())
        self._is_control = np.array(
            [model.is_control(piece_id) for piece_id in range(len(model))]
        )
        self._opens_word = {
            piece_id
            for piece, (piece_id,) in self._ids.items()
            if piece.startswith(" ")
        }
        scores = {
            piece: model.get_score(piece_id) for piece, (piece_id,) in self._ids.items()
        }
        self._table = PrefixTable(scores)
        self._memo = WordMemo(pa.list_(pa.int32()))
        self._seams = _find_split_boundaries(scores)
        if len(self._byte_ids) < 256:
            raise ValueError(f"{model_path} has no byte fallback")
        if self.encode(pa.array([_PROBE_TEXT])).to_pylist() != [
            model.encode(_PROBE_TEXT)
        ]:
            raise ValueError(f"{model_path} is not a BPE model, or it normalizes text")

    def encode(self, texts: pa.Array) -> pa.ListArray:
        texts = pc.replace_substring(texts.cast(pa.string()), _SPACE_MARK, " ")
        texts = pc.if_else(
            pc.equal(texts, ""), "", pc.binary_join_element_wise("", texts, " ")
        )
        words, offsets = split_at_boundaries(texts, self._seams)
        ids_by_word = self._memo.values(words, self._encode_word)
        return to_list_array(
            ids_by_word.values, ids_by_word.offsets.to_numpy()[offsets]
        )

    def _encode_word(self, word: str) -> list[int]:
        return [
            piece_id
            for piece in self._table.split(word)
            for piece_id in self._ids.get(piece) or self._spell(piece)
        ]

    def _spell(self, character: str) -> list[int]:
        return [self._byte_ids[byte] for byte in character.encode()]

    def decode(self, id_lists: pa.ListArray) -> list[str]:
        ids = id_lists.values.to_numpy()
        return [
            self._decode_one(ids[start:end])
            for start, end in pairwise(id_lists.offsets.to_pylist())
        ]

    def _decode_one(self, ids: np.ndarray) -> str:
        control_mask = self._is_control[ids]
        runs = [ids]
        if control_mask.any():
            runs = [
                list(run)
                for is_control, run in groupby(ids, self._is_control.__getitem__)
                if not is_control
            ]
        text = "".join(
            _decode_utf8(byte_view(self._surfaces.take(run))[0].tobytes())
            for run in runs
        )
        return text[1:] if text and runs[0][0] in self._opens_word else text


def _find_split_boundaries(pieces: Iterable[str]) -> np.ndarray:
    """Return a mask of safe split points: the byte pairs that never occur inside a piece or a UTF-8 character."""
    boundaries = np.ones((256, 256), bool)
    boundaries[:, 0x80:0xC0] = False
    for piece in pieces:
        for pair in pairwise(piece.encode()):
            boundaries[pair] = False
    return boundaries


def _decode_utf8(data: bytes) -> str:
    """Decode UTF-8, emitting one replacement character per invalid byte."""
    try:
        return data.decode()
    except UnicodeDecodeError:
        return _ESCAPED_BYTE.sub("\ufffd", data.decode(errors="surrogateescape"))
