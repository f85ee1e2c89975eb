"""Byte-level BPE using longest-match backtracking, producing the same ids as standard pairwise merging.

A token sequence is the BPE encoding of its bytes if and only if every adjacent pair is compatible, meaning that the
pair's bytes encode to those same two tokens in isolation. The encoder therefore picks the longest matching token
that is compatible with the previous one, and backtracks to shorter tokens when none is. Each prefix has a unique
encoding, so the search never advances to the same position twice and runs in time linear in the input length.
"""

import math
from collections.abc import Callable
from functools import lru_cache, partial
from itertools import pairwise

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from frostline.llm.expressions import sanitize_text
from frostline.llm.vocabularies import RankFile, splitter
from frostline.llm.word_cache import CachedEncoder
from frostline.llm.workers import build_arrow_udf, offsets_and_bytes

PAIR_CACHE_SIZE = 1 << 18


def encode_texts(docs: DataFrame, vocabulary: RankFile) -> DataFrame:
    """Add ``token_ids``, the encoding of the full ``text`` without special tokens. Requires no shuffle.

    Null or empty text yields an empty array, and there is no length limit. Merges of equal rank apply leftmost first.
    Every row is encoded, including duplicates, and empty input yields no rows. Other columns pass through, but an
    existing ``token_ids`` column is replaced.
    """
    encode_udf = build_arrow_udf(
        docs.sparkSession, partial(_build_batch_encoder, vocabulary), "array<int>"
    )
    return docs.withColumn("token_ids", encode_udf(sanitize_text()))


def decode_tokens(df: DataFrame, vocabulary: RankFile) -> DataFrame:
    """Decode ``token_ids`` to bytes, adding or replacing the ``decoded`` column.

    A null or empty array yields empty bytes. A null or out-of-vocabulary id decodes to the bytes of U+FFFD.
    """
    decode_udf = build_arrow_udf(
        df.sparkSession, lambda: Decoder(vocabulary.ranks()), "binary"
    )
    return df.withColumn("decoded", decode_udf(F.coalesce("token_ids", F.array())))


def encode_and_decode(docs: DataFrame, vocabulary: RankFile) -> DataFrame:
    """Combine ``encode_texts`` and ``decode_tokens`` for round-trip checks, using one Python worker per task."""

    def build_round_trip() -> Callable[[pa.Array], pa.Array]:
        encode = _build_batch_encoder(vocabulary)
        decode = Decoder(vocabulary.ranks())

        def round_trip(texts: pa.Array) -> pa.Array:
            ids = encode(texts)
            return pa.StructArray.from_arrays(
                [ids, decode(ids)], ["token_ids", "decoded"]
            )

        return round_trip

    round_trip_udf = build_arrow_udf(
        docs.sparkSession,
        build_round_trip,
        "struct<token_ids: array<int>, decoded: binary>",
    )
    columns = {name: F.col("token_ids")[name] for name in ("token_ids", "decoded")}
    return docs.withColumn("token_ids", round_trip_udf(sanitize_text())).withColumns(
        columns
    )


def _build_batch_encoder(vocabulary: RankFile) -> CachedEncoder:
    return CachedEncoder(BacktrackingEncoder(vocabulary.ranks()).encode)


class BacktrackingEncoder:
    """Encodes a single text. Bytes are represented as Latin-1 characters because the automaton matches strings."""

    def __init__(self, ranks: dict[bytes, int]):
        if any(bytes([byte]) not in ranks for byte in range(256)):
            raise ValueError(
                "a byte-level vocabulary needs a token for each of the 256 bytes"
            )
        self._ranks = {token.decode("latin-1"): rank for token, rank in ranks.items()}
        self._split = splitter()
        self._compatible = lru_cache(PAIR_CACHE_SIZE)(self._stay_apart)
        self._automaton = ahocorasick.Automaton()
        for token in self._ranks:
            self._automaton.add_word(token, (token, len(token) - 1))
        self._automaton.make_automaton()
        self._next_shorter = {
            token: next(
                (
                    token[:end]
                    for end in range(len(token) - 1, 0, -1)
                    if token[:end] in self._ranks
                ),
                None,
            )
            for token in self._ranks
        }

    def encode(self, text: str) -> list[int]:
        pieces = [piece.encode().decode("latin-1") for piece in self._split(text)]
        return [self._ranks[token] for piece in pieces for token in self._tokens(piece)]

    def _tokens(self, piece: str) -> list[str]:
        if piece in self._ranks:
            return [piece]
        longest_matches = list(piece)
        for end, (token, end_offset) in self._automaton.iter(piece):
            longest_matches[end - end_offset] = token

        is_compatible = self._compatible
        next_shorter = self._next_shorter
        tokens = []
        position = 0
        candidate = longest_matches[0]
        while True:
            if candidate is None:
                position -= len(tokens[-1])
                candidate = next_shorter[tokens.pop()]
            elif tokens and not is_compatible(tokens[-1], candidate):
                candidate = next_shorter[candidate]
            else:
                tokens.append(candidate)
                position += len(candidate)
                if position == len(piece):
                    return tokens
                candidate = longest_matches[position]

    def _stay_apart(self, left: str, right: str) -> bool:
        """Return whether merging the pair's bytes (lowest rank first, leftmost on ties) yields the same two tokens."""
        parts = list(left + right)
        while len(parts) > 1:
            ranks = [
                self._ranks.get(first + second, math.inf)
                for first, second in pairwise(parts)
            ]
            if (min_rank := min(ranks)) == math.inf:
                break
            index = ranks.index(min_rank)
            parts[index : index + 2] = [parts[index] + parts[index + 1]]
        return parts == [left, right]


class Decoder:
    """Decodes a batch of token id lists with a single vectorized lookup in the token table."""

    def __init__(self, ranks: dict[bytes, int]):
        tokens_by_rank = {rank: token for token, rank in ranks.items()}
        self._unknown = max(tokens_by_rank) + 1
        self._table = pa.array(
            [
                tokens_by_rank.get(rank, "�".encode())
                for rank in range(self._unknown + 1)
            ]
        )

    def __call__(self, id_lists: pa.ListArray) -> pa.Array:
        ids = pc.fill_null(id_lists.flatten(), -1).to_numpy()
        byte_offsets, data = offsets_and_bytes(
            self._table.take(np.minimum(ids.astype(np.uint64), self._unknown))
        )
        list_offsets = id_lists.offsets.to_numpy()
        buffers = [
            None,
            pa.py_buffer(byte_offsets[list_offsets - list_offsets[0]]),
            data,
        ]
        return pa.Array.from_buffers(pa.large_binary(), len(id_lists), buffers).cast(
            pa.binary()
        )
