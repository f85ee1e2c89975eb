"""Loaders and encoders for published tokenizer vocabularies."""

import base64
import json
import os
import string
from collections.abc import Callable, Sequence
from dataclasses import dataclass, field
from functools import cache
from itertools import accumulate, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import regex
import sentencepiece
import tiktoken
from pyspark.sql import Column, SparkSession
from tokenizers import Tokenizer

from frostline.llm.expressions import sanitize_text
from frostline.llm.word_cache import CachedEncoder
from frostline.llm.workers import build_arrow_udf

# Pre-tokenization pattern for the rank files. A token never spans two matches.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

MAX_VOCABULARY_BYTES = 64 << 20

# tiktoken's regex stack overflows on a run of a million whitespace characters, so it only splits much shorter texts.
_MAX_SAFE_SPLIT_LENGTH = 500_000

# All Unicode letters and numbers are in the first four planes.
_END_OF_LETTERS = 0x40000

# Byte-level tokenizer files map the space and non-printable Latin-1 bytes to code points starting at 256.
_INVISIBLE_BYTES = [
    byte for byte in range(256) if byte == 0x20 or not chr(byte).isprintable()
]
_BYTE_SYMBOLS = {byte: 256 + index for index, byte in enumerate(_INVISIBLE_BYTES)}


@dataclass(frozen=True)
class Vocabulary:
    """The contents of a vocabulary file. They are broadcast, so executors do not need a local copy."""

    content: bytes = field(repr=False)

    @classmethod
    def load(cls, name: str, folder: str | None = None):
        """Load a vocabulary file from ``folder``, which defaults to the ``TOKENIZER_DIR`` environment variable."""
        path = Path(folder or os.environ.get("TOKENIZER_DIR", ""), name)
        if not path.is_file():
            raise FileNotFoundError(
                f"no vocabulary at {path}; name its folder or set TOKENIZER_DIR"
            )
        if path.stat().st_size > MAX_VOCABULARY_BYTES:
            raise ValueError(f"{path} is too large to be a vocabulary")
        return cls(path.read_bytes())


class RankFile(Vocabulary):
    """A byte-level BPE vocabulary in tiktoken format: one base64-encoded token and its rank per line."""

    def ranks(self) -> dict[bytes, int]:
        fields = self.content.split()
        return dict(
            zip(map(base64.b64decode, fields[::2]), map(int, fields[1::2]), strict=True)
        )

    def encoder(self) -> Callable[[str], Sequence[int]]:
        """Return a function that encodes text of any length with tiktoken."""
        get_encoder = cache(self._library)
        get_splitter = cache(splitter)

        def encode(text: str) -> list[int]:
            if len(text) <= _MAX_SAFE_SPLIT_LENGTH:
                return get_encoder(SPLIT_PATTERN)(text)
            return [
                token
                for pretoken in get_splitter()(text)
                for token in get_encoder("(?s).+")(pretoken)
            ]

        return encode

    def _library(self, pattern: str) -> Callable[[str], list[int]]:
        encoding = tiktoken.Encoding(
            "ranks", pat_str=pattern, mergeable_ranks=self.ranks(), special_tokens={}
        )
        return encoding.encode_ordinary


class PieceModel(Vocabulary):
    """A SentencePiece model."""

    def encoder(self) -> Callable[[str], Sequence[int]]:
        """Return an encoder that omits SentencePiece's prefix space by prepending a newline and dropping its tokens."""
        encode = sentencepiece.SentencePieceProcessor(model_proto=self.content).encode
        prefix_length = len(encode("\n"))
        return lambda text: encode("\n" + text)[prefix_length:]

    def fallback_mask(self) -> np.ndarray:
        """Return a boolean mask of the unknown and byte-fallback token IDs, excluding whitespace bytes."""
        model = sentencepiece.SentencePieceProcessor(model_proto=self.content)
        mask = np.array(
            [
                model.is_unknown(piece) or model.is_byte(piece)
                for piece in range(model.vocab_size())
            ]
        )
        whitespace_ids = [
            model.piece_to_id(f"<0x{byte:02X}>") for byte in string.whitespace.encode()
        ]
        mask[[piece for piece in whitespace_ids if model.is_byte(piece)]] = False
        return mask


class TokenizerFile(Vocabulary):
    """A tokenizer serialized by the Hugging Face ``tokenizers`` library."""

    def largest_id(self) -> int:
        return max(Tokenizer.from_buffer(self.content).get_vocab().values())

    def batch_encoder(self) -> Callable[[pa.Array], pa.ListArray]:
        """Return a non-truncating batch encoder that adds no special tokens and treats any in the input as text."""
        # Spark allocates one core per task, but the library defaults to one thread per machine core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer = Tokenizer.from_buffer(self.content)
        tokenizer.encode_special_tokens = True
        tokenizer.no_truncation()
        tokenizer.no_padding()
        tokenize = tokenizer.model.tokenize

        def encode(text: str) -> list[int]:
            return tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids

        def encode_word(word: str) -> list[int]:
            # An alphabetic word is already a single pre-token. Passing it directly to the model halves the cost.
            if word.removeprefix(" ").isalpha():
                return [
                    token.id
                    for token in tokenize(
                        word.encode().decode("latin-1").translate(_BYTE_SYMBOLS)
                    )
                ]
            return encode(word)

        if self._splits_by_pattern():
            return CachedEncoder(encode_word)
        return lambda texts: pa.array(
            map(encode, texts.to_pylist()), pa.list_(pa.int32())
        )

    def _splits_by_pattern(self) -> bool:
        """Return whether splitting on ``SPLIT_PATTERN`` is the tokenizer's only preprocessing step."""
        config = json.loads(self.content)
        pre_tokenizer = config["pre_tokenizer"] or {}
        return (
            config["normalizer"] is None
            and all(token["special"] for token in config["added_tokens"])
            and pre_tokenizer.get("type") == "ByteLevel"
            and pre_tokenizer.get("use_regex", True)
            and not pre_tokenizer["add_prefix_space"]
        )


def splitter() -> Callable[[str], list[str]]:
    """Return a function that splits text into the same ``SPLIT_PATTERN`` matches as tiktoken.

    The ``regex`` module may support a newer Unicode version. tiktoken treats newly added letters and numbers as
    symbols, so they are replaced with a placeholder symbol when computing the split offsets.
    """
    find_all = regex.compile(SPLIT_PATTERN).findall
    unsupported_chars = _find_tiktoken_unmatched_chars(r"[\p{L}\p{N}]+")
    placeholders = dict.fromkeys(map(ord, unsupported_chars), "#")

    def split(text: str) -> list[str]:
        if text.isascii() or unsupported_chars.isdisjoint(text):
            return find_all(text)
        offsets = accumulate(
            map(len, find_all(text.translate(placeholders))), initial=0
        )
        return [text[start:end] for start, end in pairwise(offsets)]

    return split


def token_count(
    spark: SparkSession, vocabulary: RankFile, text: Column | str = "text"
) -> Column:
    """Return a column with the token count of each text, or 0 for null text."""

    def build_counter() -> Callable[[pa.Array], pa.Array]:
        encode = CachedEncoder(vocabulary.encoder())
        return lambda texts: encode(texts).value_lengths().cast(pa.int64())

    return build_arrow_udf(spark, build_counter, "bigint")(sanitize_text(text))


def _find_tiktoken_unmatched_chars(pattern: str) -> set[str]:
    """Return the characters that match ``pattern`` in ``regex`` but not in tiktoken, which only encodes matches."""
    characters = "".join(
        regex.findall(pattern, "".join(map(chr, range(_END_OF_LETTERS))))
    )
    byte_ranks = {bytes([byte]): byte for byte in range(256)}
    encoding = tiktoken.Encoding(
        "probe", pat_str=pattern, mergeable_ranks=byte_ranks, special_tokens={}
    )
    return set(characters).difference(
        encoding.decode(encoding.encode_ordinary(" ".join(characters)))
    )
