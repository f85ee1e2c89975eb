import random
import sys

import pyarrow as pa
import pytest
import regex
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from frostline.llm import presets
from frostline.llm.byte_bpe import BacktrackingEncoder, decode_tokens, encode_texts
from frostline.llm.queries import bpe_round_trip
from frostline.llm.vocabularies import SPLIT_PATTERN, RankFile
from frostline.llm.word_cache import CachedEncoder
from tests.llm.support import EDGE_CASE_TEXTS, by_id, sha256, table
from tests.support import plan_of, to_sorted_tuples

EDGE_CASE_TEXT_STRATEGY = st.text(
    alphabet="ast' \n\r\t\x1c\x85  　.,!-1é’日😀", max_size=24
)


@pytest.fixture(
    scope="module", params=["byte_bpe_50k.tiktoken", "byte_bpe_multi_50k.tiktoken"]
)
def encoders(request):
    vocabulary = RankFile.load(request.param)
    return (
        CachedEncoder(BacktrackingEncoder(vocabulary.ranks()).encode, capacity=50),
        vocabulary.encoder(),
    )


def test_token_ids_match_tiktoken_and_round_trip(spark, corpus, corpus_dir):
    rows = by_id(bpe_round_trip(spark, corpus_dir))
    encode = presets.load_training_vocabulary().encoder()
    assert len(rows) == len(corpus)
    for doc in corpus:
        text = doc["text"] or ""
        ids = encode(text)
        assert list(rows[doc["doc_id"]].values())[1:] == [
            len(ids),
            sha256(" ".join(map(str, ids))),
            sha256(text),
        ]


@settings(max_examples=400, deadline=None)
@given(st.lists(EDGE_CASE_TEXT_STRATEGY, min_size=2, max_size=6))
def test_splitting_batch_into_words_preserves_token_ids(encoders, texts):
    encode, reference_encode = encoders
    assert encode(pa.array(texts)[1:]).to_pylist() == [
        reference_encode(text) for text in texts[1:]
    ]


def test_edge_case_texts_match_tiktoken(encoders):
    encode, reference_encode = encoders
    assert encode(pa.array(EDGE_CASE_TEXTS[1:])).to_pylist() == [
        reference_encode(text) for text in EDGE_CASE_TEXTS[1:]
    ]


def test_pretokenization_matches_tiktoken_at_unicode_range_boundaries(encoders):
    encode, reference_encode = encoders
    runs = regex.findall(
        r"\p{L}+|\p{N}+|\s", "".join(map(chr, range(sys.maxunicode + 1)))
    )
    texts = [
        f"a{char}'s {char}1 \n\n{char}'t" for run in runs for char in (run[0], run[-1])
    ]
    assert encode(pa.array(texts)).to_pylist() == [
        reference_encode(text) for text in texts
    ]


def test_long_whitespace_run_matches_tiktoken(encoders):
    encode, reference_encode = encoders
    text = "it's far" + "\n" * 1_000_100 + " apart"
    assert encode(pa.array([text])).to_pylist() == [reference_encode(text)]


@pytest.mark.parametrize("seed", range(20))
def test_random_merge_ranks_match_tiktoken(seed):
    rng = random.Random(seed)
    merged_tokens = dict.fromkeys(
        bytes(rng.choices(b"ab", k=rng.randint(2, 5))) for _ in range(25)
    )
    ranks = {
        token: rank
        for rank, token in enumerate(
            [bytes([byte]) for byte in range(256)] + list(merged_tokens)
        )
    }
    reference_encoder = tiktoken.Encoding(
        "small", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    encoder = BacktrackingEncoder(ranks)
    for _ in range(200):
        text = "".join(rng.choices("ab", k=rng.randrange(30)))
        assert encoder.encode(text) == reference_encoder.encode_ordinary(text)


def test_encoding_cost_is_linear_in_piece_length():
    encoder = BacktrackingEncoder(presets.load_training_vocabulary().ranks())
    rng = random.Random(0)

    def count_comparisons(length):
        encoder._compatible.cache_clear()
        encoder.encode("".join(rng.choices("etaoin", k=length)))
        return sum(encoder._compatible.cache_info()[:2])

    assert count_comparisons(100_000) < 11 * count_comparisons(10_000)


def test_encode_preserves_duplicates_and_extra_columns_without_shuffle(spark):
    docs = table(spark, "documents", [{"text": "Hello"}] * 2).withColumns(
        {"token_ids": F.lit(0), "ids": F.lit(1)}
    )
    encoded_df = encode_texts(docs, presets.load_training_vocabulary())
    assert (
        to_sorted_tuples(encoded_df, "doc_id", "ids", "token_ids")
        == [(None, 1, [15496])] * 2
    )
    assert "Exchange" not in plan_of(encoded_df)


def test_unknown_ids_decode_to_replacement_character(spark):
    df = spark.createDataFrame(
        [(0, None), (1, []), (2, [15496, -1, None, 99_999])],
        "id int, token_ids array<int>",
    )
    decoded = to_sorted_tuples(
        decode_tokens(df.coalesce(1), presets.load_training_vocabulary()),
        "id",
        "decoded",
    )
    assert decoded == [(0, b""), (1, b""), (2, "Hello���".encode())]
