import math
import zlib
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from frostline.llm import presets
from frostline.llm.elias_fano import EliasFano
from frostline.llm.files import new_file
from frostline.llm.queries import token_file_round_trip
from frostline.llm.token_files import (
    TokenShard,
    read_manifest,
    read_token_files,
    write_token_files,
)
from frostline.llm.vocabularies import TokenizerFile
from tests.llm.support import EDGE_CASE_TEXTS, documents, table
from tests.support import create_isolated_session, to_sorted_tuples


def encode_with_reference_tokenizer(vocabulary, texts):
    tokenizer = Tokenizer.from_buffer(vocabulary.content)
    tokenizer.encode_special_tokens = True
    return [
        encoding.ids
        for encoding in tokenizer.encode_batch(texts, add_special_tokens=False)
    ]


def test_round_trip_preserves_all_documents_in_order(spark, corpus, corpus_dir):
    session = create_isolated_session(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": False}
    )
    docs = sorted(corpus, key=lambda doc: doc["doc_id"])
    encoded = [
        [*ids, 2]
        for ids in encode_with_reference_tokenizer(
            presets.load_training_tokenizer(), [doc["text"] or "" for doc in docs]
        )
    ]
    expected = [
        (doc["doc_id"], start, len(ids), zlib.crc32(np.array(ids, "<u4")))
        for doc, ids, start in zip(
            docs, encoded, accumulate(map(len, encoded), initial=0)
        )
    ]
    assert to_sorted_tuples(token_file_round_trip(session, corpus_dir)) == expected


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_batch_encoder_matches_reference_tokenizer(name):
    vocabulary = TokenizerFile.load(name)
    texts = [*EDGE_CASE_TEXTS[1:], " ".join(map(chr, range(0x3000)))]
    assert vocabulary.batch_encoder()(
        pa.array(texts)
    ).to_pylist() == encode_with_reference_tokenizer(vocabulary, texts)


def test_handles_null_duplicate_and_extreme_ids_and_32_bit_tokens(spark, tmp_path):
    doc_ids = [None, None, -(2**63), 4, 4, 2**63 - 1]
    docs_df = table(
        spark,
        "documents",
        [{"doc_id": doc_id, "text": "Hello"} for doc_id in reversed(doc_ids)],
    )
    write_token_files(
        docs_df.withColumn("start", F.lit("mine")),
        f"{tmp_path}/out",
        presets.load_training_tokenizer(),
        70_000,
    )
    token_bytes = np.array([15496, 70_000], "<u4").tobytes()
    expected = [(doc_id, 2 * i, 2, token_bytes) for i, doc_id in enumerate(doc_ids)]
    assert to_sorted_tuples(read_token_files(spark, f"{tmp_path}/out")) == expected


def test_shards_roll_over_and_can_be_read_without_spark(spark, tmp_path):
    session = create_isolated_session(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": 500}
    )
    docs_df = documents(session, [" a" * (i % 7) for i in range(2000)])
    write_token_files(
        docs_df,
        f"{tmp_path}/out",
        presets.load_training_tokenizer(),
        2,
        shard_tokens=3000,
    )
    shards = read_manifest(session, f"{tmp_path}/out").orderBy("start").collect()
    assert [shard.n_docs for shard in shards] == [1000, 1000]
    assert all(shard.index_bytes < shard.n_docs for shard in shards)

    shard_bytes = (tmp_path / "out" / shards[1].file).read_bytes()
    (document,) = (
        TokenShard(pa.BufferReader(shard_bytes), shards[1].start)
        .documents(600, 601)
        .to_pylist()
    )
    assert (document["doc_id"], document["start"]) == (
        1600,
        sum(i % 7 + 1 for i in range(1600)),
    )
    assert np.frombuffer(shard_bytes, "<u2", 7).tolist() == [257] * 6 + [2]
    with pytest.raises(ValueError):
        TokenShard(pa.BufferReader(shard_bytes[2:]))


def test_file_writes_are_atomic_and_idempotent(tmp_path):
    with pytest.raises(RuntimeError), new_file(f"{tmp_path}/shard") as stream:
        stream.write(b"half")
        raise RuntimeError("executor lost")
    assert not (tmp_path / "shard").exists()
    for _ in range(2):
        with new_file(f"file:{tmp_path}/shard") as stream:
            stream.write(b"whole")
    assert [path.read_bytes() for path in tmp_path.glob("[!_]*")] == [b"whole"]


@settings(deadline=None)
@given(st.integers(0, 1200), st.integers(0, 64), st.data())
def test_elias_fano_select_returns_requested_range(count, bits, data):
    values = np.sort(
        np.random.default_rng(count).integers(0, 2**bits, count, dtype=np.uint64)
    )
    start = data.draw(st.integers(0, count))
    stop = data.draw(st.integers(start, count))
    sequence = EliasFano.from_bytes(EliasFano.encode(values).to_bytes())
    assert sequence.select(start, stop).tolist() == values[start:stop].tolist()


def test_elias_fano_encoded_size_is_near_optimal():
    end_offsets = np.random.default_rng(0).integers(1, 3000, 100_000).cumsum()
    assert (
        8 * len(EliasFano.encode(end_offsets).to_bytes()) / len(end_offsets)
        < math.log2(end_offsets[-1] / len(end_offsets)) + 2.2
    )
