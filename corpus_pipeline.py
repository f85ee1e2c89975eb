"""Convert raw documents to token ids: filter, deduplicate, redact, mix and encode.

    spark-submit --conf spark.checkpoint.dir=hdfs:///scratch corpus_pipeline.py TABLES OUTPUT

Every stage takes the session, the previous stage's output and the table directory. All but the last preserve the input
columns. The first stage drops rows with null, empty or very short text, and the second drops duplicates. Each stage
also handles such rows and empty input when run standalone, as documented by its operator.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from frostline.llm import presets
from frostline.llm.byte_bpe import encode_texts
from frostline.llm.pii import PiiDetector
from frostline.llm.tables import read_table
from frostline.llm.vocabularies import token_count
from frostline.session import build_session
from frostline.sources.storage import materialize


def drop_junk(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the documents that pass the quality rules."""
    return presets.quality_rules().keep(docs)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the lowest id in each cluster of SimHash near-duplicates."""
    return presets.NEAR_DEDUP_SIMHASH.deduplicate(docs)


def redact_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace PII with tags such as ``[EMAIL]`` and adjust ``n_chars`` by the change in text length."""
    text_length = F.coalesce(F.length("text"), F.lit(0))
    redacted = PiiDetector(docs).redact(
        docs.withColumn("n_chars", F.col("n_chars") - text_length)
    )
    return redacted.withColumn("n_chars", F.col("n_chars") + text_length)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample and upsample documents to match the target token shares by domain, language and source."""
    return presets.MIXTURE.resample(
        docs, token_count(spark, presets.load_training_vocabulary())
    )


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace ``text`` with its byte-level BPE ``token_ids`` and their count, ``n_tokens``."""
    encoded = encode_texts(docs, presets.load_training_vocabulary())
    return encoded.withColumn("n_tokens", F.size("token_ids").cast("long")).drop("text")


STAGES = [
    ("quality_rules", drop_junk),
    ("simhash_near_dedup", drop_near_duplicates),
    ("pii_redaction", redact_personal_data),
    ("source_mixing", mix_sources),
    ("byte_bpe_encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table, materializing each result to shared storage for the next stage."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("tables", help="folder that holds documents.parquet")
    parser.add_argument("output", help="new folder for the encoded documents")
    args = parser.parse_args()
    run(build_session("corpus-pipeline"), args.tables).write.parquet(args.output)


if __name__ == "__main__":
    main()
