"""Built-in queries. Each applies one operator to a full table and returns per-row results, hashing large values."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from frostline.llm import presets
from frostline.llm.byte_bpe import encode_and_decode
from frostline.llm.chat_layouts import normalize_turns, collect_turns
from frostline.llm.chat_template import ChatTemplate
from frostline.llm.compression_classifier import fit_classifier
from frostline.llm.pii import PiiDetector
from frostline.llm.pii_labelers import RECOGNIZERS
from frostline.llm.pivot_search import build_index, quantize
from frostline.llm.tables import read_table
from frostline.llm.token_files import read_token_files, write_token_files
from frostline.llm.vocabularies import token_count
from frostline.llm.warc import read_warc, resolve_revisits, write_warc
from frostline.sources.storage import materialize, create_scratch_dir


def quality_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score every document with a compression classifier, holding out 20% of the labels for evaluation."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    docs = read_table(spark, sf_dir, "documents")
    classifier = fit_classifier(
        docs, read_table(spark, sf_dir, "labels").where(~held_out)
    )
    return classifier.classify(docs).select(
        "doc_id", held_out.alias("held_out"), "score", "predicted", "margin"
    )


def formatted_conversations(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Group per-turn rows into conversations and render each as one training text with its loss mask."""
    return (
        ChatTemplate()
        .render(collect_turns(read_table(spark, sf_dir, "conversations")))
        .drop("turns")
    )


def compute_chat_digests(
    records: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Render JSON records (``conv_id``, ``record``), then hash the turns and loss text parsed from the output."""
    formatted = F.col("formatted")
    parsed_df = template.render(normalize_turns(records)).select(
        "conv_id",
        "layout",
        template.parse(formatted).alias("turns"),
        template.loss_text(formatted, F.col("loss_mask")).alias("trained"),
        F.length(formatted).cast("long").alias("formatted_chars"),
    )
    lines = F.transform(
        "turns",
        lambda turn: F.concat(turn["role"], F.lit("\n"), turn["text"], F.lit("\n")),
    )
    return parsed_df.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.array_join(lines, ""), 256).alias("turns_sha256"),
        F.length("trained").cast("long").alias("loss_chars"),
        F.sha2("trained", 256).alias("loss_sha256"),
        "formatted_chars",
        "layout",
    )


def bpe_round_trip(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Encode and decode every document with byte-level BPE, and hash the token ids and decoded text."""
    round_trip_df = encode_and_decode(
        read_table(spark, sf_dir, "documents"), presets.load_training_vocabulary()
    )
    return round_trip_df.select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(" ", F.col("token_ids").cast("array<string>")), 256).alias(
            "ids_sha256"
        ),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def nearest_vectors(
    spark: SparkSession, sf_dir: str, k: int = 20, query_every: int = 20
) -> DataFrame:
    """Find the top ``k`` other embeddings by quantized inner product for each id divisible by ``query_every``."""
    vectors = read_table(spark, sf_dir, "embeddings").select(
        "vec_id", quantize("embedding", 64).alias("vector")
    )
    return build_index(vectors).search(
        vectors.where(F.col("vec_id") % query_every == 0), k
    )


def warc_round_trip(
    spark: SparkSession, sf_dir: str, keep_in: str | None = None
) -> DataFrame:
    """Write all pages to WARC files, read them back, and return each page's record metadata."""
    output_dir = keep_in or f"{create_scratch_dir(spark, 'warc')}/archives"
    write_warc(read_table(spark, sf_dir, "pages"), output_dir, min_revisit_bytes=0)
    records = read_warc(spark, output_dir).select(
        "page_id",
        F.length("payload").cast("long").alias("payload_bytes"),
        F.substring_index("payload_digest", ":", -1).alias("payload_digest"),
        "record_type",
        "record_id",
        "refers_to_record",
    )
    return resolve_revisits(records, "payload_bytes", "payload_digest").drop(
        "record_id", "refers_to_record"
    )


def near_duplicate_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's hex SimHash fingerprint and the minimum document id in its near-duplicate group."""
    groups = presets.NEAR_DEDUP_SIMHASH.groups(read_table(spark, sf_dir, "documents"))
    return groups.withColumn(
        "fingerprint", F.lpad(F.lower(F.hex("fingerprint")), 16, "0")
    )


def quality_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's word counts, tokenizer fertility metrics and quality filter result."""
    docs = read_table(spark, sf_dir, "documents").select("doc_id", "text", "lang")
    assessed_df = presets.quality_rules().assess(docs)
    count_cols = "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"
    fertility_cols = (
        "script",
        "n_tokens",
        "chars_per_token",
        "fallback_share",
        "token_entropy",
    )
    return assessed_df.select(
        "doc_id", *count_cols, "base_failed", "kept", "reason", *fertility_cols
    )


def source_mixture(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return one row per document draw in the mixture, with its domain, language, source, epoch and token count."""
    n_tokens = token_count(spark, presets.load_training_vocabulary()).alias("n_tokens")
    token_counts = materialize(
        read_table(spark, sf_dir, "documents").select(
            "doc_id", "lang", "source", n_tokens
        )
    )
    return presets.MIXTURE.mix(token_counts).select(
        "doc_id", "domain", "lang", "source", "epoch", "draw", "n_tokens"
    )


def personal_data_spans(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's PII spans, with counts and a hash of the spans flagged ``certain``."""

    def format_spans(spans: Column) -> Column:
        return F.array_join(
            F.transform(
                spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    def count_spans(kind: str) -> Column:
        return (
            F.size(F.filter(certain_spans, lambda span: span["kind"] == kind))
            .cast("long")
            .alias(f"n_{kind}")
        )

    docs = read_table(spark, sf_dir, "documents")
    certain_spans = F.filter("spans", lambda span: span["certain"])
    spans_df = PiiDetector(docs).find(docs)
    return spans_df.select(
        "doc_id",
        *(
            count_spans(recognizer.kind)
            for recognizer in RECOGNIZERS
            if recognizer.certain
        ),
        F.sha2(format_spans(certain_spans), 256).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
    )


def token_file_round_trip(
    spark: SparkSession, sf_dir: str, keep_in: str | None = None
) -> DataFrame:
    """Write all documents to binary token files, read them back, and return each one's offset, length and checksum."""
    output_dir = keep_in or f"{create_scratch_dir(spark, 'tokens')}/dataset"
    docs = read_table(spark, sf_dir, "documents")
    write_token_files(
        docs, output_dir, presets.load_training_tokenizer(), presets.END_OF_DOCUMENT
    )
    return read_token_files(spark, output_dir).select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )
