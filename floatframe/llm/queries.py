"""Ready-to-run jobs that apply each corpus operator to a full table in a data directory.

``tokenizer_dir`` defaults to the environment variable ``TOKENIZER_DIR``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    concat,
    crc32,
    format_string,
    length,
    lit,
    raise_error,
    sha2,
    size,
    transform,
)

from floatframe.llm import chat, language, quality, toxicity, warc
from floatframe.llm.byte_bpe import ByteBpe
from floatframe.llm.columns import select_with_barrier, is_held_out
from floatframe.llm.jaccard import JaccardJoin
from floatframe.llm.packing import pack_documents
from floatframe.llm.sentence_pieces import SentencePieceBpe
from floatframe.llm.token_counts import count_tokens
from floatframe.llm.top_k import quantise_vector, top_k_inner_products
from floatframe.workspace import new_temp_path

BYTE_BPE_FILE = "byte_bpe_50k.json"
SENTENCE_PIECE_FILE = "piece_bpe_32k.model"
DOCUMENT_END_ID = 1


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def _tokenizer_path(tokenizer_dir: str | None, name: str) -> str:
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], name)


def pack_with_checksums(
    documents: DataFrame, capacity: int = 2048, tokenizer_dir: str | None = None
) -> DataFrame:
    """Run ``pack_documents`` with the byte-level BPE tokenizer and add a CRC32 checksum of each piece's ``ids``."""
    tokenizer = ByteBpe(_tokenizer_path(tokenizer_dir, BYTE_BPE_FILE))
    pieces = pack_documents(documents, tokenizer, DOCUMENT_END_ID, capacity)
    checksum = crc32("ids").alias("ids_crc32")
    return pieces.select(
        "doc_id",
        "start",
        "length",
        checksum,
        "doc_tokens",
        "sequence_id",
        "offset",
        "ids",
    )


def packing_manifest(
    spark: SparkSession,
    data_dir: str,
    capacity: int = 2048,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Return the location of each document piece in the packed training sequences."""
    return pack_with_checksums(
        read_table(spark, data_dir, "documents"), capacity, tokenizer_dir
    ).drop("ids")


def nearest_embeddings(
    spark: SparkSession,
    data_dir: str,
    k: int = 20,
    query_step: int = 20,
    scale: int = 64,
) -> DataFrame:
    """Find the top ``k`` other embeddings by inner product for each embedding whose id is a multiple of ``query_step``."""
    embeddings = read_table(spark, data_dir, "embeddings")
    vectors = embeddings.select(
        col("vec_id").alias("id"), quantise_vector("embedding", scale).alias("vector")
    )
    neighbours = top_k_inner_products(
        vectors.filter(col("id") % query_step == 0), vectors, k, skip_own_id=True
    )
    return neighbours.withColumnRenamed("id", "vec_id")


def token_counts(
    spark: SparkSession,
    data_dir: str,
    limit: int = 512,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Count bytes and tokens per document, and flag documents with more than ``limit`` tokens."""
    tokenizer = ByteBpe(_tokenizer_path(tokenizer_dir, BYTE_BPE_FILE))
    counts = count_tokens(read_table(spark, data_dir, "documents"), tokenizer)
    return counts.withColumn("over_limit", col("n_tokens") > limit)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language and count its monolingual spans. Training excludes the held-out fold."""
    documents = read_table(spark, data_dir, "documents")
    model = language.train_language_model(documents.filter(~is_held_out()))
    return documents.select(
        "doc_id", language.detect_language("text", model).alias("found")
    ).select(
        "doc_id",
        is_held_out().alias("held_out"),
        col("found.lang").alias("lang_pred"),
        col("found.score").alias("score"),
        size("found.spans").alias("n_spans"),
    )


def archived_pages(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write pages to WARC files in ``output``, read them back, and return the record metadata for each page."""
    archive_dir = output or new_temp_path(spark, "archives")
    warc.write_archives(read_table(spark, data_dir, "pages"), archive_dir)
    corrupt_record_error = raise_error(
        format_string("%s at byte %d of %s", "problem", "offset", "path")
    )
    records = warc.scan_archives(spark, archive_dir).select(
        col("headers")[warc.PAGE_ID_HEADER.lower()].cast("long").alias("page_id"),
        length("payload").cast("long").alias("payload_bytes"),
        sha2("payload", 256).alias("payload_digest"),
        coalesce("record_type", corrupt_record_error).alias("record_type"),
        "record_id",
        "refers_to_id",
    )
    return warc.resolve_revisits(
        records, "page_id", "payload_bytes", "payload_digest"
    ).select(
        "page_id",
        *(
            coalesce(f"original.{name}", name).alias(name)
            for name in ("payload_bytes", "payload_digest")
        ),
        "record_type",
        col("original.page_id").alias("refers_to"),
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document for toxicity. Training excludes the labels of the held-out fold."""
    documents = read_table(spark, data_dir, "documents")
    model = toxicity.train_toxicity_model(
        documents, read_table(spark, data_dir, "labels").filter(~is_held_out())
    )
    score = toxicity.toxicity_score("text", model)
    scored = documents.select(
        "doc_id", is_held_out().alias("held_out"), score.alias("score")
    )
    return scored.withColumn("predicted", (col("score") >= 0.5).cast("int"))


def near_duplicate_groups(
    spark: SparkSession, data_dir: str, threshold: float = 0.8, width: int = 5
) -> DataFrame:
    """Label each document with the smallest id in its near-duplicate group."""
    return JaccardJoin(
        read_table(spark, data_dir, "documents"), threshold, width
    ).groups()


def sentence_piece_digests(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode each document with an EOS token, decode it, and return digests of the token ids and decoded text."""
    model = SentencePieceBpe(_tokenizer_path(tokenizer_dir, SENTENCE_PIECE_FILE))
    round_trip = model.round_trip("text", add_end=True).alias("coded")
    results = (
        read_table(spark, data_dir, "documents")
        .select("doc_id", round_trip)
        .select("doc_id", "coded.*")
    )
    return results.select(
        "doc_id",
        size("ids").cast("long").alias("n_tokens"),
        sha2(array_join(col("ids").cast("array<string>"), " "), 256).alias(
            "ids_sha256"
        ),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def chat_digests(
    conversations: DataFrame, template: chat.ChatTemplate = chat.ChatTemplate()
) -> DataFrame:
    """Format conversations, parse them back, and return counts and digests of the turns and loss text."""
    formatted = col("formatted")
    parsed = select_with_barrier(
        chat.format_conversations(conversations, template),
        "conv_id",
        turns=template.parse(formatted),
        loss=chat.extract_loss_text(formatted, col("loss_spans"), template),
        formatted_chars=length(formatted).cast("long"),
    )
    lines = transform(
        "turns", lambda turn: concat(turn["role"], lit("\n"), turn["text"], lit("\n"))
    )
    return parsed.select(
        "conv_id",
        size("turns").cast("long").alias("n_turns"),
        sha2(array_join(lines, ""), 256).alias("turns_sha256"),
        length("loss").cast("long").alias("loss_chars"),
        sha2("loss", 256).alias("loss_sha256"),
        "formatted_chars",
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics and ``kept`` flag, using reference histograms built from the full table."""
    documents = read_table(spark, data_dir, "documents")
    report = quality.quality_report(
        documents, quality.build_reference_histograms(documents)
    )
    distance_columns = ("character_distance", "word_distance")
    return report.select(*report.drop(*distance_columns).columns, *distance_columns)
