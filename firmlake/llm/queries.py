"""Queries that run the operators with production settings on the full tables in a folder."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from firmlake.llm.capture_index import lookup_captures, read_captures, write_index
from firmlake.llm.chat import (
    as_reply_chains,
    format_reply_trees,
    extract_masked_texts,
    parse_turns,
)
from firmlake.llm.frames import read_table
from firmlake.llm.line_dedup import dedup_lines
from firmlake.llm.mixing import MixConfig, audit_mix
from firmlake.llm.near_dedup import MinHashConfig, find_near_duplicate_groups
from firmlake.llm.packing import pack_documents
from firmlake.llm.quality import evaluate_quality
from firmlake.llm.substring_dedup import dedup_substrings
from firmlake.llm.token_counts import count_tokens
from firmlake.llm.top_k import quantize, find_top_k_matches
from firmlake.llm.vocabulary import tokenizer_path
from firmlake.llm.warc import write_archives
from firmlake.workspace import resolve_output_folder

CONTEXT_TOKENS = 2048
END_OF_DOCUMENT_ID = 1
PACKING_TOKENIZER = "byte_bpe_50k.json"
COUNTING_TOKENIZER = "word_bpe_49k.json"
TRAINING_MIX = MixConfig(weights=(3, 1, 2), volume=1.5, max_epochs=2)


def archived_pages(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Archive and index all pages, then look up each by URL and return the retrieved record's metadata."""
    pages = read_table(spark, folder, "pages")
    archive_folder = resolve_output_folder(spark, output)
    write_index(write_archives(pages, archive_folder), archive_folder)
    return read_captures(lookup_captures(pages, archive_folder), archive_folder).select(
        "page_id",
        F.length("payload").cast("long").alias("payload_bytes"),
        F.sha2("payload", 256).alias("payload_digest"),
        "record_type",
        "refers_to",
        "url",
    )


def compression_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each document's quality metrics and flag whether it passes the word and compression ratio checks."""
    return evaluate_quality(_texts(spark, folder)).drop("text")


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Mix the sources to their target weights and count the words each document contributes."""
    return audit_mix(read_table(spark, folder, "documents"), TRAINING_MIX)


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Format linear conversations, then hash the turns and masked text parsed back from the output."""
    formatted = format_reply_trees(as_reply_chains(turns))
    parsed = formatted.select(
        "conv_id",
        parse_turns(F.col("text")).alias("turns"),
        F.array_join(
            extract_masked_texts(F.col("text"), F.col("loss_spans")), ""
        ).alias("masked"),
        F.length("text").cast("long").alias("formatted_chars"),
    )
    lines = F.transform(
        "turns",
        lambda turn: F.concat(turn["role"], F.lit("\n"), turn["text"], F.lit("\n")),
    )
    return parsed.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.array_join(lines, ""), 256).alias("turns_sha256"),
        F.length("masked").cast("long").alias("loss_chars"),
        F.sha2("masked", 256).alias("loss_sha256"),
        "formatted_chars",
    )


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Remove long, previously seen passages from each document and report how much was removed."""
    return dedup_substrings(_texts(spark, folder))


def best_matches(spark: SparkSession, folder: str) -> DataFrame:
    """For every fiftieth embedding, find the five nearest neighbors by inner product after quantization."""
    vectors = quantize(read_table(spark, folder, "embeddings"), scale=256)
    return find_top_k_matches(vectors.where("vec_id % 50 = 0"), vectors)


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Group documents that share at least 80% of their word bigrams, and mark the first in each group as kept."""
    return find_near_duplicate_groups(
        _texts(spark, folder), MinHashConfig(shingle_words=2)
    )


def packed_pieces(
    spark: SparkSession, folder: str, tokenizers: str | None = None
) -> DataFrame:
    """Pack all documents into training sequences and return each piece's position and token id checksum."""
    tokenizer_file = tokenizer_path(PACKING_TOKENIZER, tokenizers)
    pieces = pack_documents(
        _texts(spark, folder), tokenizer_file, END_OF_DOCUMENT_ID, CONTEXT_TOKENS
    )
    checksum = F.crc32("ids").alias("ids_crc32")
    return pieces.select(
        "doc_id", "start", "length", checksum, "doc_tokens", "sequence_id", "offset"
    )


def fuzzy_line_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Remove from each document the lines that are exact or near duplicates of an earlier line in the corpus."""
    return dedup_lines(_texts(spark, folder)).withColumn(
        "n_removed", F.size("removed_lines").cast("long")
    )


def token_counts(
    spark: SparkSession, folder: str, tokenizers: str | None = None
) -> DataFrame:
    """Count each document's bytes and tokens, and flag documents that exceed the context length."""
    return count_tokens(
        _texts(spark, folder), tokenizer_path(COUNTING_TOKENIZER, tokenizers)
    ).select(
        "doc_id",
        F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
        "n_tokens",
        (F.col("n_tokens") > CONTEXT_TOKENS).alias("over_limit"),
    )


def _texts(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "documents").select("doc_id", "text")
