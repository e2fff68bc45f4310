"""Pipeline stages from raw documents to training sequences. Each takes (spark, docs, folder) and returns a DataFrame.

All but the last preserve the input columns and keep ``n_chars`` in sync with the text. See the operators'
docstrings for how nulls, duplicate rows and other edge cases are handled. Empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from firmlake.llm.frames import unpack_rows
from firmlake.llm.line_dedup import dedup_lines
from firmlake.llm.mixing import mix_documents
from firmlake.llm.near_dedup import drop_near_duplicates
from firmlake.llm.packing import pack_documents
from firmlake.llm.quality import drop_low_quality
from firmlake.llm.queries import (
    CONTEXT_TOKENS,
    END_OF_DOCUMENT_ID,
    PACKING_TOKENIZER,
    TRAINING_MIX,
)
from firmlake.llm.vocabulary import tokenizer_path


def filter_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that are too short, are repetitive, or have a compression ratio atypical of prose."""
    return drop_low_quality(docs)


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, folder: str
) -> DataFrame:
    """Remove near duplicates of earlier lines, and drop documents that are left blank as a result."""
    deduped = dedup_lines(_pack_passthrough_columns(docs, "doc_id"))
    return _unpack_with_updated_text(
        deduped.where((F.size("removed_lines") == 0) | F.col("text").rlike(r"\S"))
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, folder: str
) -> DataFrame:
    """Keep one document from each group that shares at least 80% of its five-word shingles."""
    return drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Resample or truncate documents to meet each source's target weight, and order them into shuffled shards."""
    return _unpack_with_updated_text(
        mix_documents(_pack_passthrough_columns(docs, "doc_id", "source"), TRAINING_MIX)
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Tokenize the documents and return each piece's token ids and position in a training sequence."""
    return pack_documents(
        docs, tokenizer_path(PACKING_TOKENIZER), END_OF_DOCUMENT_ID, CONTEXT_TOKENS
    )


def _pack_passthrough_columns(docs: DataFrame, *required_columns: str) -> DataFrame:
    """Select ``text`` and the required columns, nesting the rest in the ``row`` struct so operators can't alter it."""
    return docs.select(
        *required_columns,
        "text",
        F.struct("*").withField("text", F.lit("")).alias("row")
    )


def _unpack_with_updated_text(docs: DataFrame) -> DataFrame:
    n_chars_fields = [
        field
        for field in docs.schema["row"].dataType
        if field.name.lower() == "n_chars"
    ]
    updated_columns = {
        "n_chars": F.length("text").cast(field.dataType) for field in n_chars_fields
    }
    return unpack_rows(docs, text=F.col("text"), **updated_columns)
