"""Locate tokenizer files and broadcast them to executors."""

import os
from pathlib import Path

from pyspark import Broadcast
from pyspark.sql import SparkSession


def tokenizer_path(filename: str, folder: str | None = None) -> str:
    """Return the path of a tokenizer file. ``folder`` defaults to the ``TOKENIZER_DIR`` environment variable."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], filename)


def broadcast_tokenizer(spark: SparkSession, path: str) -> Broadcast:
    """Broadcast a tokenizer's JSON so that executors don't need the file. Its size is independent of the corpus."""
    return spark.sparkContext.broadcast(Path(path).read_text(encoding="utf-8"))
