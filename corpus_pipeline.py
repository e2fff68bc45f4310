"""Pipeline that transforms raw documents into packed training sequences.

Each stage writes its output to shared storage as Parquet and the next stage reads it back, so losing an executor
only requires recomputing part of one stage.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from firmlake.llm import stages
from firmlake.llm.frames import run_with_scratch_cleanup, read_table

STAGES = [
    ("quality_rules", stages.filter_quality),
    ("line_dedup", stages.remove_repeated_lines),
    ("near_dedup", stages.remove_near_duplicates),
    ("source_mixing", stages.mix_sources),
    ("packing", stages.pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir`` and return the training sequence segments."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = run_with_scratch_cleanup(spark, partial(stage, spark, docs, sf_dir))
    return docs
