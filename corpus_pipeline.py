"""Prepare a training corpus: filter, de-duplicate, decontaminate and tokenize documents.

Each stage takes the documents that its predecessor kept and returns those it
keeps, with the same columns, whatever else the table holds; the last adds
their token ids as ``token_ids``, in place of any column of that name. :func:`run` writes
every stage's documents as Parquet, so a later stage never repeats an earlier one.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopstar.llm.byte_bpe import tokenize
from shopstar.llm.decontamination import contamination
from shopstar.llm.near_duplicates import near_duplicate_groups
from shopstar.llm.quality_rules import judge
from shopstar.llm.repeated_passages import drop_repeated_passages
from shopstar.llm.tables import read, set_aside
from shopstar.session import ScratchTables


def keep_ordinary_text(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that pass the quality rules."""
    docs, own = set_aside(docs, "text", "lang")
    return judge(docs).where("rules.kept").select(*own)


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The document with the smallest id of each near-duplicate group (five-word shingles, 0.8)."""
    copies = near_duplicate_groups(docs).where("not kept").select("doc_id").distinct()
    return docs.join(copies, "doc_id", "left_anti").select(*docs.columns)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """All documents, without the passages that an earlier one holds; ``n_chars`` follows the text."""
    docs, own = set_aside(docs, "doc_id", "text")
    cut = drop_repeated_passages(docs).select(*own)
    return cut.withColumn("n_chars", F.length("text").cast(cut.schema["n_chars"].dataType)) if "n_chars" in cut.columns else cut


def drop_benchmark_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents of which less than a twentieth stands in the benchmark."""
    found = contamination(docs, read(spark, data_dir, "benchmark")).where("contaminated").select("doc_id")
    return docs.join(found, "doc_id", "left_anti").select(*docs.columns)


def add_token_ids(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """All documents with ``token_ids`` by the byte-level vocabulary in ``TOKENIZER_DIR``."""
    return tokenize(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))


STAGES = [
    ("quality rules", keep_ordinary_text),
    ("near duplicates", keep_one_of_near_duplicates),
    ("repeated passages", cut_repeated_passages),
    ("benchmark decontamination", drop_benchmark_copies),
    ("byte-level BPE", add_token_ids),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table of ``data_dir``."""
    scratch = ScratchTables(spark, "corpus")
    docs = read(spark, data_dir, "documents")
    for k, (_, stage) in enumerate(STAGES):
        docs = scratch.put(stage(spark, docs, data_dir), f"stage-{k}")
    return docs
