"""From raw documents to token files, in stages.

Each stage takes the documents that the one before kept. Its result is written
as Parquet and read again, so that nothing before it runs twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lmpflow.llm import queries, quality
from lmpflow.llm.decontaminate import drop_contaminated
from lmpflow.llm.mixing import take_mix
from lmpflow.llm.simhash_dedup import drop_near_copies
from lmpflow.llm.staging import stage
from lmpflow.llm.token_files import read_token_files, write_token_files
from lmpflow.session import work_dir


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop poor and toxic documents, by a model fitted to the labels."""
    return quality.select_by_grade(docs, queries.quality_model(docs, sf_dir)).select(docs.columns)


def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    return drop_near_copies(docs)


def drop_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold benchmark passages."""
    return drop_contaminated(docs, queries.table(spark, sf_dir, "benchmark"))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Bring the sources to their target weights; some documents come twice."""
    return take_mix(docs)


def write_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Write the mix as token files and list every document in them."""
    folder = work_dir(spark, "token-files")
    files = write_token_files(docs, folder, queries.tokenizer_file(), drops_space=True)
    return read_token_files(files, folder).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


STAGES = [
    ("quality classifier", keep_good),
    ("near-duplicate removal", drop_copies),
    ("benchmark decontamination", drop_leaks),
    ("source mixing", mix),
    ("token files", write_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder."""
    docs = queries.table(spark, sf_dir, "documents")
    for name, step in STAGES:
        docs = stage(step(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
