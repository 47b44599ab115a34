"""The corpus operators as jobs over a folder of tables."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lmpflow.llm import (
    byte_pairs, chat_format, collocations, curve_neighbors, decontaminate, mixing, quality, sharding, simhash_dedup, substring_dedup, token_alignment, token_files, warc,
)
from lmpflow.session import work_dir

TOKENIZER = "word_bpe_49k.json"
BYTE_TOKENIZER, PIECE_TOKENIZER = "byte_bpe_50k.json", "piece_bpe_32k.model"
QUERY_STEP = 20


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def grades() -> Column:
    """One scale from the labels: 0 toxic, 1 poor, 2 good; null if not rated."""
    return F.when(F.col("toxic") == 1, 0).when(F.col("quality") == 0, 1).when(F.col("quality") == 1, 2)


def quality_model(docs: DataFrame, folder: str) -> quality.GradeModel:
    ratings = table(docs.sparkSession, folder, "labels").select("doc_id", grades().alias("grade"))
    return quality.fit_on_ratings(docs, ratings)


def tokenizer_file(name: str = TOKENIZER) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with its SimHash fingerprint and its group of near copies."""
    groups = simhash_dedup.simhash_groups(table(spark, folder, "documents"))
    return groups.select("doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """How much of every document repeats earlier text, and a digest of what stays."""
    cut = substring_dedup.drop_repeated_passages(table(spark, folder, "documents"))
    removed = F.aggregate("removed", F.lit(0).cast("long"), lambda total, span: total + span["stop"] - span["start"])
    return cut.select("doc_id", "n_words", removed.alias("n_removed"), F.sha2(F.col("kept_text").cast("binary"), 256).alias("kept_sha256"))


def vector_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """The nearest vectors of every twentieth vector, searched among all."""
    return curve_neighbors.nearest_neighbours(table(spark, folder, "embeddings"), F.col("vec_id") % QUERY_STEP == 0)


def page_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Write all pages to WARC archives, read them back and list the records."""
    archives = work_dir(spark, "archives")
    index = warc.write_archives(table(spark, folder, "pages"), archives)
    return warc.with_payload_sizes(warc.read_archives(index, archives))


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's shard and place, with shards of nearly equal bytes."""
    return sharding.balanced_shards(table(spark, folder, "documents")).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words the training mix takes from every document."""
    mixed = mixing.mix_sources(table(spark, folder, "documents"))
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))


def document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents as token ids, read the files back and check-sum them."""
    ids = work_dir(spark, "token-files")
    files = token_files.write_token_files(table(spark, folder, "documents"), ids, tokenizer_file(), drops_space=True)
    return token_files.read_token_files(files, ids).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def formatted_chats(turns: DataFrame) -> DataFrame:
    """Format all chats, read turns and loss text back, and digest them."""
    chats = chat_format.format_chats(turns).select(
        "conv_id", chat_format.read_turns(F.col("text")).alias("turns"), chat_format.loss_text(F.col("segments")).alias("loss"), F.length("text").cast("long").alias("formatted_chars")
    )
    said = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return chats.select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(said.cast("binary"), 256).alias("turns_sha256"),
        F.length("loss").cast("long").alias("loss_chars"), F.sha2(F.col("loss").cast("binary"), 256).alias("loss_sha256"), "formatted_chars",
    )


def good_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The documents that the quality model keeps, with their grades."""
    docs = table(spark, folder, "documents")
    return quality.select_by_grade(docs, quality_model(docs, folder)).select("doc_id", "expected_grade", "tail_probability")


def benchmark_hits(spark: SparkSession, folder: str) -> DataFrame:
    """What every document holds of the benchmark."""
    docs = table(spark, folder, "documents")
    found = docs.select("doc_id", decontaminate.benchmark_passages(F.col("text"), table(spark, folder, "benchmark")).alias("found"))
    items = F.col("found.items")
    return found.select(
        "doc_id", "found.n_words", "found.n_hit", F.size(items).cast("long").alias("n_items"),
        F.sha2(F.array_join(items, ",").cast("binary"), 256).alias("items_sha256"), (F.col("found.n_hit") > 0).alias("contaminated"),
    )


def phrase_ranking(spark: SparkSession, folder: str) -> DataFrame:
    """The highest-scoring fixed phrases of each language."""
    return collocations.collocations(table(spark, folder, "documents")).select("lang", "rank", "phrase", "a", "l", "r", "n", "score")


def tokenizer_alignment(spark: SparkSession, folder: str) -> DataFrame:
    """How well the tokens of two tokenizers match in every document."""
    return token_alignment.align_tokenizers(table(spark, folder, "documents"), tokenizer_file(BYTE_TOKENIZER), tokenizer_file(PIECE_TOKENIZER))[0]


def byte_pair_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Encode all documents, decode the ids again, and digest both."""
    with open(tokenizer_file(BYTE_TOKENIZER), encoding="utf-8") as source:
        definition = source.read()
    coded = table(spark, folder, "documents").select("doc_id", byte_pairs.encode_texts(F.col("text"), definition).alias("ids"))
    decoded = byte_pairs.decode_texts(F.col("ids"), definition)
    return coded.select(
        "doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), F.sha2("ids", 256).alias("ids_sha256"), F.sha2(decoded.cast("binary"), 256).alias("decoded_sha256")
    )
