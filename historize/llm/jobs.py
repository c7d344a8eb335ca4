"""The corpus jobs: each applies one operator to its whole table."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from historize.llm import alignment, filter_audit, fingerprints, language, near_duplicates, neighbours
from historize.llm import packing, pieces, quality, repeated_passages, sharding, toxicity, wavelet
from historize.llm.tables import documents, stored
from historize.llm.training import held_out
from historize.session import checkpoint_root, work_root


def _tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def token_shards(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write the corpus as wavelet-matrix shards and digest each document read back."""
    checkpoint_root(spark)
    path = work_root(spark, "token-shards")
    wavelet.write_shards(documents(spark, sf_dir), _tokenizer("byte_bpe_50k.json"), path)
    return wavelet.read_documents(spark, path).select(
        "doc_id",
        "start",
        (F.length("ids") / 4).cast("long").alias("n_tokens"),
        F.crc32("ids").alias("ids_crc32"),
    )


def packed_sequences(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Pack the corpus into training sequences; one row per piece of a document."""
    pieces = packing.pack(documents(spark, sf_dir), _tokenizer("word_bpe_49k.json"))
    return pieces.select(
        "doc_id",
        "start",
        (F.length("ids") / 4).cast("long").alias("length"),
        F.crc32("ids").alias("ids_crc32"),
        "doc_tokens",
        "sequence_id",
        "offset",
    )


def near_duplicate_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Group documents whose sets of five-word shingles are 75 % alike or more."""
    return near_duplicates.near_duplicates(documents(spark, sf_dir))


def repeated_passages_removed(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Remove 50-word passages that an earlier document holds; digest what is left."""
    return repeated_passages.remove_repeats(documents(spark, sf_dir)).select(
        "doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256")
    )


def pieces_and_back(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Encode the corpus with SentencePiece pieces; digest the ids and the texts decoded."""
    model = pieces.UnigramModel(_tokenizer("piece_bpe_32k.model"))
    decoded = pieces.decode(pieces.encode(documents(spark, sf_dir), model), model)
    return decoded.select(
        "doc_id",
        (F.length("ids") / 4).cast("long").alias("n_pieces"),
        F.crc32("ids").alias("ids_crc32"),
        F.sha2("text", 256).alias("decoded_sha256"),
    )


def languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict the language of every document from its text."""
    docs = documents(spark, sf_dir)
    return language.identify(docs, language.learn(docs)).select(
        "doc_id", held_out().alias("held_out"), "lang_pred", "score", "accepted"
    )


def document_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score the quality of every document from its text and its metadata."""
    docs = documents(spark, sf_dir)
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet")
    graded = quality.grade(docs, quality.learn(docs, labels))
    return graded.select(
        "doc_id",
        held_out().alias("held_out"),
        "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"),
        "text_score",
        "metadata_score",
    )


def nearest_vectors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The 20 nearest vectors to each vector whose id is divisible by 20."""
    vectors = spark.read.parquet(f"{sf_dir}/embeddings.parquet")
    index = stored(neighbours.build_index(vectors), "neighbour-index")
    return neighbours.search(index, vectors.where(F.col("vec_id") % 20 == 0))


def toxic_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score every document for toxicity and list its toxic spans."""
    docs = documents(spark, sf_dir)
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet")
    return toxicity.tag(docs, toxicity.learn(docs, labels)).select(
        "doc_id",
        held_out().alias("held_out"),
        "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"),
        "spans",
    )


def document_fingerprints(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fingerprint every document, and a copy whose last half another text replaces."""
    return fingerprints.edited_likeness(documents(spark, sf_dir)).select(
        "doc_id",
        "n_chars",
        F.sha2("edited", 256).alias("edited_sha256"),
        F.array_join(F.col("hashes").cast("array<string>"), " ").alias("fingerprint"),
        F.array_join(F.col("edited_hashes").cast("array<string>"), " ").alias("edited_fingerprint"),
        "near_edited",
        "near_next",
    )


def equal_shards(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Deal the corpus into 8 shards of near equal bytes; digest each document read back."""
    checkpoint_root(spark)
    path = work_root(spark, "shards")
    sharding.write_shards(documents(spark, sf_dir), path, shards=8)
    return sharding.read_shards(spark, path).select(
        "doc_id",
        sharding.size("text").alias("size"),
        F.crc32(F.coalesce("text", F.lit("")).cast("binary")).alias("text_crc32"),
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def token_alignment(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Align the tokens of two vocabularies in every document, and weigh its links
    by how often the corpus holds them."""
    found = alignment.index(
        documents(spark, sf_dir), _tokenizer("byte_bpe_50k.json"), _tokenizer("piece_bpe_32k.model")
    )
    return alignment.document_scores(found, alignment.pair_counts(found)).select(
        "doc_id", "n_a", "n_b", "n_groups", F.col("n_groups").alias("n_links"), "n_best", "count_sum", "groups_sha256"
    )


def filter_interactions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """What five filters remove from each source, in each of their 120 orders."""
    return filter_audit.audit(documents(spark, sf_dir), spark.read.parquet(f"{sf_dir}/labels.parquet"))
