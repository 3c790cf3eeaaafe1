"""The operations applied to the tables of a folder, each as a function of ``(spark, source_dir)``.

Each reads whole tables and returns what describes its full result: keys, counts and digests.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from warmspell.llm.archive import read_archive, write_archive
from warmspell.llm.benchmark import find_passages
from warmspell.llm.chat import format_conversations, learned_text, read_turns, thread_turns
from warmspell.llm.exact_duplicates import exact_duplicates
from warmspell.llm.hard_negatives import hard_negatives
from warmspell.llm.lattice import score_texts
from warmspell.llm.near_duplicates import near_duplicates
from warmspell.llm.packing import pack
from warmspell.llm.plane_clusters import cluster_vectors
from warmspell.llm.quality import score_quality
from warmspell.llm.repeated_windows import remove_repeats
from warmspell.llm.token_counts import count_tokens
from warmspell.llm.toxicity import learn_toxicity, score_toxicity
from warmspell.session import fresh_dir

# A text is accepted as good, or rejected as toxic, from this chance on.
THRESHOLD = 0.3
SEQUENCE_TOKENS = 2048
END_ID = 1
# Longest text, in tokens, that a model with a short context takes whole.
CONTEXT_TOKENS = 1024


def read_table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{source_dir}/{name}.parquet")


def word_tokenizer() -> str:
    """The word-piece vocabulary in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def in_fold(folds: int, fold: int) -> Column:
    """Whether a document is in one of ``folds`` parts, by a checksum of its id; a NULL id is in part 0."""
    return F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit(""))) % folds == fold


def text_likelihood(spark: SparkSession, source_dir: str) -> DataFrame:
    """Score all documents under a subword lattice learned from six sevenths of them."""
    docs = read_table(spark, source_dir, "documents")
    scored = score_texts(docs, word_tokenizer(), ~in_fold(7, 2), F.col("lang"))
    return scored.select("doc_id", in_fold(7, 2).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score", "lattice_score")


def document_quality(spark: SparkSession, source_dir: str) -> DataFrame:
    """Score all documents' quality, learning from four fifths of the labelled ones."""
    docs = read_table(spark, source_dir, "documents")
    scored = score_quality(docs, read_table(spark, source_dir, "labels"), docs.where(~in_fold(5, 0)))
    return scored.select("doc_id", in_fold(5, 0).alias("held_out"), "score", (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))


def document_copies(spark: SparkSession, source_dir: str) -> DataFrame:
    """Group documents that are equal but for white space, and mark the one to keep."""
    return exact_duplicates(read_table(spark, source_dir, "documents"))


def benchmark_leaks(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count each document's words that lie in a passage of ten words from a benchmark text."""
    found = find_passages(read_table(spark, source_dir, "documents"), read_table(spark, source_dir, "benchmark"))
    n_hit = F.size("hit_words").cast("long")
    return found.select("doc_id", "n_words", n_hit.alias("n_hit"), F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), (n_hit > 0).alias("contaminated"))


def token_archive(spark: SparkSession, source_dir: str) -> DataFrame:
    """Store all documents' token ids in a compressed archive and read them back."""
    path = fresh_dir(spark, "token_archive")
    write_archive(read_table(spark, source_dir, "documents"), word_tokenizer(), path, END_ID)
    return read_archive(spark, path).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def document_toxicity(spark: SparkSession, source_dir: str) -> DataFrame:
    """Score all documents' toxicity, learning from three quarters of the labelled ones."""
    docs = read_table(spark, source_dir, "documents")
    scored = score_toxicity(docs, learn_toxicity(docs.where(~in_fold(4, 2)), read_table(spark, source_dir, "labels")))
    return scored.select("doc_id", in_fold(4, 2).alias("held_out"), "score", (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))


def training_sequences(spark: SparkSession, source_dir: str) -> DataFrame:
    """Pack all documents' tokens into training sequences."""
    packed = pack(read_table(spark, source_dir, "documents"), word_tokenizer(), SEQUENCE_TOKENS, END_ID)
    return packed.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def repeated_passages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Remove passages of twenty or more words that occur earlier in the documents."""
    left = remove_repeats(read_table(spark, source_dir, "documents"))
    n_removed = F.aggregate("removed", F.lit(0).cast("long"), lambda n, span: n + span["end"] - span["start"])
    return left.select("doc_id", "n_words", n_removed.alias("n_removed"), F.sha2("text", 256).alias("kept_sha256"))


def near_copies(spark: SparkSession, source_dir: str) -> DataFrame:
    """Group documents whose fingerprints are linked by differences of two bits at most."""
    found = near_duplicates(read_table(spark, source_dir, "documents"))
    return found.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def conversation_digests(conversations: DataFrame) -> DataFrame:
    """Format plain conversations, and describe what can be read back from each."""
    written = format_conversations(thread_turns(conversations))
    turns = F.transform(read_turns(F.col("formatted")), lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    learned = learned_text(F.col("formatted"), F.col("loss_spans"))
    return written.select(
        F.col("tree_id").alias("conv_id"), F.size(turns).cast("long").alias("n_turns"), F.sha2(F.array_join(turns, ""), 256).alias("turns_sha256"),
        F.length(learned).cast("long").alias("loss_chars"), F.sha2(learned, 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"))


def token_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count every document's tokens, and mark those too long for a short context."""
    counted = count_tokens(read_table(spark, source_dir, "documents"), os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    return counted.withColumn("over_limit", F.col("n_tokens") > CONTEXT_TOKENS)


def embedding_clusters(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cluster all embeddings around sixteen centroids."""
    found = cluster_vectors(read_table(spark, source_dir, "embeddings"))
    return found.withColumn("centroid_sha256", F.sha2(F.array_join(F.col("centroid").cast("array<string>"), ","), 256)).drop("centroid")


def mined_negatives(embeddings: DataFrame) -> DataFrame:
    """Hard negatives of every hundredth embedding, searched among all."""
    return hard_negatives(embeddings, F.col("vec_id") % 100 == 0)
