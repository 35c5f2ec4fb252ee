"""Run the corpus operators with their production parameters on a directory of tables."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chatwarden.llm.decontamination import find_leaks
from chatwarden.llm.language_id import (
    document_evidence,
    identify_languages,
    page_evidence,
)
from chatwarden.llm.language_profiles import train_profiles
from chatwarden.llm.near_duplicates import near_duplicate_groups
from chatwarden.llm.packing import pack_documents
from chatwarden.llm.pseudo_likelihood import score_pseudo_likelihood, train_masked_model
from chatwarden.llm.quality import score_quality
from chatwarden.llm.token_files import read_token_files, write_token_files
from chatwarden.llm.tokenization import Vocabulary
from chatwarden.llm.toxicity import ToxicityModel, score_toxicity, train_toxicity
from chatwarden.llm.vector_search import build_index, quantise, top_matches
from chatwarden.sources.inputs import repartition_for_parallelism
from chatwarden.sources.scratch import frees_working_tables, new_scratch_path

TOXICITY_THRESHOLD = 0.7
SEQUENCE_LENGTH = 1024


def read_corpus_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read `<data_dir>/<table>.parquet`."""
    return repartition_for_parallelism(
        spark.read.parquet(f"{data_dir}/{table}.parquet")
    )


def is_held_out() -> Column:
    """Return a predicate for the third of documents whose labels are excluded from training."""
    return F.crc32(F.col("doc_id").cast("string")) % 3 == 1


def training_labels(spark: SparkSession, data_dir: str, label_col: str) -> DataFrame:
    """Return `(doc_id, label)` from one column of `labels`, excluding held-out documents."""
    labels = spark.read.parquet(f"{data_dir}/labels.parquet")
    return labels.filter(~is_held_out()).select(
        "doc_id", F.col(label_col).alias("label")
    )


def toxicity_model(spark: SparkSession, data_dir: str) -> ToxicityModel:
    """Train a toxicity model on the labelled documents in `data_dir`."""
    documents = read_corpus_table(spark, data_dir, "documents")
    return train_toxicity(documents, training_labels(spark, data_dir, "toxic"))


def packing_vocabulary() -> Vocabulary:
    """Load the byte-level vocabulary for sequence packing, with end-of-document token id 0."""
    return Vocabulary.load("byte_bpe_50k.json", end_id=0)


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the five nearest neighbours of every fiftieth embedding by quantised inner product."""
    vectors = quantise(read_corpus_table(spark, data_dir, "embeddings"), scale=256.0)
    return top_matches(
        build_index(vectors), vectors.filter(F.col("vec_id") % 50 == 0), k=5
    )


@frees_working_tables
def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document segment's position in the packed sequences and its token checksum."""
    documents = read_corpus_table(spark, data_dir, "documents")
    segments = pack_documents(documents, packing_vocabulary(), SEQUENCE_LENGTH)
    return segments.withColumn("ids", F.crc32("ids")).withColumnRenamed(
        "ids", "ids_crc32"
    )


def languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify the language of every document and page; each row has a `doc_id` or a `page_id`."""
    documents = read_corpus_table(spark, data_dir, "documents")
    pages = read_corpus_table(spark, data_dir, "pages")
    profiles = train_profiles(documents)
    document_languages = identify_languages(
        document_evidence(documents), profiles, "doc_id"
    )
    page_languages = identify_languages(page_evidence(pages), profiles, "page_id")
    return document_languages.unionByName(page_languages, allowMissingColumns=True)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity probability and predicted label."""
    documents = read_corpus_table(spark, data_dir, "documents")
    predicted = (F.col("score") >= TOXICITY_THRESHOLD).cast("int")
    return score_toxicity(documents, toxicity_model(spark, data_dir)).select(
        "doc_id", is_held_out().alias("held_out"), "score", predicted.alias("predicted")
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pair each contaminated document with every benchmark item it contains."""
    documents = read_corpus_table(spark, data_dir, "documents")
    return find_leaks(documents, read_corpus_table(spark, data_dir, "benchmark"))


def token_file_contents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents to token files, then read back each document's offset and checksum."""
    path = new_scratch_path(spark, "tokens")
    vocabulary = Vocabulary.load("word_bpe_49k.json", end_id=1)
    write_token_files(read_corpus_table(spark, data_dir, "documents"), path, vocabulary)
    tokenized_docs = read_token_files(spark, path)
    return tokenized_docs.select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's per-view and combined probabilities of good quality."""
    documents = read_corpus_table(spark, data_dir, "documents")
    scores = score_quality(documents, training_labels(spark, data_dir, "quality"))
    return scores.withColumns(
        {"held_out": is_held_out(), "accepted": F.col("score") >= 0.5}
    )


def duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and the lowest id in its near-duplicate group."""
    documents = read_corpus_table(spark, data_dir, "documents")
    groups = near_duplicate_groups(documents, shingle_words=3, max_distance=3)
    return groups.withColumn(
        "fingerprint", F.lpad(F.lower(F.hex("fingerprint")), 16, "0")
    )


def likelihood_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's pseudo-likelihood under a model trained on the whole corpus."""
    documents = read_corpus_table(spark, data_dir, "documents")
    return score_pseudo_likelihood(documents, train_masked_model(documents))
