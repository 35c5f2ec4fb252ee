"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes `(spark, docs, sf_dir)`, where `sf_dir` is the directory containing the
`documents`, `labels` and `benchmark` tables. All but the last return the filtered documents.

Every stage drops rows with a null `doc_id` and columns outside the document schema, processes texts
without truncation, and returns an empty result for empty input. Nulls in the other non-text columns
do not affect filtering. Duplicate rows are preserved until near-duplicate removal.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chatwarden.llm import queries
from chatwarden.llm.decontamination import find_leaks
from chatwarden.llm.language_id import document_evidence, identify_languages
from chatwarden.llm.language_profiles import train_profiles
from chatwarden.llm.near_duplicates import drop_near_duplicates, near_duplicate_groups
from chatwarden.llm.packing import pack_documents
from chatwarden.llm.toxicity import score_toxicity
from chatwarden.sources.inputs import repartition_for_parallelism
from chatwarden.sources.scratch import frees_working_tables, materialize

DOCUMENT_COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")


def _select_valid_documents(docs: DataFrame) -> DataFrame:
    return docs.select(*DOCUMENT_COLUMNS).filter(F.isnotnull("doc_id"))


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents that score below the toxicity threshold, including null and empty texts."""
    model = queries.toxicity_model(spark, sf_dir)
    scored = score_toxicity(_select_valid_documents(docs), model, keep=DOCUMENT_COLUMNS)
    return scored.filter(F.col("score") < queries.TOXICITY_THRESHOLD).drop("score")


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep documents written in one of the corpus languages; drop those without letters."""
    docs = _select_valid_documents(docs)
    profiles = train_profiles(queries.read_corpus_table(spark, sf_dir, "documents"))
    predictions = identify_languages(document_evidence(docs), profiles, "doc_id")
    # Materialize the rejected ids so the planner sees how few there are and avoids shuffling text.
    rejected_ids = materialize(
        predictions.filter(~F.col("accepted")).select("doc_id"), "rejected"
    )
    return docs.join(rejected_ids, "doc_id", "anti")


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the smallest id in each near-duplicate group; null and empty texts form one group."""
    docs = _select_valid_documents(docs)
    return drop_near_duplicates(
        docs, near_duplicate_groups(docs, shingle_words=3, max_distance=3)
    )


def remove_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents that contain no benchmark item, including null and empty texts."""
    docs = _select_valid_documents(docs)
    leaks = find_leaks(docs, queries.read_corpus_table(spark, sf_dir, "benchmark"))
    return docs.join(leaks.select("doc_id"), "doc_id", "anti")


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return the packed sequence pieces with token ids; a null or empty text is one EOS token."""
    pieces = pack_documents(docs, queries.packing_vocabulary(), queries.SEQUENCE_LENGTH)
    return pieces.withColumn("ids_crc32", F.crc32("ids"))


STAGES = [
    ("toxicity", remove_toxic),
    ("language_id", keep_known_languages),
    ("simhash_near_dedup", remove_near_duplicates),
    ("benchmark_decontamination", remove_contaminated),
    ("packing", pack),
]


@frees_working_tables
def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to `documents`, materializing the results between stages."""
    docs = queries.read_corpus_table(spark, sf_dir, "documents")
    *filter_stages, (_, final_stage) = STAGES
    for name, stage in filter_stages:
        docs = repartition_for_parallelism(
            materialize(stage(spark, docs, sf_dir), name)
        )
    return final_stage(spark, docs, sf_dir)
