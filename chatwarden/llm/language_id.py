"""Language identification by Bayesian fusion of text, markup, URL and host evidence.

    P(language | all) ∝ P(text | language) · P(declared | language) · P(language | host)

Each row casts a soft vote based on its text alone. Votes are aggregated by host, domain, domain
suffix and corpus, and each level is smoothed towards its parent, so a host with few pages backs off
to its domain, and a domain to its suffix. The reliability of a declared language is estimated from
the same votes. The text likelihood dominates for long texts; other evidence resolves short ones.
"""

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chatwarden.llm.language_profiles import UNDETERMINED, LanguageProfiles
from chatwarden.llm.tasks import Batches, Columns, derive_columns, map_partitions
from chatwarden.operators.frames import lookup_join
from chatwarden.sources.scratch import materialize, workspace

# Country-code TLDs with a dominant language. Used as priors that corpus votes can override.
SUFFIXES_BY_LANGUAGE = {
    "de": ("at", "de"),
    "el": ("gr",),
    "en": ("au", "ie", "nz", "uk", "us"),
    "es": ("ar", "cl", "es", "mx", "pe"),
    "fr": ("fr",),
    "it": ("it",),
    "ja": ("jp",),
    "ko": ("kr",),
    "nl": ("nl",),
    "pl": ("pl",),
    "pt": ("br", "pt"),
    "ru": ("ru",),
    "sv": ("se",),
    "tr": ("tr",),
    "zh": ("cn", "tw"),
}

_LEVELS = ("suffix", "domain", "host")
# Prior probability that a declared language or country-code TLD indicates the correct language.
_HINT_RELIABILITY = 0.9

_DECLARED_LANGUAGE_PATTERN = r"""(?i)<html\b[^<>]*?[\s:]lang\s*=\s*["']?\s*([a-z]+)"""
_HOST_PATTERN = r"^(?:[A-Za-z][A-Za-z0-9+.-]*:)?//(?:[^/?#]*@)?([^/?#:]+)"
_DOMAIN_PATTERN = (
    r"(?:^|\.)([^.]+(?:\.(?:ac|co|com|edu|gov|net|org)(?=\.[^.]{2}$))?\.[^.]+)$"
)
_NON_PROSE_PATTERN = r"(?is)<(script|style|nav|aside|footer)\b.*?(?:</\1\s*>|\z)|<!--.*?(?:-->|\z)|<[^<>]*>|&#?\w+;"


def page_evidence(pages: DataFrame) -> DataFrame:
    """Extract `(page_id, text, declared, host)` from raw `(page_id, url, html)` rows."""
    return pages.select(
        "page_id",
        F.regexp_replace("html", _NON_PROSE_PATTERN, " ").alias("text"),
        F.regexp_extract("html", _DECLARED_LANGUAGE_PATTERN, 1).alias("declared"),
        F.regexp_extract("url", _HOST_PATTERN, 1).alias("host"),
    )


def document_evidence(documents: DataFrame) -> DataFrame:
    """Return `(doc_id, text, declared, host)` for plain documents, using `source` as the host."""
    declared = F.lit(None).cast("string").alias("declared")
    return documents.select("doc_id", "text", declared, F.col("source").alias("host"))


def identify_languages(
    evidence: DataFrame,
    profiles: LanguageProfiles,
    key: str,
    min_confidence: float = 0.5,
    smoothing: float = 10.0,
) -> DataFrame:
    """Predict the language of each `(key, text, declared, host)` row.

    Returns `(key, language, confidence, text_language, accepted)`. `confidence` is the posterior of
    `language`, and `text_language` is the prediction from the full text alone. A row is accepted if
    it contains letters and a known language reaches `min_confidence`. `smoothing` is the
    pseudo-count given to the parent level. Priors exclude the row's own vote (leave-one-out).

    A null or unknown declared language or host adds no evidence. Null or empty text is classified
    from the remaining evidence and is never accepted. Ties resolve to "und", then to the first
    code. Every row is classified and votes, including duplicates and rows with a null key. Other
    columns are ignored.
    """
    languages = profiles.languages
    with workspace(evidence.sparkSession, "languages") as store:
        scored = store(_score_texts(evidence, profiles, key))
        hosts = store(
            _sum_votes(scored, [*_LEVELS, "declared"], "vote", len(languages))
        )
        declared_votes = dict(
            _sum_votes(hosts, ["declared"], "vote", len(languages)).collect()
        )
        priors = _sum_votes(hosts, _LEVELS, "host_votes", len(languages))
        for level in _LEVELS[:-1]:
            votes = _sum_votes(hosts, [level], f"{level}_votes", len(languages))
            priors = lookup_join(priors, votes, [level])
        enriched = lookup_join(scored, priors.drop(*_LEVELS[:-1]), ["host"])
        schema = (
            f"{key} {scored.schema[key].dataType.simpleString()}, language string, "
            "confidence double, text_language string, n_letters bigint"
        )
        fused = map_partitions(
            enriched,
            _make_evidence_combiner(languages, declared_votes, smoothing, key),
            schema,
        )
        accepted = (
            (F.col("n_letters") > 0)
            & (F.col("language") != UNDETERMINED)
            & (F.col("confidence") >= min_confidence)
        )
        return materialize(
            fused.withColumn("accepted", accepted).drop("n_letters"), "languages"
        )


def _score_texts(
    evidence: DataFrame, profiles: LanguageProfiles, key: str
) -> DataFrame:
    """Compute each text's `likelihood` (normalised to sum to 1), `vote` and host components."""

    def score_chunk(chunk: pa.RecordBatch) -> Columns:
        log_likelihoods, n_letters = profiles.log_likelihoods(chunk["text"])
        likelihood = _normalise(
            np.exp(log_likelihoods - log_likelihoods.max(axis=1, keepdims=True))
        )
        return list(likelihood), list(likelihood * (n_letters > 0)[:, None]), n_letters

    declared = F.regexp_extract(F.lower("declared"), r"^\s*([a-z]+)", 1)
    cleaned = evidence.select(
        key,
        "text",
        F.when(declared.isin(*profiles.languages[1:]), declared).alias("declared"),
        F.nullif(F.btrim(F.lower("host"), F.lit(". ")), F.lit("")).alias("host"),
    )
    added_schema = "likelihood array<double>, vote array<double>, n_letters bigint"
    return derive_columns(
        cleaned, score_chunk, added_schema, [key, "declared", "host"]
    ).withColumns(
        {
            "domain": F.nullif(F.regexp_extract("host", _DOMAIN_PATTERN, 1), F.lit("")),
            "suffix": F.nullif(F.regexp_extract("host", r"\.([^.]+)$", 1), F.lit("")),
        }
    )


def _sum_votes(
    df: DataFrame, keys: Sequence[str], output_col: str, n_languages: int
) -> DataFrame:
    sums = [F.sum(F.col("vote")[i]) for i in range(n_languages)]
    return df.groupBy(*keys).agg(F.array(*sums).alias(output_col))


def _normalise(weights: np.ndarray) -> np.ndarray:
    return weights / weights.sum(axis=-1, keepdims=True)


def _to_matrix(lists: pa.ListArray, width: int) -> np.ndarray:
    """Convert equal-length lists to matrix rows, filling null lists with zeros."""
    matrix = np.zeros((len(lists), width))
    is_valid = lists.is_valid().to_numpy(zero_copy_only=False)
    matrix[is_valid] = lists.flatten().to_numpy().reshape(-1, width)
    return matrix


def _make_evidence_combiner(
    languages: Sequence[str],
    declared_votes: dict[str | None, list],
    smoothing: float,
    key: str,
) -> Callable[[Batches], Iterator[Columns]]:
    """Build the partition function that computes each row's language posterior.

    `declared_votes` holds the vote totals per declared language, with None for undeclared rows.
    """
    codes, width = np.array(languages), len(languages)
    all_votes = sum(map(np.array, declared_votes.values()), np.zeros(width))
    language_by_suffix = {
        suffix: code
        for code in languages
        for suffix in SUFFIXES_BY_LANGUAGE.get(code, ())
    }

    def combine_evidence(batch: pa.RecordBatch) -> Columns:
        likelihood = _to_matrix(batch["likelihood"], width)
        row_votes = _to_matrix(batch["vote"], width)

        def smooth_votes(votes: np.ndarray, parent_prior: np.ndarray) -> np.ndarray:
            return _normalise(
                np.maximum(votes - row_votes, 0) + smoothing * parent_prior
            )

        def build_hint_prior(hints: list[str | None]) -> np.ndarray:
            is_hint = np.array(hints, object)[:, None] == codes
            return _normalise(
                _HINT_RELIABILITY * is_hint + (1 - _HINT_RELIABILITY) * corpus_prior
            )

        corpus_prior = smooth_votes(all_votes, np.full(width, 1 / width))
        prior = build_hint_prior(
            [language_by_suffix.get(suffix) for suffix in batch["suffix"].to_pylist()]
        )
        for level in _LEVELS:
            prior = smooth_votes(_to_matrix(batch[f"{level}_votes"], width), prior)
        declared = batch["declared"].to_pylist()
        tag_votes = np.array(
            [declared_votes[tag] if tag else np.zeros(width) for tag in declared]
        )
        # By Bayes' rule, P(declared | language) ∝ P(language | declared) / P(language).
        posterior = _normalise(
            likelihood
            * smooth_votes(tag_votes, build_hint_prior(declared))
            / corpus_prior
            * prior
        )
        predicted = codes[posterior.argmax(axis=1)]
        text_language = codes[likelihood.argmax(axis=1)]
        return (
            batch[key],
            predicted,
            posterior.max(axis=1),
            text_language,
            batch["n_letters"],
        )

    return lambda batches: map(combine_evidence, batches)
