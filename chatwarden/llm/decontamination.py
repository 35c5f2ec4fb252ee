"""Detection of benchmark contamination in training documents, using only DataFrame operations.

1. Select each item's rarest shingles as anchors, until the remaining shingles cannot reach the
   similarity threshold on their own. Every matching span must then contain an anchor, however it
   was edited (prefix filtering, Chaudhuri et al., 2006).
2. Join the shingle at every word position of every document against the anchors.
3. Compute the exact similarity between the item and each span of the passage around an anchor.

Only these candidate passages are shuffled. The benchmark is broadcast in shards of bounded size,
one at a time.
"""

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chatwarden.operators.frames import evaluate_once, lookup_join
from chatwarden.operators.scans import add_exclusive_prefix_sum
from chatwarden.sources.scratch import Store, materialize, workspace

_WORD_PATTERN = r"[a-z\p{L}\p{M}\p{N}]+"
# Exceeds any similarity rounding error, so a span exactly at the threshold contains an anchor.
_ROUNDING_MARGIN = 1e-9


@dataclass(frozen=True)
class LeakSearchConfig:
    """Matching criteria and broadcast shard size for leak detection.

    `min_similarity` is the weighted fraction of an item's distinct shingles that a span must
    contain. Each shingle has the IDF weight ln(1 + items / items containing it), which downweights
    template phrases. A span is 25% plus four words longer than the item, to allow for insertions.
    A shard has at most `shard_rows` anchors and shingles, plus those of its last item. Each shard
    requires one pass over the documents.
    """

    shingle_words: int = 5
    min_similarity: float = 0.8
    shard_rows: int = 2_000_000


def find_leaks(
    documents: DataFrame, benchmark: DataFrame, config: LeakSearchConfig | None = None
) -> DataFrame:
    """Return `(doc_id, item_id, similarity, word_start)` for each item found in a document.

    The input schemas are `(doc_id, text)` and `(item_id, text)`. Words are case-insensitive runs
    of letters, marks and digits, so punctuation and spacing between them are ignored. Every copy
    that meets the threshold is found, verbatim or edited, anywhere in a text of any length.
    `word_start` is the zero-based word offset of the most similar passage, the earliest on ties.

    Null or empty texts and items shorter than one shingle never match. Duplicate rows count once,
    rows with a null ID are dropped, extra columns are ignored, and an empty input produces an
    empty result.
    """
    config = config or LeakSearchConfig()
    docs = documents.filter(F.isnotnull("doc_id")).select(
        "doc_id", _hashed_words().alias("words")
    )
    with workspace(documents.sparkSession, "leaks") as store:
        items = store(_prepare_items(benchmark, config, store))
        shards = [row.shard for row in items.select("shard").distinct().collect()]
        shard_matches = []
        # Run one query per shard; a single query would broadcast all shards at once.
        for shard in shards or [0]:
            matches = _find_matches(docs, items.filter(F.col("shard") == shard), config)
            shard_matches.append(store(_best_matches(matches)))
        return materialize(
            _best_matches(reduce(DataFrame.union, shard_matches)), "leaks"
        )


def _best_matches(matches: DataFrame) -> DataFrame:
    """Keep the most similar match per document and item, breaking ties by earliest position."""
    best = F.max(F.struct("similarity", (-F.col("word_start")).alias("earliness")))
    best_per_pair = matches.groupBy("doc_id", "item_id").agg(best.alias("best"))
    word_start = (-F.col("best.earliness")).alias("word_start")
    return best_per_pair.select("doc_id", "item_id", "best.similarity", word_start)


def _hashed_words() -> Column:
    words = F.regexp_extract_all(
        F.lower(F.coalesce("text", F.lit(""))), F.lit(_WORD_PATTERN), 0
    )
    return F.transform(words, lambda word: F.xxhash64(word))


def _shingle_starts(length: int) -> Column:
    """Return shingle start offsets in `words`; an array shorter than `length` is one shingle."""
    return F.sequence(F.lit(0), F.greatest(F.size("words") - length, F.lit(0)))


def _shingle_at(start: Column, length: int) -> Column:
    return F.xxhash64(*(F.get("words", start + offset) for offset in range(length)))


def _shingles(length: int) -> Column:
    return F.transform(
        _shingle_starts(length), lambda start: _shingle_at(start, length)
    )


def _prepare_items(
    benchmark: DataFrame, config: LeakSearchConfig, store: Store
) -> DataFrame:
    """Compute each valid item's `shingles` and `weights` and assign it to a `shard`.

    Both arrays are sorted by descending weight. The first `n_anchors` shingles are the anchors,
    and a span is `span_length` shingles long.
    """
    items = store(
        benchmark.filter(F.isnotnull("item_id"))
        .select("item_id", _hashed_words().alias("words"))
        .distinct()
        .filter(F.size("words") >= config.shingle_words)
        .withColumn("item_no", F.monotonically_increasing_id())
    )
    shingle = F.explode(F.array_distinct(_shingles(config.shingle_words)))
    shingles = items.select("item_no", shingle.alias("shingle"))
    weight = F.log1p(items.count() / F.col("count")).alias("weight")
    weights = (
        lookup_join(shingles, shingles.groupBy("shingle").count(), ["shingle"], "inner")
        .groupBy("item_no")
        .agg(
            F.sort_array(F.collect_list(F.struct(weight, "shingle")), asc=False).alias(
                "entries"
            )
        )
        .selectExpr(
            "item_no", "entries.shingle AS shingles", "entries.weight AS weights"
        )
        .withColumn("n_anchors", _anchor_count(config))
    )
    padding = F.expr("size(words) DIV 8 + 2").cast("int")
    span_length = F.size("words") + 2 * padding - config.shingle_words + 1
    span_lengths = items.select("item_no", "item_id", span_length.alias("span_length"))
    weighted_items = store(span_lengths.join(weights, "item_no"))
    row_count = F.size("shingles").cast("bigint") + F.col("n_anchors")
    with_offsets = add_exclusive_prefix_sum(
        weighted_items, ["item_no"], row_count, "shard", store
    )
    return with_offsets.withColumn("shard", F.expr(f"shard DIV {config.shard_rows}"))


def _anchor_count(config: LeakSearchConfig) -> Column:
    """Return the length of the shortest `weights` prefix exceeding the allowed unmatched weight."""

    def extend_prefix(acc: Column, weight: Column) -> Column:
        updated = F.struct(
            (acc["spare"] - weight).alias("spare"), (acc["n"] + 1).alias("n")
        )
        return F.when(acc["spare"] >= 0, updated).otherwise(acc)

    budget = (1 - config.min_similarity + _ROUNDING_MARGIN) * _sum_weights(
        F.col("weights")
    )
    return F.aggregate(
        "weights", F.struct(budget.alias("spare"), F.lit(0).alias("n")), extend_prefix
    )["n"]


def _candidate_passages(
    docs: DataFrame, items: DataFrame, config: LeakSearchConfig
) -> DataFrame:
    """Return slices of `words`, starting at `passage_start`, covering all spans with an anchor."""
    anchor = F.explode(F.slice("shingles", 1, F.col("n_anchors")))
    anchors = items.select("item_no", "span_length", anchor.alias("shingle"))
    start = F.col("start")
    span_length = F.col("span_length")
    # Anchors in the same position bucket produce the same passage, so it is only scored once.
    bucket_start = start - start % span_length
    offset = F.greatest(bucket_start - span_length, F.lit(0))
    passage = F.slice(
        "words",
        offset + 1,
        bucket_start + 2 * span_length + config.shingle_words - offset,
    )
    return (
        docs.withColumn("start", F.explode(_shingle_starts(config.shingle_words)))
        .withColumn("shingle", _shingle_at(start, config.shingle_words))
        .join(F.broadcast(anchors), "shingle")
        .select(
            "doc_id", "item_no", offset.alias("passage_start"), passage.alias("words")
        )
        .distinct()
    )


def _find_matches(
    docs: DataFrame, items: DataFrame, config: LeakSearchConfig
) -> DataFrame:
    """Find the spans in `docs` that meet the similarity threshold for an item in one shard."""
    passages = _candidate_passages(docs, items, config).join(
        F.broadcast(items), "item_no"
    )
    # Each shingle's one-based rank among the item's shingles, or 0 if it is not in the item.
    ranks = F.transform(
        _shingles(config.shingle_words),
        lambda shingle: F.array_position("shingles", shingle).cast("int"),
    )
    # Only start at shared shingles: advancing a span to its first one never lowers its similarity.
    spans = (
        evaluate_once(passages, "ranks", ranks)
        .withColumn("item_weight", _sum_weights(F.col("weights")))
        .select("*", F.posexplode("ranks").alias("start", "rank"))
        .filter(F.col("rank") > 0)
    )
    span = F.slice("ranks", F.col("start") + 1, F.col("span_length"))
    matched_ranks = F.sort_array(F.array_distinct(F.array_remove(span, 0)))
    weight = _sum_weights(
        F.transform(matched_ranks, lambda rank: F.element_at("weights", rank))
    )
    word_start = (F.col("passage_start") + F.col("start")).cast("bigint")
    return (
        evaluate_once(spans, "similarity", F.round(weight / F.col("item_weight"), 12))
        .filter(F.col("similarity") >= config.min_similarity)
        .select("doc_id", "item_id", "similarity", word_start.alias("word_start"))
    )


def _sum_weights(weights: Column) -> Column:
    return F.aggregate(weights, F.lit(0.0), lambda acc, weight: acc + weight)
