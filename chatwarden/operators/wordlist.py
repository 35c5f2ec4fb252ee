"""Match messages against a word list at a cost independent of the list size.

Testing every entry against every text is O(entries * characters). Instead, each entry is indexed
by one anchor term that any matching text must contain. Each text is tokenized once and tested only
against its candidates: the few entries indexed by its terms. Most texts have no candidates.
"""

import json
from functools import cached_property

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from chatwarden.functions import masks
from chatwarden.functions.keys import fingerprint
from chatwarden.operators.changelog import RuleHistory, active_keys
from chatwarden.operators.frames import evaluate_once, lookup_join

# Indexes up to this size (about 50,000 typical entries) are inlined in the query plan to avoid a
# shuffle. Larger lists fall back to a join.
MAX_INLINE_BYTES = 8 * 1024**2

# Per-rule overhead in the index, excluding its strings.
_RULE_BYTES = 128
# Larger rules are collected only once the whole index is known to fit.
_SHORT_RULE_BYTES = 512

# Keep the index sparse so that most term lookups stop at an empty bucket.
_BUCKETS_PER_RULE = 8


class WordList:
    """Banned entries, applied to the `message_text` column of a batch DataFrame.

    `entries` has the column `entry`. If it also has `starts_at` and `ends_at`, an entry applies
    only to messages whose `record_ts` falls within that validity period.
    """

    def __init__(self, entries: DataFrame, max_inline_bytes: int = MAX_INLINE_BYTES):
        self.entries = entries
        self._max_inline_bytes = max_inline_bytes
        self._is_dated = "starts_at" in entries.columns

    @classmethod
    def current(cls, word_log: DataFrame) -> "WordList":
        """Build a word list from the currently banned entries."""
        return cls(active_keys(word_log, "entry"))

    @classmethod
    def when_stamped(cls, word_log: DataFrame) -> "WordList":
        """Build a word list that applies the entries banned as of each message's `record_ts`."""
        return cls(RuleHistory(word_log, "entry").periods())

    def listed_tokens(self) -> DataFrame:
        """Return the distinct lower-cased entries in a `token` column."""
        return self.entries.select(F.lower("entry").alias("token")).distinct()

    def mask(self, messages: DataFrame, output_col: str = "masked_text") -> DataFrame:
        """Add the masked text as `output_col`, preserving nulls."""
        masked = masks.mask_entries("message_text", "candidates")
        return (
            self._with_candidates(messages)
            .withColumn(output_col, masked)
            .drop("candidates")
        )

    def suspects(self, messages: DataFrame) -> DataFrame:
        """Return messages that may match an entry, with their `candidates` in masking order."""
        df = evaluate_once(self._with_candidates(messages), "candidates")
        return df.filter(F.isnotnull("message_text") & (F.size("candidates") > 0))

    def with_matches(self, messages: DataFrame) -> DataFrame:
        """Add `matches`: the entries that match the text, each tested independently."""
        matched_entries = F.filter(
            "candidates", lambda entry: masks.matches("message_text", entry)
        )
        return evaluate_once(
            self._with_candidates(messages), "matches", matched_entries
        ).drop("candidates")

    def matches(self, messages: DataFrame) -> DataFrame:
        """Return one row per message and matching `entry`, testing each entry independently."""
        return (
            self.with_matches(messages)
            .withColumn("entry", F.explode("matches"))
            .drop("matches")
        )

    @cached_property
    def _rules(self) -> DataFrame:
        validity_cols = ("starts_at", "ends_at") if self._is_dated else ()
        return self.entries.filter(F.col("entry") != "").select(
            masks.anchor_term("entry").alias("anchor"),
            masks.required_substring("entry").alias("stretch"),
            "entry",
            *(F.unix_micros(name).alias(name) for name in validity_cols),
        )

    @cached_property
    def _inline_index(self) -> Column | None:
        """The rules as a literal array of hash buckets, or None if the list is too large.

        A map literal would be simpler, but Spark map lookups are linear scans.
        """
        rule_size = F.octet_length(F.concat("anchor", "stretch", "entry")) + _RULE_BYTES

        def collect_rules(max_rule_bytes: int) -> list[Row]:
            rule = F.when(rule_size <= max_rule_bytes, F.struct("*"))
            hashed_rules = self._rules.select(F.hash("anchor"), rule_size, rule)
            return hashed_rules.limit(
                self._max_inline_bytes // _RULE_BYTES + 1
            ).collect()

        rule_rows = collect_rules(_SHORT_RULE_BYTES)
        if sum(n_bytes for _, n_bytes, _ in rule_rows) > self._max_inline_bytes:
            return None
        if any(rule is None for _, _, rule in rule_rows):
            rule_rows = collect_rules(self._max_inline_bytes)
        buckets = [[] for _ in range(_BUCKETS_PER_RULE * len(rule_rows) + 1)]
        for anchor_hash, _, rule in rule_rows:
            buckets[anchor_hash % len(buckets)].append(rule.asDict())
        index_json = json.dumps(
            [bucket or None for bucket in buckets], ensure_ascii=False
        )
        return F.from_json(F.lit(index_json), ArrayType(ArrayType(self._rules.schema)))

    def _with_candidates(self, messages: DataFrame) -> DataFrame:
        normalised = messages.withColumn(
            "_folded", masks.normalise_for_search("message_text")
        )
        if self._inline_index is None:
            df = _join_rules(normalised, self._rules)
            rules = F.filter(F.coalesce("_rules", F.array()), _contains_rule_substring)
        else:
            df = normalised
            rules = _look_up_rules(self._inline_index)
        if self._is_dated:
            rules = F.filter(rules, _is_rule_active)
        # Spark sorts strings by their UTF-8 bytes, which matches the masking order.
        candidates = F.sort_array(F.array_distinct(rules["entry"]))
        return df.select(*messages.columns, candidates.alias("candidates"))


def _look_up_rules(index: Column) -> Column:
    """Look up candidate rules for the row's normalised text in an inline index."""

    def get_bucket(term: Column) -> Column:
        return F.get(index, F.pmod(F.hash(term), F.size(index)))

    def get_rules_for_term(term: Column) -> Column:
        return F.filter(
            get_bucket(term),
            lambda rule: (rule["anchor"] == term) & _contains_rule_substring(rule),
        )

    terms = F.filter(
        masks.search_terms("_folded"), lambda term: get_bucket(term).isNotNull()
    )
    return F.flatten(F.transform(F.array_distinct(terms), get_rules_for_term))


def _join_rules(messages: DataFrame, rules: DataFrame) -> DataFrame:
    """Add `_rules`: the rules whose anchor occurs in the normalised text, or null if none do."""
    keyed_messages = messages.withColumn("_text_id", fingerprint("message_text"))
    terms = F.array_distinct(masks.search_terms("_folded"))
    message_terms = keyed_messages.select("_text_id", F.explode(terms).alias("anchor"))
    rules_by_text = (
        lookup_join(message_terms, rules, ["anchor"], "inner")
        .groupBy("_text_id")
        .agg(F.collect_set(F.struct(*rules.columns)).alias("_rules"))
    )
    return lookup_join(keyed_messages, rules_by_text, ["_text_id"])


def _contains_rule_substring(rule: Column) -> Column:
    return F.col("_folded").contains(rule["stretch"])


def _is_rule_active(rule: Column) -> Column:
    record_micros = F.unix_micros("record_ts")
    return (rule["starts_at"] <= record_micros) & (
        rule["ends_at"].isNull() | (record_micros < rule["ends_at"])
    )
