"""A Bloom filter that is built, stored and queried as a table, so it scales beyond one machine.

All bits of a key are in one 64-bit word, so a lookup is a single equi-join. At two bytes per key,
the false positive rate is about 0.5%.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chatwarden.operators.frames import lookup_join

_KEYS_PER_WORD = 4
_BITS_SET_PER_KEY = 6
_WORDS_PER_ROW = 1024

# Maximum size of a filter broadcast to every task: 16 MB, or 8 million keys at two bytes each.
MAX_BROADCAST_WORDS = 2 * 1024**2


def _word_index(key_col: str, n_words: int) -> Column:
    return F.pmod(F.xxhash64(key_col), n_words)


def _bits(key_col: str) -> Column:
    one = F.lit(1).cast("bigint")
    hashes = [F.hash(F.lit(seed), key_col) for seed in range(1, _BITS_SET_PER_KEY + 1)]
    # `shiftleft` uses only the lowest six bits of the shift amount.
    bits = [F.call_function("shiftleft", one, shift) for shift in hashes]
    return reduce(lambda mask, bit: mask.bitwiseOR(bit), bits)


def build_filter(keys: DataFrame, key_col: str) -> DataFrame:
    """Build a Bloom filter of the distinct keys in `key_col`, as `(first_word, words)` rows."""
    return _build_filter_rows(keys, key_col, _words_needed(keys))


def _words_needed(keys: DataFrame) -> int:
    return keys.count() // _KEYS_PER_WORD + 1


def _build_filter_rows(keys: DataFrame, key_col: str, n_words: int) -> DataFrame:
    zero_words = keys.sparkSession.range(n_words).withColumn("bits", F.lit(0))
    word_index = F.col("word_no")
    return (
        keys.select(
            _word_index(key_col, n_words).alias("word_no"), _bits(key_col).alias("bits")
        )
        .union(zero_words)
        .groupBy(word_index)
        .agg(F.bit_or("bits").alias("bits"))
        .groupBy((word_index - word_index % _WORDS_PER_ROW).alias("first_word"))
        .agg(
            F.sort_array(F.collect_list(F.struct(word_index, "bits")))["bits"].alias(
                "words"
            )
        )
    )


def flag_possible_members(
    df: DataFrame, key_col: str, bloom: DataFrame, flag_col: str
) -> DataFrame:
    """Add `flag_col`, which is false only if the row's key is definitely not in the filter."""
    (n_words,) = bloom.agg(F.sum(F.size("words"))).first()
    words = bloom.select(
        "first_word", F.posexplode("words").alias("index", "_word")
    ).select((F.col("first_word") + F.col("index")).alias("_word_no"), "_word")
    probes = df.withColumns(
        {"_word_no": _word_index(key_col, n_words), "_bits": _bits(key_col)}
    )
    all_bits_set = F.col("_word").bitwiseAND(F.col("_bits")) == F.col("_bits")
    return lookup_join(probes, words, ["_word_no"]).select(
        *df.columns, all_bits_set.alias(flag_col)
    )


def split_by_bloom_filter(
    df: DataFrame, keys: DataFrame, key_col: str, max_words: int = MAX_BROADCAST_WORDS
) -> tuple[DataFrame, DataFrame]:
    """Split `df`, without shuffling it, into rows whose `key_col` may be in `keys` and the rest.

    Only the first result needs to be joined with `keys`. Too many keys for `max_words` cause more
    false positives, but never false negatives. Each result scans `df` separately.
    """
    n_words = min(_words_needed(keys), max_words)
    sorted_chunks = F.sort_array(F.collect_list(F.struct("first_word", "words")))
    words = (
        _build_filter_rows(keys, key_col, n_words)
        .select(F.flatten(sorted_chunks["words"]))
        .scalar()
    )
    word = F.get(words, _word_index(key_col, n_words).cast("int"))
    missing_bits = _bits(key_col).bitwiseAND(F.bitwise_not(word))
    return df.filter(missing_bits == 0), df.filter(missing_bits != 0)
