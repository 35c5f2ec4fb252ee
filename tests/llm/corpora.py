"""Helpers for building small test corpora. All texts are synthetic."""

from random import Random

import pyarrow as pa
from pyspark.sql import functions as F

SYLLABLES = {
    "en": "th er on an re he in ed nd ha at ing wh sh".split(),
    "de": "sch ung keit ge be ver ein ach tz pf ü ö ä lich".split(),
    "fr": "eau aux oi ou é è ment ier que elle ç tre eux ai".split(),
}

# Column names that the operators use internally and that input columns could collide with.
CONFLICTING_COLUMNS = (
    "score label weight count rank row key fingerprint node component_id words start size span ids "
    "position row_no levels host declared vote content metadata fields language item_id confidence"
).split()


def generate_text(seed, n_words, lang="en"):
    rng = Random(seed)
    words = (rng.choices(SYLLABLES[lang], k=rng.randint(1, 3)) for _ in range(n_words))
    return " ".join(map("".join, words))


def make_df(spark, rows, schema):
    """Create a DataFrame from `rows`, adding `CONFLICTING_COLUMNS` to expose name collisions."""
    names = [field.split()[0] for field in schema.split(", ")]
    columns = [[row[i] for row in rows] for i in range(len(names))]
    df = spark.createDataFrame(pa.table(columns, names), schema)
    return df.withColumns(
        {name: F.lit("x") for name in CONFLICTING_COLUMNS if name not in names}
    )


def texts(spark, rows):
    return make_df(spark, rows, "doc_id bigint, text string")


def make_labels_df(spark, rows):
    return make_df(spark, rows, "doc_id bigint, label int")


def sorted_rows(df):
    return sorted(map(tuple, df.collect()), key=repr)
