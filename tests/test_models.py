"""Evaluate the models against held-out labels and patterns injected into synthetic data."""

import random
from datetime import UTC, datetime

import numpy as np
import pandas as pd
import pytest

from chatwarden.models.abuse import abuse_classifier
from chatwarden.models.anomalies import sender_anomalies
from chatwarden.models.block_risk import block_risk_model
from chatwarden.models.code_words import code_word_discovery
from chatwarden.models.profiles import sender_profiles
from chatwarden.sources.inputs import Dataset
from tests.support import brute_force
from tests.support.tables import (
    at,
    make_chat_message,
    query_files,
    make_active_rules,
    collect_tuples,
    write_dataset,
)

LABELLED_MESSAGES_SQL = """
    SELECT message_no, message_text, arg_max(abusive, (reviewed_at, review_no)) AS label
    FROM chat_messages JOIN message_reviews USING (message_no)
    WHERE abusive IS NOT NULL
    GROUP BY ALL
"""


def roc_auc(scores, is_positive):
    ranks = pd.Series(list(scores)).rank()
    is_positive = np.array(list(is_positive), dtype=bool)
    n_positive = is_positive.sum()
    n_negative = (~is_positive).sum()
    return (ranks[is_positive].sum() - n_positive * (n_positive + 1) / 2) / (
        n_positive * n_negative
    )


def read_rows(spark, data_dir, *tables):
    return {
        table: collect_tuples(Dataset(spark, data_dir).read(table)) for table in tables
    }


@pytest.mark.parametrize(
    ("data", "least_auc"), [("sample_data", 0.7), ("larger_data", 0.8)]
)
def test_abuse_classifier_meets_min_auc_on_held_out_labels(
    spark, request, tmp_path, data, least_auc
):
    data_dir = request.getfixturevalue(data)
    scores = (
        abuse_classifier(spark, data_dir, output=str(tmp_path)).toArrow().to_pandas()
    )
    held_out = scores.merge(query_files(data_dir, LABELLED_MESSAGES_SQL).to_pandas())
    auc = roc_auc(held_out.abuse_score, held_out.label)
    assert scores.abuse_score.between(0, 1).all() and scores.message_no.is_unique
    assert auc >= least_auc
    assert spark.read.parquet(
        str(tmp_path / "quality")
    ).first().roc_auc == pytest.approx(auc)


def test_held_out_labels_do_not_leak_into_abuse_scores(spark, awkward_data, tmp_path):
    tables = read_rows(
        spark, awkward_data, "chat_messages", "message_reviews", "word_log"
    )
    cutoff = datetime(2026, 3, 23, tzinfo=UTC)
    scored_ids = {
        row[0]
        for row in tables["chat_messages"]
        if row[6] >= cutoff and row[4] is not None
    }
    tables["message_reviews"] = [
        row for row in tables["message_reviews"] if row[1] not in scored_ids
    ]
    scores_without_labels = dict(
        collect_tuples(abuse_classifier(spark, write_dataset(tmp_path, **tables)))
    )
    assert scores_without_labels.keys() == scored_ids
    assert dict(collect_tuples(abuse_classifier(spark, awkward_data))) == pytest.approx(
        scores_without_labels, abs=1e-6
    )


def test_block_risk_predicts_future_blocks(spark, larger_data, tmp_path):
    risks = (
        block_risk_model(spark, larger_data, output=str(tmp_path)).toArrow().to_pandas()
    )
    future_blocks_sql = """
        SELECT split_part(record_key, ':', 2) AS sender_id FROM block_log
        WHERE record_value = 'true' AND record_ts >= '2026-03-16 00:00:00+00'
            AND regexp_full_match(record_key, '[^:]+:[^:]+')
            AND split_part(record_key, ':', 1) <> sender_id
    """
    blocked_senders = query_files(larger_data, future_blocks_sql)[
        "sender_id"
    ].to_pylist()
    auc = roc_auc(risks.risk, risks.sender_id.isin(blocked_senders))
    assert risks.risk.between(0, 1).all() and auc >= 0.68
    assert spark.read.parquet(
        str(tmp_path / "quality")
    ).first().roc_auc == pytest.approx(auc)


def test_rows_after_cutoff_do_not_leak_into_risk_scores(spark, awkward_data, tmp_path):
    tables = read_rows(spark, awkward_data, "chat_messages", "block_log", "word_log")
    pre_cutoff_tables = {
        name: [row for row in rows if row[-1] < at(days=14)]
        for name, rows in tables.items()
    }

    def compute_risks(data_dir):
        return dict(
            collect_tuples(
                block_risk_model(spark, data_dir).select("sender_id", "risk")
            )
        )

    assert compute_risks(awkward_data) == pytest.approx(
        compute_risks(write_dataset(tmp_path, **pre_cutoff_tables)), abs=1e-6
    )


@pytest.mark.parametrize("data", ["larger_data", "awkward_data"])
def test_profiles_are_compact_clusters(spark, request, data):
    senders = (
        sender_profiles(spark, request.getfixturevalue(data)).toArrow().to_pandas()
    )
    features = senders.drop(columns=["sender_id", "profile_no"])
    scaled_features = (features - features.mean()) / features.std(ddof=0)
    centroids = scaled_features.groupby(senders.profile_no).mean().to_numpy()
    sq_distances = ((scaled_features.to_numpy()[:, None] - centroids) ** 2).sum(axis=2)
    within_cluster_sq_distances = sq_distances[
        np.arange(len(senders)), senders.profile_no
    ]
    assert set(senders.profile_no) == set(range(5))
    assert (sq_distances.argmin(axis=1) == senders.profile_no).mean() >= 0.98
    assert (
        within_cluster_sq_distances.sum()
        <= 0.5 * (scaled_features.to_numpy() ** 2).sum()
    )


def test_identical_senders_share_one_profile(spark, tmp_path):
    messages = [
        make_chat_message(i, f"user{i % 3}", "ann", "made up") for i in range(30)
    ]
    profiles_df = sender_profiles(
        spark, write_dataset(tmp_path, chat_messages=messages)
    )
    assert collect_tuples(profiles_df.select("profile_no")) == [(0,)] * 3


def test_discovered_code_words_correlate_with_held_out_abuse_labels(spark, larger_data):
    code_words = {
        row.token for row in code_word_discovery(spark, larger_data, top=30).collect()
    }
    labelled_messages = collect_tuples(query_files(larger_data, LABELLED_MESSAGES_SQL))
    matched_labels = [
        label
        for _, text, label in labelled_messages
        if code_words & set(brute_force.tokens(text))
    ]
    assert len(code_words) == 30
    assert np.mean(matched_labels) > 2 * np.mean(
        [label for _, _, label in labelled_messages]
    )


def test_discovery_finds_injected_code_word_and_ignores_bulk_spam(spark, tmp_path):
    # Synthetic traffic: 10 of 100 senders use both a banned word and the code word `plum`.
    rng = random.Random(4)
    vocabulary = [f"word{i}" for i in range(50)]
    rows = [(f"spammer{i % 5}", "bad offer only today") for i in range(500)]
    for i in range(3000):
        abusive_words = rng.sample(["bad", "plum", "", ""], 2) if i % 100 < 10 else []
        rows.append(
            (f"user{i % 100}", " ".join(rng.sample(vocabulary, 5) + abusive_words))
        )
    rows += [(None, "bad plum"), ("user1", None), ("user1", "")]
    messages = [
        make_chat_message(i, sender, "ann", text)
        for i, (sender, text) in enumerate(rows)
    ]
    data_dir = write_dataset(
        tmp_path, chat_messages=messages, word_log=make_active_rules("bad")
    )
    ranked_tokens = [
        row.token for row in sorted(code_word_discovery(spark, data_dir).collect())
    ]
    assert ranked_tokens[0] == "plum" and not {"bad", "offer"} & set(ranked_tokens)


def test_flags_only_senders_deviating_from_their_baseline(spark, tmp_path):
    # 20 days of synthetic traffic: (sender, day, message count, recipient count, text).
    daily_activity = [
        (f"user{n}", day, 2 + (n + day) % 3, 2, "hi")
        for n in range(40)
        for day in range(20)
    ]
    daily_activity += [("busy bot", day, 100 + day, 100, "hi") for day in range(20)]
    daily_activity += [("always rude", day, 4, 2, "bad") for day in range(20)]
    daily_activity += [
        ("user1", 15, 60, 60, "hi"),
        ("user2", 16, 20, 1, "bad"),
        ("user3", 17, 60, 1, "hi"),
    ]
    daily_activity += [(None, 18, 90, 90, "bad"), ("newcomer", 19, 90, 90, None)]
    rows = [
        (sender, f"friend{n % n_recipients}", text, at(days=day))
        for sender, day, n_messages, n_recipients, text in daily_activity
        for n in range(n_messages)
    ]
    messages = [make_chat_message(i, *row) for i, row in enumerate(rows)]
    data_dir = write_dataset(
        tmp_path, chat_messages=messages, word_log=make_active_rules("bad")
    )
    anomalies = collect_tuples(
        sender_anomalies(spark, data_dir).select("sender_id", "record_day")
    )
    assert sorted(anomalies) == [
        ("user1", at(days=15).date()),
        ("user2", at(days=16).date()),
    ]
