"""Registry of the jobs and queries that can be run by name.

A job takes its input and output paths and is the entry point for a scheduler. A query takes a
dataset directory and returns a DataFrame; if it runs a job, that job writes to scratch space.
"""

from collections.abc import Callable

from chatwarden.models import abuse, anomalies, block_risk, code_words, profiles
from chatwarden.plans import (
    batch_reader,
    blocks,
    compaction,
    conduct,
    estimates,
    log_health,
    message_logs,
    moderation,
    networks,
    order_commits,
    orders,
    repair,
    rules,
    stored_messages,
    word_curation,
    word_usage,
)
from chatwarden.streaming import (
    counts,
    outbox_relay,
    resends,
    review_queue,
    rule_stores,
    sessions,
    strikes,
)
from chatwarden.streaming import moderation as live_moderation
from chatwarden.streaming import orders as live_orders


def _index_by_name(*functions: Callable) -> dict[str, Callable]:
    return {function.__name__: function for function in functions}


JOBS = _index_by_name(
    live_moderation.start_moderation,
    live_moderation.start_ordered_delivery,
    live_moderation.start_forwarding,
    outbox_relay.start_outbox_relay,
    live_orders.start_batch_reader,
    live_orders.start_order_audit,
    live_orders.start_order_flow,
    counts.start_outcome_counts,
    counts.start_sender_windows,
    counts.start_order_rates,
    resends.start_resend_filter,
    review_queue.start_review_queue,
    rule_stores.start_rule_stores,
    sessions.start_sessions,
    strikes.start_strike_alerts,
    moderation.backfill,
    moderation.replay,
    moderation.moderate_until_error,
    message_logs.ingest_messages,
    message_logs.filter_blocked,
    message_logs.collect_rejects,
    message_logs.publish_messages,
    repair.repair_messages,
    stored_messages.audit_masking,
    stored_messages.deliver_as_stamped,
    stored_messages.remoderate,
    stored_messages.upsert_inbox,
    rules.upsert_rules,
    rules.build_rule_history,
    compaction.compact_rule_logs,
    orders.publish_orders,
    orders.ingest_orders,
    orders.upsert_orders,
    batch_reader.read_order_batches,
    order_commits.resume_readers,
    estimates.summarise_audiences,
    estimates.build_block_prefilter,
)

QUERIES = _index_by_name(
    blocks.user_block_summary,
    blocks.most_blocked_weekly,
    blocks.block_stopped_messages,
    blocks.block_triggers,
    blocks.block_races,
    blocks.block_near_misses,
    blocks.block_evasion,
    blocks.pair_key_collisions,
    compaction.rule_log_compaction,
    conduct.sender_scorecard,
    conduct.recipient_exposure,
    conduct.pile_on_targets,
    conduct.repeat_offenders,
    conduct.bulk_campaigns,
    conduct.review_sample,
    estimates.audience_counts_approx,
    estimates.arrival_delay_approx,
    estimates.blocked_tokens_approx,
    estimates.block_prefilter_approx,
    log_health.log_scan_profile,
    log_health.order_offset_gaps,
    log_health.record_key_audit,
    message_logs.message_ingest,
    message_logs.block_filter,
    message_logs.message_rejects,
    message_logs.message_publish,
    message_logs.message_id_repeats,
    moderation.moderate_messages,
    moderation.moderate_point_in_time,
    moderation.moderate_strict,
    moderation.moderation_funnel_daily,
    networks.spam_rings,
    networks.sender_trust_rank,
    networks.offender_distance,
    networks.chat_communities,
    batch_reader.order_batches,
    order_commits.order_resume,
    order_commits.order_reader_lag,
    order_commits.order_commit_delay,
    order_commits.order_commit_rewinds,
    orders.order_publish,
    orders.order_ingest,
    orders.order_table_upsert,
    orders.order_reconcile,
    repair.message_repair,
    rules.blocklist_current,
    rules.banned_words_current,
    rules.blocklist_upsert,
    rules.rule_periods,
    rules.rule_activity_daily,
    rules.rule_lint,
    rules.rule_order_conflicts,
    stored_messages.block_lookup,
    stored_messages.mask_text,
    stored_messages.censorship_audit,
    stored_messages.remoderation_merge,
    stored_messages.inbox_upsert,
    word_curation.word_draft_impact,
    word_curation.word_draft_dry_run,
    word_curation.word_disguises,
    word_curation.word_near_spellings,
    word_curation.word_accuracy,
    word_curation.word_suggestions,
    word_usage.mask_spans,
    word_usage.word_hit_counts,
    word_usage.mask_overlap_leaks,
    word_usage.word_trends_daily,
    word_usage.word_ban_effect,
    counts.moderation_counts_stream,
    counts.sender_flood_stream,
    counts.order_rate_stream,
    live_moderation.moderate_stream,
    live_moderation.moderate_stream_live_rules,
    live_moderation.delivery_ordered_stream,
    outbox_relay.order_outbox_relay,
    live_orders.order_batch_reader_stream,
    live_orders.order_audit_stream,
    live_orders.order_round_trip,
    resends.resend_filter_stream,
    review_queue.block_after_message_stream,
    rule_stores.rule_stores_stream,
    sessions.chat_sessions_stream,
    strikes.sender_strikes_stream,
    abuse.abuse_classifier,
    anomalies.sender_anomalies,
    block_risk.block_risk_model,
    code_words.code_word_discovery,
    profiles.sender_profiles,
)
