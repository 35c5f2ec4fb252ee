"""Current state, history and data quality checks for the blocklist and the banned word list."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from chatwarden.functions.keys import is_well_formed_key, is_unambiguous_key
from chatwarden.functions.text import has_word_edges, utf16_length
from chatwarden.functions.times import utc_day
from chatwarden.operators.changelog import (
    RuleHistory,
    active_keys,
    deciding_records,
    filter_keyed_records,
    rule_table,
    is_rule_enabled,
)
from chatwarden.operators.scans import add_global_row_number
from chatwarden.plans.loads import SECOND_LOAD_FROM, split_loads
from chatwarden.sources.inputs import Dataset, read_log, union_logs
from chatwarden.sources.outputs import replace_tables
from chatwarden.sources.schemas import RULE_LOGS
from chatwarden.sources.scratch import new_scratch_path


def blocklist_current(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the currently blocked pairs, each with the log record that determines its state."""
    effective_records = deciding_records(Dataset(spark, data_dir).read("block_log"))
    return effective_records.filter(is_rule_enabled()).select(
        F.col("record_key").alias("pair_key"), "log_offset", "record_ts"
    )


def banned_words_current(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the currently banned entries, numbered in the order that masking applies them."""
    entries = active_keys(Dataset(spark, data_dir).read("word_log"), "entry")
    return add_global_row_number(entries, "entry", "apply_order").withColumn(
        "mask_length", utf16_length("entry")
    )


def upsert_rules(spark: SparkSession, rule_log: str, output: str, load: int) -> None:
    """Merge one numbered load of block or word records into the rule table at `output`."""
    rule_table(spark, output).merge(load, read_log(spark, rule_log))


def blocklist_upsert(
    spark: SparkSession, data_dir: str, cut: str = SECOND_LOAD_FROM
) -> DataFrame:
    """Diff the blocklist before and after upserting the records from `cut` onward."""
    table = rule_table(spark, new_scratch_path(spark, "blocklist"))
    for load, records in enumerate(
        split_loads(Dataset(spark, data_dir).read("block_log"), cut)
    ):
        table.merge(load, records)

    def read_snapshot(load: int, value_col: str) -> DataFrame:
        snapshot = table.read(as_of=load).filter(F.isnotnull("record_value"))
        return snapshot.select("record_key", "record_value").toDF("pair_key", value_col)

    change_kind = (
        F.when(F.isnull("old_value"), "insert")
        .when(F.isnull("new_value"), "delete")
        .when(F.col("old_value") != F.col("new_value"), "update")
        .otherwise("keep")
    )
    joined = read_snapshot(0, "old_value").join(
        read_snapshot(1, "new_value"), "pair_key", "full"
    )
    return joined.withColumn("change_kind", change_kind)


def build_rule_history(
    spark: SparkSession, block_log: str, word_log: str, output: str
) -> DataFrame:
    """Write the validity periods of every block and word ban to `<output>/rule_periods`."""
    periods = {
        log_name: RuleHistory(read_log(spark, path), "rule_key").periods()
        for log_name, path in zip(RULE_LOGS, (block_log, word_log), strict=True)
    }
    return replace_tables(output, rule_periods=union_logs(periods))


def rule_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every block and word ban with the start and end of each validity period."""
    data = Dataset(spark, data_dir)
    output = new_scratch_path(spark, "rule-history")
    return build_rule_history(
        spark, data.path("block_log"), data.path("word_log"), output
    )


def rule_activity_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count records and enabled, disabled and active rules per log and day, filling date gaps."""
    logs = {name: Dataset(spark, data_dir).read(name) for name in RULE_LOGS}
    record_counts = (
        union_logs(logs)
        .groupBy("log_name", utc_day("record_ts").alias("record_day"))
        .agg(F.count("*").alias("n_records"))
    )
    change_counts = (
        union_logs(
            {name: RuleHistory(log, "rule_key").changes() for name, log in logs.items()}
        )
        .groupBy("log_name", utc_day("changed_at").alias("record_day"))
        .agg(
            F.count_if("is_active").alias("n_started"),
            F.count_if(~F.col("is_active")).alias("n_ended"),
        )
    )
    calendar = (
        record_counts.groupBy("log_name")
        .agg(F.sequence(F.min("record_day"), F.max("record_day")).alias("days"))
        .select("log_name", F.explode("days").alias("record_day"))
    )
    join_keys = ["log_name", "record_day"]
    running_window = Window.partitionBy("log_name").orderBy("record_day")
    return (
        calendar.join(record_counts, join_keys, "left")
        .join(change_counts, join_keys, "left")
        .fillna(0)
        .withColumn(
            "n_active",
            F.sum(F.col("n_started") - F.col("n_ended")).over(running_window),
        )
    )


def _lint_checks() -> dict[str, Column]:
    key = F.col("record_key")
    is_block = F.col("log_name") == "block_log"
    return {
        "null_key": key.isNull(),
        "odd_flag": ~F.col("record_value").isin("true", "false"),
        "bad_pair": is_block & ~is_well_formed_key(key),
        "self_block": is_block & is_well_formed_key(key) & ~is_unambiguous_key(key),
        "has_space": is_block & key.contains(" "),
        "bad_edge": ~is_block & ~has_word_edges(key),
        "not_lower": ~is_block & (F.lower(key) != key),
    }


def rule_lint(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag rule records that are likely to fail silently or have an unintended effect."""
    problems = F.array(
        *(F.when(condition, name) for name, condition in _lint_checks().items())
    )
    records = Dataset(spark, data_dir).read_logs(*RULE_LOGS)
    return records.select(
        "log_name", "log_offset", F.explode(F.array_compact(problems)).alias("problem")
    )


def rule_order_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find rules whose state contradicts their newest change due to a late-arriving record."""
    record = F.struct("log_offset", is_rule_enabled().alias("on"))
    return (
        filter_keyed_records(Dataset(spark, data_dir).read_logs(*RULE_LOGS))
        .groupBy("log_name", F.col("record_key").alias("rule_key"))
        .agg(
            F.max(record).alias("deciding"),
            F.max_by(record, F.struct("record_ts", "log_offset")).alias("newest"),
        )
        .filter(F.col("deciding.on") != F.col("newest.on"))
        .select(
            "log_name",
            "rule_key",
            F.col("deciding.log_offset").alias("deciding_offset"),
            F.col("newest.log_offset").alias("newest_offset"),
            F.col("deciding.on").alias("is_active"),
        )
    )
