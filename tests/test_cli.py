"""Tests for the command-line interface, using synthetic log records."""

import pytest

from chatwarden.catalog import JOBS, QUERIES
from chatwarden.cli import build_parser, main
from tests.support.tables import (
    assert_same_rows,
    make_raw_message,
    make_log_record,
    make_active_rules,
    write_dataset,
)


@pytest.fixture
def log_options(tmp_path):
    messages = [
        make_raw_message(1, "ann", "bob", "bad day"),
        make_log_record(2, None, "{"),
    ]
    data_dir = write_dataset(
        tmp_path, message_log=messages, word_log=make_active_rules("bad")
    )
    log_args = [
        f"--{log}-log={data_dir}/{log}_log.parquet"
        for log in ("message", "block", "word")
    ]
    return [*log_args, f"--output={tmp_path}/output"]


def test_every_command_prints_help(capsys):
    parser = build_parser()
    for name in [*JOBS, *QUERIES]:
        with pytest.raises(SystemExit):
            parser.parse_args([name, "--help"])
        assert name in capsys.readouterr().out


def test_query_parses_typed_options_and_saves_result(spark, tmp_path):
    data_dir = write_dataset(tmp_path, block_log=make_active_rules("a:x", "b:x", "a:y"))
    options = ["--data-dir", data_dir, "--top", "1", "--save-to", str(tmp_path)]
    assert main(["most_blocked_weekly", *options]) == 0
    saved_df = spark.read.parquet(str(tmp_path / "most_blocked_weekly"))
    assert_same_rows(saved_df.select("user_id", "n_blockers"), [("x", 2)])


def test_streaming_job_processes_available_data_and_exits(spark, tmp_path, log_options):
    assert (
        main(["start_moderation", *log_options, f"--progress={tmp_path}/progress"]) == 0
    )
    (delivered,) = spark.read.parquet(f"{tmp_path}/output/delivered").collect()
    assert '"text":"*** day"' in delivered.record_value


def test_fail_fast_job_exits_with_error_on_malformed_record(spark, log_options, capsys):
    assert main(["moderate_until_error", *log_options]) == 1
    assert "offset 2: malformed" in capsys.readouterr().err
