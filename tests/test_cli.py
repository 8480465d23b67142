from datetime import timedelta

import pytest

from taskloom.cli import JOBS, build_parser, main
from tests.build import NOW, create_call, task, make_id
from tests.compare import values


def test_help_documents_every_job(capsys):
    with pytest.raises(SystemExit):
        main(["--help"])
    help_text = capsys.readouterr().out
    assert all(name in help_text and job.__doc__ for name, job in JOBS.items())


def test_flags_are_parsed_by_parameter_type():
    def parse_args(*argv: str) -> dict:
        return vars(build_parser().parse_args([argv[0], "data", *argv[1:]]))

    args = parse_args("stuck_runs", "--as-of", "2024-01-31T00:00Z", "--timeout", "90")
    assert (args["as_of"], args["timeout"]) == (NOW, timedelta(minutes=90))
    assert parse_args("publish_state_snapshot", "--cap", "none")["cap"] is None
    assert (
        parse_args("delete_outcomes", "--protect-running", "false")["protect_running"]
        is False
    )
    assert parse_args("recode_legacy_states", "--mapping", '{"a": "b"}')["mapping"] == {
        "a": "b"
    }


def test_batch_job_saves_result(spark, data, out):
    data.add(tasks=[task(1, state="done"), task(2)])
    main(
        [
            "filter_tasks",
            data.path,
            "--state",
            "done",
            "--anchor",
            "none",
            "--save",
            out,
        ]
    )
    assert values(spark.read.parquet(out), "id") == [make_id(1)]


def test_streaming_job_accepts_files_per_batch_flag(spark, data, out, capsys):
    data.add(create_requests=[create_call("the-only-call")])
    main(["stream_create_tasks", data.path, "--out-dir", out, "--files-per-batch", "1"])
    assert "the-only-call" in capsys.readouterr().out
