"""Tests for running corpus jobs from the command line."""

import pytest

from kerbline.llm import __main__ as command_line


def test_cli_writes_job_result_and_output_files(
    spark, small_dir, tmp_path, monkeypatch
):
    monkeypatch.setattr(command_line, "build_session", lambda master: spark)
    command_line.main(
        [
            "document_fingerprints",
            "--data",
            small_dir,
            "--save",
            str(tmp_path / "saved"),
        ]
    )
    assert spark.read.parquet(str(tmp_path / "saved")).columns == [
        "doc_id",
        "fingerprint",
    ]
    command_line.main(
        ["archived_pages", "--data", small_dir, "--output", str(tmp_path / "archive")]
    )
    assert list(tmp_path.glob("archive/bundles/*.warc.zst"))
    with pytest.raises(SystemExit):
        command_line.main(["packed_tokens", "--data", small_dir])
