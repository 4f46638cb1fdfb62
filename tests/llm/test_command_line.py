"""Tests for running individual corpus operators from the CLI."""

import pytest

from starwharf.llm.__main__ import main
from starwharf.llm.queries import JOBS
from tests.llm.corpus import write_corpus_dataset
from tests.support import rows


def test_prints_or_saves_result(spark, tmp_path, capsys):
    data_dir = write_corpus_dataset(tmp_path, pages=[(1, "https://example.com/de/1")])
    main(["url_verdicts", data_dir])
    assert "com/de/" in capsys.readouterr().out
    main(["url_verdicts", data_dir, "--save", f"{tmp_path}/verdicts"])
    assert rows(spark.read.parquet(f"{tmp_path}/verdicts"), "page_id", "verdict") == [
        (1, "block")
    ]


def test_help_lists_all_jobs(capsys):
    with pytest.raises(SystemExit):
        main(["--help"])
    assert set(capsys.readouterr().out.split()) >= JOBS.keys()
