"""Tests for running the corpus jobs from the command line."""

import runpy
import sys

from tests.helpers import read_dataset
from tripmetrics import cli


def test_writes_output_table_named_after_job(spark, odd_corpus, out, monkeypatch):
    monkeypatch.setattr(cli, "create_session", lambda name: spark)
    monkeypatch.setattr(
        sys,
        "argv",
        ["llm", "url_filter", "--data-dir", odd_corpus, "--output-dir", out],
    )
    runpy.run_module("tripmetrics.llm", run_name="__main__")
    assert spark.read.parquet(f"{out}/url_filter").count() == len(
        read_dataset(odd_corpus, "pages")
    )
