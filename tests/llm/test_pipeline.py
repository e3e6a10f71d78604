"""The corpus pipeline from end to end, also over null rows, repeated ids and missing tables' rows."""

import os
from pathlib import Path

import corpus_pipeline
import pytest
from quaylake.llm.tables import read


@pytest.mark.parametrize("tables", ["sf0.001", "odd"])
def test_pipeline(spark, tables):
    lake = str(Path(os.environ["TEST_DATA_DIR"]) / tables)
    before = read(spark, lake, "documents")
    after = corpus_pipeline.run(spark, lake)
    assert 0 < after.count() < before.count()
    assert after.filter("NOT decodes OR n_tokens <> size(ids)").count() == 0


def test_each_stage_takes_an_empty_table(spark):
    lake = str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.001")
    docs = read(spark, lake, "documents").limit(0)
    for name, stage in corpus_pipeline.STAGES:
        result = stage(spark, docs, lake)
        assert result.count() == 0
        assert name == "tokens" or result.columns == docs.columns
