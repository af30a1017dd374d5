"""Intermediate tables of the training-text operators."""

import os
from urllib.parse import urlparse

import pytest

from tablewright.llm.storage import stored, stored_alone


def test_only_the_result_stays(spark):
    folders = []

    def build(fail=False):
        part = stored(spark.range(5), "part")
        folders.append(os.path.dirname(urlparse(part.inputFiles()[0]).path))
        if fail:
            raise ValueError("made up for the test")
        return part.where("id > 1")

    result = stored_alone(spark, build, "result")
    assert result.count() == 3
    with pytest.raises(ValueError):
        stored_alone(spark, lambda: build(fail=True), "result")
    kept = stored(spark.range(2), "kept")  # outside of both, so nothing deletes it
    assert kept.count() == 2
    assert len(folders) == 2 and not any(map(os.path.exists, folders))
