"""Tests for reading raw CSV directories and writing prediction files."""

import math

import pytest
from cellcast.plans import sql
from cellcast.storage import literal_table, write_output
from tests.support import values


def predictions(spark, rows):
    return literal_table(spark, rows, "row_id bigint, demand double")


@pytest.mark.parametrize("target", [".", "notes.txt"])
def test_write_output_does_not_overwrite_unrelated_files(spark, tmp_path, target):
    (tmp_path / "notes.txt").write_text("keep me")
    with pytest.raises(FileExistsError, match="not an earlier output"):
        write_output(spark.range(1), str(tmp_path / target))
    assert (tmp_path / "notes.txt").read_text() == "keep me"
