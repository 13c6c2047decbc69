"""Tests for scratch directories and atomic publishing."""

import re
from types import SimpleNamespace

import pytest
from hypothesis import given
from hypothesis import strategies as st

from landfall.errors import ConcurrentWriteError, LandfallError
from landfall.session import run_concurrently
from landfall.sources.catalog import encode_table_name, decode_table_name
from landfall.sources.storage import Folder, scratch_scope


def test_staged_write_is_hidden_until_published_and_discarded_on_conflict(
    folder, tmp_path
):
    target = folder / "result"
    with pytest.raises(ConcurrentWriteError), target.publishing() as outer_staging:
        outer_staging.write_text("note", "second")
        assert folder.names() == []
        with target.publishing() as inner_staging:
            inner_staging.write_text("note", "first")
    assert folder.read_text("result/note") == "first"
    assert [path.name for path in tmp_path.iterdir()] == ["result"]


@given(st.text(min_size=1) | st.text("0X24_$", min_size=1))
def test_table_name_encoding_uses_safe_characters_and_round_trips(name):
    assert re.fullmatch("[A-Z0-9][A-Z0-9_]*", encode_table_name(name))
    assert decode_table_name(encode_table_name(name)) == name.upper()


def test_scratch_scope_removes_only_dirs_created_within_it(spark):
    unscoped_dir = Folder.scratch(spark)
    with scratch_scope():
        scoped_dirs = [
            Folder.scratch(spark),
            *run_concurrently(spark, [lambda: Folder.scratch(spark)]),
        ]
        assert all(folder.exists() for folder in scoped_dirs)
    assert not any(folder.exists() for folder in scoped_dirs)
    assert unscoped_dir.exists()


def test_scratch_is_created_under_shared_checkpoint_dir(spark):
    scratch = Folder.scratch(spark)
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    assert scratch.path.startswith(Folder(spark, checkpoint_dir).path + "/")


def test_scratch_raises_on_cluster_without_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(LandfallError, match="spark.checkpoint.dir"):
        Folder.scratch(SimpleNamespace(conf={}, sparkContext=context))
