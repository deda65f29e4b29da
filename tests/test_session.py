"""The shared work folder comes from the session's checkpoint setting."""

from __future__ import annotations

from periodmart.session import checkpoint_root, new_work_dir, run_token


def test_work_dirs_live_under_the_checkpoint_folder(spark):
    root = checkpoint_root(spark)
    assert root == spark.sparkContext.getCheckpointDir()
    a, b = new_work_dir(spark, "x"), new_work_dir(spark, "x")
    assert a != b and a.startswith(root.rstrip("/") + "/x-")


def test_run_tokens_sort_by_time():
    tokens = [run_token() for _ in range(50)]
    assert len(set(tokens)) == 50
    assert [t[:20] for t in tokens] == sorted(t[:20] for t in tokens)
