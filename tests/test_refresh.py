"""Batches of the refresh that follows arriving log files."""

from ledgerlens.streaming.refresh import batch_sizes


def test_long_backlog_needs_few_batches():
    assert batch_sizes(0, 12, 3) == [3, 3, 3, 3] and batch_sizes(100, 4, 1) == [4]
    sizes = [batch_sizes(0, files, 3) for files in (120, 1200)]
    assert [sum(s) for s in sizes] == [120, 1200] and [len(s) for s in sizes] == [10, 16]
