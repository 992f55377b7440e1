"""Intermediate tables: kept in general, deleted at the end of a block that asks for it."""

import glob

from ledgerline.session import checkpoint_dir, passing_tables, stored


def test_only_tables_stored_inside_the_block_are_deleted(spark):
    folder = checkpoint_dir(spark).removeprefix("file:")
    kept = stored(spark.range(3))
    before = set(glob.glob(f"{folder}/stored-*"))
    with passing_tables(spark):
        assert stored(spark.range(5)).count() == 5
        assert len(set(glob.glob(f"{folder}/stored-*")) - before) == 1
    assert set(glob.glob(f"{folder}/stored-*")) == before and before and kept.count() == 3
