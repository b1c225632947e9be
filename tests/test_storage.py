"""Tests that a scratch scope deletes only its own temporary tables on exit."""

import pytest

from tests.support.rows import assert_same_rows
from weirworks.storage import (
    list_names,
    materialize,
    materialize_with_cleanup,
    resolve_output_folder,
    create_scratch_folder,
    scratch_scope,
    get_shared_root,
)


def list_shared_names(spark) -> set[str]:
    return set(list_names(spark, get_shared_root(spark)))


def test_scratch_scope_preserves_existing_tables_and_outputs(spark):
    existing_df = materialize(spark.range(3))
    names_before = list_shared_names(spark)
    with scratch_scope():
        output_dir = resolve_output_folder(spark, None, "kept")
        materialize(existing_df).write.parquet(output_dir)
    assert list_shared_names(spark) == names_before | {output_dir.rpartition("/")[2]}
    assert_same_rows(spark.read.parquet(output_dir), existing_df)


def test_materialize_with_cleanup_keeps_only_result_until_outer_scope_exits(spark):
    names_before = list_shared_names(spark)
    with scratch_scope():
        result_df = materialize_with_cleanup(
            spark, lambda: materialize(spark.range(3)).filter("id > 0")
        )
        assert len(list_shared_names(spark) - names_before) == 1
        assert_same_rows(result_df, [(1,), (2,)])
    assert list_shared_names(spark) == names_before


def test_scratch_scope_cleans_up_on_error(spark):
    names_before = list_shared_names(spark)
    with pytest.raises(RuntimeError), scratch_scope():
        create_scratch_folder(spark)
        raise RuntimeError
    assert list_shared_names(spark) == names_before
