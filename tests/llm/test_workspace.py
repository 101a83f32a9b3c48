from pathlib import Path
from urllib.parse import urlparse

import pytest

from starsmelt.llm.workspace import Workspace


def get_storage_folder(df):
    return Path(urlparse(df.inputFiles()[0]).path).parent


def test_deletes_superseded_tables_and_keeps_only_result_on_exit(spark):
    with Workspace(spark, "chain") as workspace:
        first_df = workspace.supersede(spark.range(10))
        first_folder = get_storage_folder(first_df)
        second_df = workspace.supersede(first_df.filter("id < 5"))
        second_folder = get_storage_folder(second_df)
        assert second_folder.exists() and not first_folder.exists()
        result_df = workspace.result(second_df.filter("id < 3"))
    assert not second_folder.exists() and result_df.count() == 3


def test_keeps_previous_table_when_replacement_write_fails(spark):
    with Workspace(spark, "chain") as workspace:
        first_df = workspace.supersede(spark.range(10))
        with pytest.raises(Exception, match="planned failure"):
            workspace.supersede(
                first_df.selectExpr(
                    "IF(id = 7, raise_error('planned failure'), id) AS id"
                )
            )
        assert first_df.count() == 10
