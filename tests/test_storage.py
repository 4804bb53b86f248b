from pathlib import Path

import pytest

from holdfast import storage
from holdfast.sources.merged_table import MergedTable, sum_by_key
from holdfast.storage import materialize, small_table
from tests.compare import collect_as_dict


def test_scratch_folder_is_under_checkpoint_dir(spark):
    assert (
        spark.conf.get("spark.checkpoint.dir")
        in storage.scratch_folder(spark, "test").path
    )


@pytest.mark.parametrize(
    "master", ["yarn", "spark://host:7077", "local-cluster[2,1,1024]"]
)
def test_cluster_never_falls_back_to_local_scratch_dir(master):
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        storage._local_scratch_dir(master)


def test_materialize_writes_to_session_checkpoint_dir(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.legacy.setCommandRejectsSparkCoreConfs", "false")
    session.conf.set("spark.checkpoint.dir", str(tmp_path))
    df = materialize(session.range(10))
    assert any(tmp_path.rglob("part-*")) and df.count() == 10


def test_merged_table_compacts_batches_and_ignores_uncommitted_writes(spark, store):
    schema = {"key": "string", "n": "bigint"}
    totals = MergedTable(store, schema, sum_by_key("key"), fanout=2)
    for batch_id in [0, 1, 2, 3, 3, 4, 5]:
        totals.upsert(
            batch_id,
            small_table(spark, [("all", 10**batch_id), (str(batch_id), 1)], schema),
        )
    (store / "0000000006-0000000006").replace(small_table(spark, [("all", -1)], schema))

    assert collect_as_dict(totals.read()) == {"all": 111_111} | dict.fromkeys(
        "012345", 1
    )
    assert collect_as_dict(
        totals.read(
            before=3, matching=small_table(spark, [("all",)], {"key": "string"})
        )
    ) == {"all": 111}
    assert totals.next_batch_id() == 6
    superseded = [
        tuple(map(int, Path(path).name.split("-")))
        for path in totals.superseded_folders()
    ]
    assert superseded == [(0, 0), (0, 1), (2, 2)]
