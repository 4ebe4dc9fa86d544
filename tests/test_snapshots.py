"""Plans and snapshots are published as new table directories."""

import pytest

from fleetlog import jobs
from fleetlog.plans import snapshots


def test_catalog_changes_publish_snapshot_and_outcomes(spark, data_dir, tmp_path):
    folder = f"{data_dir}/sf0.001"
    out = jobs.write_catalog_changes(spark, folder, str(tmp_path))
    assert spark.read.parquet(f"{out}/hosts").count() == jobs.apply_host_changes(spark, folder).count()
    assert spark.read.parquet(f"{out}/logs").count() == jobs.apply_log_changes(spark, folder).count()
    assert spark.read.parquet(f"{out}/outcomes").count() == jobs.change_outcomes(spark, folder).count()
    assert spark.read.parquet(f"{out}/{snapshots.COMPLETE_MARKER}").collect()[0].tables == [
        "hosts", "logs", "outcomes"]
    again = jobs.write_catalog_changes(spark, folder, str(tmp_path))
    assert again != out


def test_sync_plan_and_results_are_written_as_tables(spark, data_dir, tmp_path):
    folder = f"{data_dir}/sf0.001"
    plan_dir = jobs.write_sync_plan(spark, folder, str(tmp_path))
    assert spark.read.parquet(f"{plan_dir}/log_plan").count() == jobs.sync_fleet(spark, folder).count()
    assert spark.read.parquet(f"{plan_dir}/host_plan").count() == jobs.plan_sync_hosts(spark, folder).count()
    res = jobs.write_sync_results(spark, folder, str(tmp_path))
    assert spark.read.parquet(f"{res}/configs").count() == jobs.render_after_sync(spark, folder).count()


def test_an_existing_snapshot_is_never_overwritten(spark, tmp_path):
    df = spark.range(3)
    target = str(tmp_path / "snap")
    snapshots.write_tables({"t": df}, target)
    with pytest.raises(Exception):
        snapshots.write_tables({"t": df}, target)
    assert spark.read.parquet(f"{target}/t").count() == 3


def test_refreshed_inventory_is_published_per_account(spark, data_dir, tmp_path):
    folder = f"{data_dir}/odd"
    out = jobs.write_refreshed_inventory(spark, folder, str(tmp_path))
    docs = spark.read.parquet(f"{out}/inventory")
    assert docs.count() == docs.select("account_key").distinct().count() > 0
    assert spark.read.parquet(f"{out}/rejects").count() == jobs.read_inventory_rejects(spark, folder).count()
