"""Results do not depend on how the work is partitioned."""

from fleetlog import jobs
from tests.compare import rows_of_spark

JOBS = ["sync_fleet", "apply_catalog_changes", "apply_sync_plan", "label_lines", "line_volume", "upsert_instances"]


def test_shuffle_partition_count_changes_no_result(spark, data_dir):
    folder = f"{data_dir}/odd"
    before = spark.conf.get("spark.sql.shuffle.partitions")
    results = []
    try:
        for n in ["1", "13"]:
            spark.conf.set("spark.sql.shuffle.partitions", n)
            jobs.release_inputs()
            results.append({name: rows_of_spark(df, df.columns)
                            for name, df in ((j, getattr(jobs, j)(spark, folder)) for j in JOBS)})
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
        jobs.release_inputs()
    for name in JOBS:
        assert results[0][name] == results[1][name], name
