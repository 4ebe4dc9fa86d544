"""Each query with reference SQL gives the same rows as DuckDB running it."""

import pytest

from fleetlog import jobs
from fleetlog.oracle import reference_sql
from tests.compare import TABLES, diff, duck, rows_of_duck, rows_of_spark

SQL = reference_sql()


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(SQL))
def test_matches_reference_sql(spark, data_dir, name, scale):
    folder = f"{data_dir}/{scale}"
    df = getattr(jobs, name)(spark, folder)
    cols = df.columns
    got = rows_of_spark(df, cols)
    want = rows_of_duck(duck(folder, TABLES), SQL[name], cols)
    only_spark, only_sql = diff(got, want)
    assert not only_spark and not only_sql, (len(got), len(want), only_spark, only_sql)
