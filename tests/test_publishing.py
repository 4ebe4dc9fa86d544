"""Documents and configs that are published say what the jobs computed."""

from fleetlog import jobs
from fleetlog.operators import render


def test_logs_with_one_slug_keep_their_own_token(spark):
    cat = spark.createDataFrame([
        ("a", "h", 0, "l0", "auth.log", "/var/log/auth.log", "t0"), ("a", "h", 1, "l1", "auth.log", "/srv/auth.log", "t1"),
        ("a", "h", 2, "l2", "my log, 'new'", "/var/log/x.log", "t2"),        # its name would break a directive
    ], "account_key string, host_key string, log_pos int, log_key string, log_name string, filename string, token string")
    row = render.render_forwarder_configs(cat, dialect="slug").collect()[0]
    lines = row.conf_text.splitlines()
    templates = {ln.split(",")[0].split()[1]: ln.split('"')[1].split()[0] for ln in lines if ln.startswith("$template")}
    assert templates == {"tpl_tag0": "t0", "tpl_tag1": "t1"} and row.tokened_logs == 2
    assert [ln.split(";")[1] for ln in lines if ln.startswith("if $programname == 'auth.log'")] == ["tpl_tag0", "tpl_tag1"]
    assert len({ln for ln in lines if ln.startswith("$InputFileStateFile")}) == 2
