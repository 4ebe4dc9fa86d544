"""Applying requested catalog changes to a catalog snapshot.

Changes apply in (account_key, seq, change_id) order.  A change's effect
depends only on whether its target exists at that point, and existence
after a change is fixed by the change alone (a create leaves the target
present, a remove absent, an update as it was).  So the state before each
change is "the last create/remove before it", an ordered scan done with
:func:`fleetlog.functions.scan.prior_last`, and final attributes are "the
last applied change that set them", a ``max_by`` aggregate.  Nothing is
replayed row by row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetlog.functions import derived_key
from fleetlog.functions.scan import prior_last

# Log sources the catalog accepts.
LOG_SOURCES = ["token", "api", "agent", "syslog"]


def _empty(c: Column) -> Column:
    return c.isNull() | (c == "")


def validate_changes(changes: DataFrame) -> DataFrame:
    """One row per distinct change id with its rejection reason (first that
    applies) or null, and ``valid``; the change columns are kept."""
    d = changes.dropDuplicates(["change_id"])
    ent, op = F.col("entity"), F.col("op")
    reason = (F.when(_empty(F.col("account_key")), F.lit("no_account"))
              .when((ent == "log") & (op == "create") & ~F.coalesce(F.col("source").isin(LOG_SOURCES), F.lit(False)),
                    F.lit("bad_source"))
              .when((ent.isin("log", "rule") | ((ent == "host") & op.isin("update", "remove")))
                    & F.col("host_key").isNull(), F.lit("no_host"))
              .when((ent == "log") & op.isin("update", "remove") & F.col("log_key").isNull(), F.lit("no_log"))
              .when((ent == "host") & (op == "update") & _empty(F.col("host_name")) & _empty(F.col("location")),
                    F.lit("empty_update")))
    return d.withColumn("reason", reason).withColumn("valid", F.col("reason").isNull())


def _order() -> Column:
    return F.struct("seq", "change_id")


def _host_timeline(hosts: DataFrame, valid: DataFrame, log_events: bool) -> DataFrame:
    """Host and (optionally) log changes per (account, host) with the host's
    existence before each change and the last applied host removal before it."""
    init = hosts.select("account_key", "host_key", F.lit(True).alias("_init_host")).distinct()
    ents = ["host", "log"] if log_events else ["host"]
    ev = valid.filter(F.col("entity").isin(ents)).join(init, ["account_key", "host_key"], "left")
    is_host = F.col("entity") == "host"
    toggle = F.when(is_host & (F.col("op") == "create"), F.lit(True)).when(
        is_host & (F.col("op") == "remove"), F.lit(False))
    ev = prior_last(ev, ["account_key", "host_key"], "seq", "change_id", toggle, "_toggle_before")
    ev = ev.withColumn("host_exists", F.coalesce("_toggle_before", "_init_host", F.lit(False)))
    applied_host = (is_host & (((F.col("op") == "create") & ~F.col("host_exists"))
                               | (F.col("op").isin("update", "remove") & F.col("host_exists"))))
    ev = ev.withColumn("host_applied", F.when(is_host, applied_host))
    removed = F.when(is_host & (F.col("op") == "remove") & F.col("host_applied"), _order())
    return prior_last(ev, ["account_key", "host_key"], "seq", "change_id", removed, "_host_removed_before")


def change_timeline(hosts: DataFrame, valid: DataFrame) -> DataFrame:
    """Valid host and log changes in order per (account, host), each with the
    host's existence before it and the last applied host removal before it.
    Log rows carry no host toggle, so the host rows are exactly the host-only
    timeline: one timeline serves both the host and the log replay."""
    return _host_timeline(hosts, valid.filter("valid"), log_events=True)


def apply_host_changes(hosts: DataFrame, valid: DataFrame,
                       timeline: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
    """Next host snapshot and one outcome per host change.

    ``hosts``: (account_key, host_key, host_pos, host_name, location);
    ``valid``: validated changes (only valid host rows are used);
    ``timeline``: :func:`change_timeline` of the same inputs, when the caller
    already has it."""
    tl = timeline if timeline is not None else change_timeline(hosts, valid)
    ev = tl.filter(F.col("entity") == "host")
    is_create = F.col("op") == "create"
    name_val = F.when(is_create | ((F.col("op") == "update") & ~_empty(F.col("host_name"))),
                      F.struct(F.col("host_name").alias("v")))
    loc_val = F.when(is_create | ((F.col("op") == "update") & ~_empty(F.col("location"))),
                     F.struct(F.col("location").alias("v")))
    toggle = F.when(is_create, F.lit(True)).when(F.col("op") == "remove", F.lit(False))
    final = ev.groupBy("account_key", "host_key").agg(
        F.max_by(toggle, F.when(toggle.isNotNull(), _order())).alias("_last_toggle"),
        F.max_by(F.when(F.col("host_applied"), name_val), F.when(F.col("host_applied") & name_val.isNotNull(),
                                                                  _order())).alias("_name"),
        F.max_by(F.when(F.col("host_applied"), loc_val), F.when(F.col("host_applied") & loc_val.isNotNull(),
                                                                 _order())).alias("_loc"),
        F.min(F.when(F.col("host_applied") & is_create, F.col("seq"))).alias("_created_seq"))
    init = hosts.select("account_key", "host_key", "host_pos", "host_name", "location").dropDuplicates(
        ["account_key", "host_key"])
    max_pos = hosts.groupBy("account_key").agg(F.max("host_pos").alias("_max_pos"))
    nxt = final.join(init, ["account_key", "host_key"], "full").join(max_pos, "account_key", "left")
    exists = F.coalesce(F.col("_last_toggle"), F.col("host_pos").isNotNull())
    out = nxt.filter(exists).select(
        "account_key", "host_key",
        F.coalesce(F.col("host_pos").cast("long"),
                   F.coalesce("_max_pos", F.lit(-1)).cast("long") + 1 + F.col("_created_seq")).alias("host_pos"),
        F.when(F.col("_name").isNotNull(), F.col("_name.v")).otherwise(F.col("host_name")).alias("host_name"),
        F.when(F.col("_loc").isNotNull(), F.col("_loc.v")).otherwise(F.col("location")).alias("location"),
        F.col("host_pos").isNull().alias("is_new"))
    outcomes = ev.select("change_id", "entity", "op",
                         F.when(F.col("host_applied"), F.lit("applied")).otherwise(F.lit("no_op")).alias("outcome"))
    return out, outcomes


def apply_log_changes(hosts: DataFrame, logs: DataFrame, valid: DataFrame,
                      timeline: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
    """Next log snapshot and one outcome per log change, replaying host and
    log changes together so a log create sees whether its host exists then,
    and a host removal drops the host's logs.

    ``logs``: (account_key, host_key, log_key, log_pos, log_name, type,
    filename, port, follow, token); ``timeline``: as for
    :func:`apply_host_changes`."""
    full = timeline if timeline is not None else change_timeline(hosts, valid)
    tl = full.filter(F.col("entity") == "log")
    init_logs = logs.filter(F.col("log_key").isNotNull()).select(
        "account_key", "host_key", "log_key", F.lit(True).alias("_init_log")).distinct()
    tl = tl.join(init_logs, ["account_key", "host_key", "log_key"], "left")
    log_set = (F.when(F.col("op") == "create", F.struct(_order().alias("o"), F.col("host_exists").alias("v")))
               .when(F.col("op") == "remove", F.struct(_order().alias("o"), F.lit(False).alias("v"))))
    tl = prior_last(tl, ["account_key", "host_key", "log_key"], "seq", "change_id", log_set, "_set_before")
    hr, sb = F.col("_host_removed_before"), F.col("_set_before")
    exists_before = (F.when(sb.isNull(), F.coalesce("_init_log", F.lit(False)) & hr.isNull())
                     .when(hr.isNotNull() & (hr > sb["o"]), F.lit(False))
                     .otherwise(sb["v"]))
    tl = tl.withColumn("log_exists", exists_before)
    applied = (((F.col("op") == "create") & F.col("host_exists") & ~F.col("log_exists"))
               | (F.col("op").isin("update", "remove") & F.col("log_exists")))
    tl = tl.withColumn("log_applied", applied)
    outcomes = tl.select("change_id", "entity", "op",
                         F.when(F.col("log_applied"), F.lit("applied")).otherwise(F.lit("no_op")).alias("outcome"))

    # Final state per log: last create/remove versus the host's last applied removal.
    host_ev = full.filter(F.col("entity") == "host")
    host_removed = host_ev.filter((F.col("op") == "remove") & F.col("host_applied")).groupBy(
        "account_key", "host_key").agg(F.max(_order()).alias("_host_removed"))
    is_create = F.col("op") == "create"
    src = F.col("source")
    created = F.struct(
        F.col("log_name").alias("log_name"), src.alias("type"),
        F.when(src == "agent", F.col("filename")).alias("filename"),
        F.when(src == "syslog", F.col("port")).alias("port"),
        (src == "agent").alias("follow"),
        F.when(src == "token", derived_key("token", F.col("account_key"), F.col("host_key"), F.col("log_key"),
                                           F.col("change_id"))).alias("token"),
        F.col("seq").alias("seq"))
    name_val = F.when(F.col("log_applied") & (is_create | ((F.col("op") == "update") & ~_empty(F.col("log_name")))),
                      F.struct(F.col("log_name").alias("v")))
    final = tl.groupBy("account_key", "host_key", "log_key").agg(
        F.max_by(log_set, F.when(log_set.isNotNull(), _order())).alias("_last_set"),
        F.max_by(F.when(F.col("log_applied") & is_create, created),
                 F.when(F.col("log_applied") & is_create, _order())).alias("_created"),
        F.max_by(name_val, F.when(name_val.isNotNull(), _order())).alias("_name"))
    init = logs.filter(F.col("log_key").isNotNull()).select(
        "account_key", "host_key", "log_key", "log_pos", "log_name", "type", "filename", "port", "follow",
        "token").dropDuplicates(["account_key", "host_key", "log_key"])
    nxt = final.join(init, ["account_key", "host_key", "log_key"], "full").join(
        host_removed, ["account_key", "host_key"], "left")
    ls, hrm = F.col("_last_set"), F.col("_host_removed")
    exists = (F.when(ls.isNull(), F.col("log_pos").isNotNull() & hrm.isNull())
              .when(hrm.isNotNull() & (hrm > ls["o"]), F.lit(False))
              .otherwise(ls["v"]))
    c = F.col("_created")
    fresh = c.isNotNull()
    max_pos = logs.groupBy("account_key", "host_key").agg(F.max("log_pos").alias("_max_pos"))
    nxt = nxt.filter(exists).join(max_pos, ["account_key", "host_key"], "left")
    out = nxt.select(
        "account_key", "host_key", "log_key",
        F.when(fresh, F.coalesce("_max_pos", F.lit(-1)).cast("long") + 1 + c["seq"])
        .otherwise(F.col("log_pos").cast("long")).alias("log_pos"),
        F.when(F.col("_name").isNotNull(), F.col("_name.v")).otherwise(F.col("log_name")).alias("log_name"),
        F.when(fresh, c["type"]).otherwise(F.col("type")).alias("type"),
        F.when(fresh, c["filename"]).otherwise(F.col("filename")).alias("filename"),
        F.when(fresh, c["port"]).otherwise(F.col("port")).alias("port"),
        F.when(fresh, c["follow"]).otherwise(F.col("follow")).alias("follow"),
        F.when(fresh, c["token"]).otherwise(F.col("token")).alias("token"),
        fresh.alias("is_new"))
    return out, outcomes


def change_outcomes(valid: DataFrame, host_outcomes: DataFrame, log_outcomes: DataFrame) -> DataFrame:
    """One outcome per host or log change: 'rejected', 'applied' or 'no_op'."""
    rejected = valid.filter(~F.col("valid") & F.col("entity").isin("host", "log")).select(
        "change_id", "entity", "op", F.lit("rejected").alias("outcome"))
    return rejected.unionByName(host_outcomes).unionByName(log_outcomes)


def _label_removals(labels: DataFrame, ev: DataFrame) -> DataFrame:
    """The labels with the first change that removes each, if any."""
    removes = ev.filter(F.col("op") == "remove").groupBy("account_key", "label_id").agg(
        F.min(_order()).alias("_removed_at"))
    return labels.join(removes, ["account_key", "label_id"], "left")


def _label_creates(labels_removed: DataFrame, ev: DataFrame) -> DataFrame:
    """Label creates, and whether a label of the snapshot has the name then."""
    # Per name, until when a label of that name exists: never ends (null) if
    # one is never removed, else at the last removal.  One row per name.
    lifetime = labels_removed.groupBy("account_key", "name").agg(
        F.when(F.count_if(F.col("_removed_at").isNull()) > 0, F.lit(None))
        .otherwise(F.max("_removed_at")).alias("_ends"), F.lit(True).alias("_named"))
    creates = ev.filter(F.col("op") == "create").select(
        "account_key", F.col("label_name").alias("name"), "color", "seq", "change_id")
    found = F.col("_named").isNotNull() & (F.col("_ends").isNull() | (F.col("_ends") > _order()))
    return creates.join(lifetime, ["account_key", "name"], "left").withColumn("_found", found)


def apply_label_changes(labels: DataFrame, valid: DataFrame) -> DataFrame:
    """Next label snapshot.  Create is get-or-create by exact name: a label of
    that name existing at that point is kept unchanged; otherwise the first
    such create adds a new label (title and description equal to the name,
    vtype 'bar', active).  Remove by id drops the label (a missing id is a
    no-op).  ``labels``: (account_key, label_id, label_pos, name, title, desc,
    color, vtype, active)."""
    ev = valid.filter(F.col("valid") & (F.col("entity") == "label"))
    lab = _label_removals(labels, ev)
    fresh = _label_creates(lab, ev).filter(~F.col("_found")).groupBy("account_key", "name").agg(
        F.min_by(F.struct("color", "change_id"), _order()).alias("_first"))
    new_labels = fresh.select(
        "account_key", derived_key("label", F.col("account_key"), F.col("name"), F.col("_first.change_id"))
        .alias("label_id"), "name", F.col("name").alias("title"), F.col("name").alias("desc"),
        F.col("_first.color").alias("color"), F.lit("bar").alias("vtype"), F.lit(True).alias("active"),
        F.lit(True).alias("is_new"))
    kept = lab.filter(F.col("_removed_at").isNull()).select(
        "account_key", "label_id", "name", "title", "desc", "color", "vtype", "active",
        F.lit(False).alias("is_new"))
    return kept.unionByName(new_labels)


def apply_label_rule_changes(logs: DataFrame, rules: DataFrame, valid: DataFrame) -> DataFrame:
    """Next label-rule snapshot.  A rule change names its log by (host key,
    log name): the first such log in list order, else the change is a no-op.
    Create appends a rule (name, pattern, [label id]); remove drops the first
    remaining rule with that name on that log.

    Per (log, rule name) the rules form a queue (list order, creates
    appended, removes taking the front), so the removed rules are the first
    P of the queue, where P is the number of removes that found a rule: the
    total removes minus how far the running count would dip below zero."""
    ev = valid.filter(F.col("valid") & (F.col("entity") == "rule"))
    first_log = logs.filter(F.col("log_key").isNotNull()).groupBy("host_key", "log_name").agg(
        F.min_by("log_key", "log_pos").alias("log_key"))
    ev = ev.drop("log_key").join(first_log, ["host_key", "log_name"]).select(
        "log_key", F.col("label_name").alias("rule_name"), "op", "pattern", "label_id", "seq", "change_id")
    grp = ["log_key", "rule_name"]
    init = rules.select("log_key", "rule_name", "rule_key", "rule_pos", "pattern", "label_ids")
    n0 = init.groupBy(*grp).agg(F.count(F.lit(1)).alias("_n0"))
    delta = F.when(F.col("op") == "create", F.lit(1)).when(F.col("op") == "remove", F.lit(-1)).otherwise(F.lit(0))
    w = Window.partitionBy(*grp).orderBy("seq", "change_id").rowsBetween(Window.unboundedPreceding, 0)
    run = ev.join(n0, grp, "left").withColumn("_level", F.coalesce("_n0", F.lit(0)) + F.sum(delta).over(w))
    popped = run.groupBy(*grp).agg(
        (F.count_if(F.col("op") == "remove") + F.least(F.lit(0), F.min("_level"))).alias("_popped"))
    wi = Window.partitionBy(*grp).orderBy("rule_pos")
    initial_items = init.select(*grp, "rule_key", "pattern", "label_ids",
                                (F.row_number().over(wi) - 1).alias("_idx"), F.lit(False).alias("is_new"))
    wc = Window.partitionBy(*grp).orderBy("seq", "change_id")
    created = ev.filter(F.col("op") == "create").join(n0, grp, "left").select(
        *grp, derived_key("rule", F.col("log_key"), F.col("change_id")).alias("rule_key"), "pattern",
        F.array("label_id").alias("label_ids"),
        (F.coalesce("_n0", F.lit(0)) + F.row_number().over(wc) - 1).alias("_idx"), F.lit(True).alias("is_new"))
    items = initial_items.unionByName(created).join(popped, grp, "left")
    return items.filter(F.col("_idx") >= F.coalesce("_popped", F.lit(0))).select(
        "log_key", "rule_key", "rule_name", "pattern", "label_ids", "is_new")


def label_change_outcomes(logs: DataFrame, labels: DataFrame, rules: DataFrame, valid: DataFrame) -> DataFrame:
    """One outcome per label or rule change: 'rejected' with its reason,
    'applied', or 'no_op' when it finds nothing to do at its turn.

    A label create finds the name taken, a label remove no such label, a rule
    create no such log, a rule remove no such rule.  Null names and ids match
    nothing."""
    asked = valid.filter(F.col("entity").isin("label", "rule"))
    ev = asked.filter("valid")
    lab_ev = ev.filter(F.col("entity") == "label")
    lab = _label_removals(labels, lab_ev)
    removed = lab.filter(F.col("_removed_at").isNotNull()).select(F.col("_removed_at.change_id").alias("change_id"))
    fresh = _label_creates(lab, lab_ev).filter(~F.col("_found") | F.col("name").isNull())
    named = fresh.filter(F.col("name").isNotNull()).groupBy("account_key", "name").agg(
        F.min_by("change_id", _order()).alias("change_id"))
    created = fresh.filter(F.col("name").isNull()).select("change_id").union(named.select("change_id"))

    # Per (log, rule name), how many rules there are after each change if
    # removes could go below none.  A remove that reaches a new low below
    # none found no rule.
    first_log = logs.filter(F.col("log_key").isNotNull()).groupBy("host_key", "log_name").agg(
        F.min_by("log_key", "log_pos").alias("log_key"))
    rule_ev = ev.filter(F.col("entity") == "rule").select(
        "account_key", "host_key", "log_name", F.col("label_name").alias("rule_name"), "op", "seq", "change_id").join(
        first_log, ["host_key", "log_name"])
    grp = ["log_key", "rule_name"]
    present = rules.groupBy(*grp).agg(F.count(F.lit(1)).alias("_present"))
    turn = Window.partitionBy(*grp).orderBy("account_key", "seq", "change_id")
    delta = F.when(F.col("op") == "create", 1).when(F.col("op") == "remove", -1).otherwise(0)
    level = rule_ev.join(present, grp, "left").withColumn(
        "_level", F.coalesce("_present", F.lit(0)) + F.sum(delta).over(turn.rowsBetween(Window.unboundedPreceding, 0)))
    low = F.least(F.lit(0), F.coalesce(F.min("_level").over(turn.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
    ruled = level.withColumn("_low", low).filter((F.col("op") == "create") | (
        (F.col("op") == "remove") & F.col("rule_name").isNotNull() & (F.col("_level") >= F.col("_low"))))
    applied = removed.union(created).union(ruled.select("change_id")).distinct().withColumn("_applied", F.lit(True))
    return asked.join(applied, "change_id", "left").select(
        "change_id", "entity", "op",
        F.when(~F.col("valid"), "rejected").when(F.col("_applied"), "applied").otherwise("no_op").alias("outcome"), "reason")


def join_snapshot(hosts: DataFrame, logs: DataFrame) -> DataFrame:
    """Host and log snapshots as catalog rows: one per log, plus one per host
    without logs (log columns null)."""
    lg = logs.select("account_key", "host_key", "log_key", "log_pos", "log_name", "type", "filename", "port",
                     "follow", "token", F.col("is_new").alias("log_is_new"))
    return hosts.join(lg, ["account_key", "host_key"], "left")
