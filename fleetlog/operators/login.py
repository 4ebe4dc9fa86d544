"""Choosing the login user of each instance from recorded probes."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlog.functions import blank_to_null
from fleetlog.operators.selection import DEFAULT_USERNAMES, tag


def login_candidates(instances: DataFrame, usernames: Sequence[str] = DEFAULT_USERNAMES) -> DataFrame:
    """(instance_id, cand_pos, username): the 'user' tag alone when set, else
    the default list in order."""
    own = blank_to_null(tag("user"))
    cands = F.when(own.isNotNull(), F.array(own)).otherwise(F.array(*[F.lit(u) for u in usernames]))
    return instances.select("instance_id", F.posexplode(cands).alias("cand_pos", "username"))


def pick_login(instances: DataFrame, probes: DataFrame, usernames: Sequence[str] = DEFAULT_USERNAMES,
               require_sudo: bool = True) -> DataFrame:
    """username: the first candidate that connected (and, with
    ``require_sudo``, passed the root check), else null; probed: whether any
    probe of the instance exists.  ``probes`` are deduplicated probes."""
    ok = F.col("connected") & F.col("is_root") if require_sudo else F.col("connected")
    per_user = probes.groupBy("instance_id", "username").agg(F.bool_or(ok).alias("wins"))
    cands = login_candidates(instances, usernames)
    won = cands.join(per_user, ["instance_id", "username"]).filter("wins").groupBy("instance_id").agg(
        F.min_by("username", "cand_pos").alias("username"))
    probed = probes.select("instance_id").distinct().withColumn("probed", F.lit(True))
    return (instances.select("instance_id").join(won, "instance_id", "left")
            .join(probed, "instance_id", "left")
            .select("instance_id", "username", F.coalesce("probed", F.lit(False)).alias("probed")))
