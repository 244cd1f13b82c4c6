"""From alarms to notifications: after notifying, a rule stays silent for a cooldown.

Which alarm notifies next depends on the one before, so a rule's alarms form a
chain over its whole history.  To follow the chain of a busy rule in many tasks,
time is cut into chunks of some cooldowns.  Each chunk first says where the
chain would leave it for every alarm at which it could come in; those lie in
the chunk's first cooldown, and neighbours mostly leave alike.  These few rows
are followed from chunk to chunk, and then every chunk counts its own alarms.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orbitguard.session import kept

HOUR_MICROS = 3_600_000_000
CHUNK_COOLDOWNS = 24
RULE = ["spacecraft_id", "rule_idx"]


def notifications(alarms: DataFrame, cooldown_micros: int = HOUR_MICROS, chunk_cooldowns: int = CHUNK_COOLDOWNS) -> DataFrame:
    """One row per notification, with the number of alarms it held back and the time of the last of them.

    ``alarms`` has spacecraft_id, rule_idx, ts, rule_id, priority and kind.  A
    rule's first alarm notifies, and then each one at least ``cooldown_micros``
    after its last notification.  Of alarms at one time, at most one notifies.
    Rules are told apart by ``rule_idx``, also where they share an id.
    """
    if cooldown_micros <= 0:
        raise ValueError("the cooldown must be above zero")
    width = cooldown_micros * chunk_cooldowns
    ticks = alarms.groupBy(*RULE, F.unix_micros("ts").alias("at")).agg(
        F.count("*").alias("alarms"), *(F.first(c).alias(c) for c in ("rule_id", "priority", "kind"))
    )
    ticks = kept(ticks.withColumn("chunk", F.floor(F.col("at") / F.lit(width)).cast("long")), "alarm-times")

    def exits(chunk: pd.DataFrame) -> pd.DataFrame:
        """Where the chain leaves the chunk, by the time from which a notification is allowed."""
        at = np.sort(chunk["at"].to_numpy())
        following = np.searchsorted(at, at + cooldown_micros)
        last = np.where(following < len(at), following, np.arange(len(at)))
        while (last[last] != last).any():
            last = last[last]
        entries = 1 + np.searchsorted(at, chunk["chunk"].iloc[0] * width + cooldown_micros)
        at_entry, leaves = at[:entries], at[last[:entries]]
        ends = np.append(leaves[1:] != leaves[:-1], True)
        return pd.DataFrame({**{c: chunk[c].iloc[0] for c in (*RULE, "chunk")}, "until": at_entry[ends], "leaves": leaves[ends]})

    def follow(runs: pd.DataFrame) -> pd.DataFrame:
        """The rule's last notification before each chunk."""
        runs = runs.sort_values(["chunk", "until"])
        chunks, starts = np.unique(runs["chunk"].to_numpy(), return_index=True)
        until, leaves, last, before = runs["until"].to_numpy(), runs["leaves"].to_numpy(), None, []
        for a, b in zip(starts, [*starts[1:], len(runs)], strict=True):
            before.append(last)
            k = a if last is None else a + np.searchsorted(until[a:b], last + cooldown_micros)
            last = int(leaves[k]) if k < b else last
        return pd.DataFrame({**{c: runs[c].iloc[0] for c in RULE}, "chunk": chunks, "before": pd.array(before, "Int64")})

    def count(chunk: pd.DataFrame) -> pd.DataFrame:
        """The chunk's alarms by the notification that they belong to."""
        chunk = chunk.sort_values("at")
        at, before = chunk["at"].to_numpy(), chunk["before"].iloc[0]
        known = not pd.isna(before)
        k = np.searchsorted(at, int(before) + cooldown_micros) if known else 0
        starts, owners = ([0], [int(before)]) if known and k else ([], [])
        while k < len(at):
            starts.append(k)
            owners.append(int(at[k]))
            k = np.searchsorted(at, at[k] + cooldown_micros)
        rows = pd.DataFrame({"at": owners, "alarms": np.add.reduceat(chunk["alarms"].to_numpy(), starts), "last_at": at[[*(s - 1 for s in starts[1:]), len(at) - 1]]})
        return rows.assign(**{c: chunk[c].iloc[0] for c in (*RULE, "rule_id", "priority", "kind")})

    rule = "spacecraft_id string, rule_idx int"
    runs = ticks.select(*RULE, "chunk", "at").groupBy(*RULE, "chunk").applyInPandas(exits, f"{rule}, chunk long, until long, leaves long")
    before = runs.groupBy(*RULE).applyInPandas(follow, f"{rule}, chunk long, before long")
    counted = ticks.join(before, [*RULE, "chunk"]).groupBy(*RULE, "chunk").applyInPandas(
        count, f"{rule}, at long, alarms long, last_at long, rule_id string, priority string, kind string"
    )
    whole = counted.groupBy(*RULE, "at").agg(
        *(F.first(c).alias(c) for c in ("rule_id", "priority", "kind")), (F.sum("alarms") - 1).alias("suppressed"), F.max("last_at").alias("last_at")
    )
    return whole.select(*RULE, F.timestamp_micros("at").alias("ts"), "rule_id", "priority", "kind", "suppressed", F.timestamp_micros("last_at").alias("last_ts"))
