"""How rules work together: which fire in the same frames, and which conditions of correlations never do.

Frames repeat themselves: few of the possible sets of rules ever fire together.
So frames are first counted by the set that fired in them, and only the
distinct sets are taken apart.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orbitguard.operators.joins import lookup_join
from orbitguard.operators.notifications import notifications
from orbitguard.plans.config_sql import RULE_CATALOG_SQL
from orbitguard.plans.table_run import TableRun
from orbitguard.plans.table_sql import BASE_ALARMS_SQL, CORRELATION_ALARMS_SQL
from orbitguard.session import kept


def fired_sets(alarms: DataFrame, rule: str) -> DataFrame:
    """Anomalous frames by the set of ``rule`` values that fired: spacecraft_id, fired (sorted) and frames."""
    frames = alarms.groupBy("spacecraft_id", "ts").agg(F.array_sort(F.collect_set(rule)).alias("fired"))
    return frames.groupBy("spacecraft_id", "fired").agg(F.count("*").alias("frames"))


def cofiring_rules(alarms: DataFrame, rules: DataFrame) -> DataFrame:
    """Pairs of base rules that fired in the same frames, and how much their frames overlap."""
    pairs_of = F.flatten(F.transform("fired", lambda a, k: F.transform(F.slice("fired", k + 1, F.size("fired")), lambda b: F.struct(a.alias("a"), b.alias("b")))))
    # A rule is paired with itself too, which counts its own frames.
    pairs = fired_sets(alarms, "rule_idx").select("spacecraft_id", "frames", F.inline(pairs_of))
    counts = kept(pairs.groupBy("spacecraft_id", "a", "b").agg(F.sum("frames").alias("frames_both")), "pairs")
    own = lookup_join(counts.where("a = b"), rules.select("spacecraft_id", F.col("rule_idx").alias("a"), "rule_id"), ["spacecraft_id", "a"])
    side = lambda name: own.select("spacecraft_id", F.col("a").alias(name), F.col("rule_id").alias(f"rule_id_{name}"), F.col("frames_both").alias(f"frames_{name}"))
    joined = lookup_join(lookup_join(counts.where("a < b"), side("a"), ["spacecraft_id", "a"]), side("b"), ["spacecraft_id", "b"])
    return joined.select(
        "spacecraft_id", F.col("a").alias("rule_idx_a"), F.col("b").alias("rule_idx_b"), "rule_id_a", "rule_id_b", "frames_a", "frames_b", "frames_both",
        (F.col("frames_both") / (F.col("frames_a") + F.col("frames_b") - F.col("frames_both"))).alias("overlap"),
    )


def _raises(rule: Column, fired: Column) -> Column:
    holds = lambda condition: F.array_contains(fired, condition)
    return F.when(rule["logic"] == "AND", F.forall(rule["conditions"], holds)).when(rule["logic"] == "OR", F.exists(rule["conditions"], holds)).otherwise(False)


def condition_coverage(alarms: DataFrame, rules: DataFrame) -> DataFrame:
    """For each condition of each correlation rule: the frames it fired in, and those in which the rule raised an alarm."""
    correlations = rules.where("type = 'correlation'")
    sets = kept(fired_sets(alarms, "rule_id"), "fired")
    by_spacecraft = correlations.groupBy("spacecraft_id").agg(F.collect_list(F.struct("rule_idx", "logic", "conditions")).alias("rules"))
    tried = lookup_join(sets, by_spacecraft, ["spacecraft_id"]).select("spacecraft_id", "fired", "frames", F.explode("rules").alias("rule"))
    met = tried.select("spacecraft_id", "frames", "fired", "rule.rule_idx", _raises(F.col("rule"), F.col("fired")).alias("raised"), F.posexplode("rule.conditions").alias("at", "condition"))
    counts = met.where(F.array_contains("fired", F.col("condition"))).groupBy("spacecraft_id", "rule_idx", "at").agg(
        F.sum("frames").alias("fired_frames"), F.sum(F.when(F.col("raised"), F.col("frames")).otherwise(0)).alias("alarm_frames")
    )
    conditions = correlations.select("spacecraft_id", "rule_idx", "rule_id", "logic", F.posexplode("conditions").alias("at", "condition"))
    totals = sets.groupBy("spacecraft_id").agg(F.sum("frames").alias("anomalous_frames"))
    joined = conditions.join(counts, ["spacecraft_id", "rule_idx", "at"], "left").join(totals, "spacecraft_id", "left")
    return joined.select(
        "spacecraft_id", "rule_idx", (F.col("at") + 1).alias("condition_no"), "rule_id", "logic", "condition",
        *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("anomalous_frames", "fired_frames", "alarm_frames")],
    )


def alarm_notifications(spark: SparkSession, folder: str) -> DataFrame:
    """What an operator is told: each rule's alarms, silenced for an hour after every notification."""
    return notifications(TableRun(spark, folder).ordered_rows())


def rule_cofiring(spark: SparkSession, folder: str) -> DataFrame:
    """Which base rules fire in the same frames: redundant ones, and candidates for correlation rules."""
    run = TableRun(spark, folder)
    return cofiring_rules(run.alarms, run.rules)


def correlation_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """How often each condition of each correlation rule fired, to find those that never contribute."""
    run = TableRun(spark, folder)
    return condition_coverage(run.alarms, run.rules)


RULE_COFIRING_SQL = f"""
WITH fired AS (SELECT DISTINCT spacecraft_id, ts, rule_idx, rule_id FROM ({BASE_ALARMS_SQL})),
own AS (SELECT spacecraft_id, rule_idx, count(*) AS frames FROM fired GROUP BY ALL),
pairs AS (
  SELECT a.spacecraft_id, a.rule_idx AS ia, b.rule_idx AS ib, a.rule_id AS ra, b.rule_id AS rb, count(*) AS n
  FROM fired a JOIN fired b ON a.spacecraft_id = b.spacecraft_id AND a.ts = b.ts AND a.rule_idx < b.rule_idx GROUP BY ALL)
SELECT p.spacecraft_id, ia, ib, ra, rb, a.frames, b.frames, n, n / (a.frames + b.frames - n)
FROM pairs p JOIN own a ON a.spacecraft_id = p.spacecraft_id AND a.rule_idx = ia JOIN own b ON b.spacecraft_id = p.spacecraft_id AND b.rule_idx = ib
"""

CORRELATION_COVERAGE_SQL = f"""
WITH fired AS (SELECT DISTINCT spacecraft_id, ts, rule_id FROM ({BASE_ALARMS_SQL})),
raised AS (SELECT DISTINCT spacecraft_id, ts, rule_idx FROM ({CORRELATION_ALARMS_SQL})),
conditions AS (
  SELECT spacecraft_id, rule_idx, rule_id, logic, unnest(conditions) AS condition, generate_subscripts(conditions, 1) AS condition_no
  FROM ({RULE_CATALOG_SQL}) WHERE type = 'correlation')
SELECT c.spacecraft_id, c.rule_idx, c.condition_no, c.rule_id, c.logic, c.condition,
  (SELECT count(DISTINCT ts) FROM fired f WHERE f.spacecraft_id = c.spacecraft_id), count(f.ts), count(r.ts)
FROM conditions c LEFT JOIN fired f ON f.spacecraft_id = c.spacecraft_id AND f.rule_id = c.condition
LEFT JOIN raised r ON r.spacecraft_id = f.spacecraft_id AND r.ts = f.ts AND r.rule_idx = c.rule_idx
GROUP BY ALL
"""
