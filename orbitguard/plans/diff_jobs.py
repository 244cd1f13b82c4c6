"""Comparing the alarms of two rule sets over the same readings.

Before a revised rule file is deployed, its alarms are compared with those of
the rules in force.  Rules are matched by (spacecraft_id, rule_id, type), since
a revision may reorder a file; rules that agree in all three are matched in
file order.  Both sets are evaluated over the same clean readings, which are
ordered and numbered once, so only the rules differ.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from orbitguard.operators.joins import lookup_join
from orbitguard.plans.table_run import ALARM_COLUMNS, TableRun
from orbitguard.session import kept

RULE_KEY = ("spacecraft_id", "rule_id", "rule_type", "rule_copy")


def _alarms(run: TableRun) -> DataFrame:
    """Every alarm of a run's rule set: base alarms by reading, correlations by frame (``reading_id`` is null)."""
    rules = run.rules
    run.alarms = kept(run.alarms.select(*ALARM_COLUMNS, "type"), "alarms")  # correlations are made of them
    same = Window.partitionBy("spacecraft_id", "rule_id", "type").orderBy("rule_idx")
    numbered = rules.select(
        "spacecraft_id", "rule_idx", "rule_id", F.col("type").alias("rule_type"), F.row_number().over(same).alias("rule_copy")
    )
    base = run.alarms.select("spacecraft_id", "rule_idx", "ts", "reading_id")
    fired = base.unionByName(run.correlation_rows().select("spacecraft_id", "rule_idx", "ts"), allowMissingColumns=True)
    return lookup_join(fired, numbered, ["spacecraft_id", "rule_idx"]).select(*RULE_KEY, "ts", "reading_id")


def compared_alarms(spark: SparkSession, folder: str, current: DataFrame, revised: DataFrame) -> DataFrame:
    """Each alarm that either rule set raises, and whether it is ``in_current`` and ``in_revised``."""
    run = TableRun(spark, folder, rules=current)
    now = _alarms(run).withColumn("revised", F.lit(False))
    then = _alarms(run.with_rules(revised)).withColumn("revised", F.lit(True))
    return now.unionByName(then).groupBy(*RULE_KEY, "ts", "reading_id").agg(
        F.bool_or(~F.col("revised")).alias("in_current"), F.bool_or("revised").alias("in_revised")
    )


def rule_set_diff(spark: SparkSession, folder: str, current: DataFrame, revised: DataFrame) -> DataFrame:
    """Per rule: alarms under the current and the revised set, and how many were added or removed.

    A base alarm is the same in both sets if it has the same reading, a
    correlation alarm if it has the same frame.  A rule present in one set only
    shows zero alarms in the other; a rule that never fires has no row.
    """
    now, then = F.col("in_current"), F.col("in_revised")
    return compared_alarms(spark, folder, current, revised).groupBy(*RULE_KEY).agg(
        F.count_if(now).alias("current_alarms"),
        F.count_if(then).alias("revised_alarms"),
        F.count_if(then & ~now).alias("added"),
        F.count_if(now & ~then).alias("removed"),
    )
