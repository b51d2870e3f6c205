"""Replaying rule edits on the archive before they go live."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tripwire.operators.conditions import small
from tripwire.plans.rule_eval import match_rules, rule_match_sql
from tripwire.session import new_run_dir
from tripwire.sources.archive import read_table, write_new_version

CONTENT = ["trigger", "profile", "counts", "sequence"]


def rule_versions(rules: DataFrame, changes: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The edits, and every version of a rule that an edit replaces or brings.

    Edits have ``change_id``, ``rule_id``, and the keys ``before`` and ``after`` of their two
    versions: an edit replaces what the previous edit of the same rule brought, the first one
    the stored rule.  Versions are rules named by their key.  Rules that an edit removed, or
    that were never stored, have none.
    """
    changes = changes.dropDuplicates(["change_id"]).withColumn("after", F.concat(F.lit("edit "), "change_id"))
    stored = F.concat(F.lit("stored "), "rule_id")
    order = Window.partitionBy("rule_id").orderBy("published_ms", "change_id")
    edits = changes.select("change_id", "rule_id", F.coalesce(F.lag("after").over(order), stored).alias("before"), "after")
    versions = changes.where("trigger is not null").select(F.col("after").alias("rule_id"), *CONTENT).unionByName(
        rules.join(changes, "rule_id", "left_semi").select(stored.alias("rule_id"), *CONTENT))
    return edits, versions


def compared_devices(history: DataFrame, profiles: DataFrame, edits: DataFrame, versions: DataFrame) -> DataFrame:
    """Per edit, each device that its old or new version matches: ``change_id``, ``device_id``, the number of
    ``matches_before`` and ``matches_after``, and the ``outcome`` (gained, lost or kept).

    All versions are matched in one evaluation, so conditions that an edit leaves alone are computed once.
    """
    counts = match_rules(history, versions, profiles).groupBy(F.col("rule_id").alias("version"), "device_id").agg(F.count("*").alias("matches"))
    sides = edits.select("change_id", F.explode(F.array(
        F.struct(F.col("before").alias("version"), F.lit(False).alias("is_new")),
        F.struct(F.col("after").alias("version"), F.lit(True).alias("is_new")))).alias("side")).select("change_id", "side.*")
    matches = lambda new: F.sum(F.when(F.col("is_new") == new, F.col("matches")).otherwise(0))
    devices = counts.join(small(sides), "version").groupBy("change_id", "device_id").agg(
        matches(False).alias("matches_before"), matches(True).alias("matches_after"))
    return devices.withColumn("outcome", F.when(F.col("matches_before") == 0, "gained").when(F.col("matches_after") == 0, "lost").otherwise("kept"))


def rule_backtest(spark: SparkSession, base_dir: str, out_path: str | None = None) -> DataFrame:
    """What each rule edit would have changed over the whole archive: its matches before and after,
    and how many devices it gains, loses and keeps.

    The devices themselves are written to ``out_path`` (``compared_devices``).  The stored rules stay as they are.
    """
    edits, versions = rule_versions(read_table(spark, base_dir, "rules"), read_table(spark, base_dir, "rule_changes"))
    devices = compared_devices(read_table(spark, base_dir, "event_history"), read_table(spark, base_dir, "device_profiles"), edits, versions)
    devices = write_new_version(devices, out_path or new_run_dir(spark, "rule-edit-devices"))
    totals = devices.groupBy("change_id").agg(
        F.sum("matches_before").alias("matches_before"), F.sum("matches_after").alias("matches_after"),
        *[F.count_if(F.col("outcome") == outcome).alias(outcome) for outcome in ("gained", "lost", "kept")])
    return edits.select("change_id", "rule_id").join(totals, "change_id", "left").na.fill(0)


_VERSIONS = """(
  SELECT DISTINCT ON (change_id) 'edit ' || change_id AS rule_id, "trigger", profile, counts, sequence FROM rule_changes WHERE "trigger" IS NOT NULL
  UNION ALL SELECT 'stored ' || rule_id, "trigger", profile, counts, sequence FROM rules)"""

RULE_BACKTEST_SQL = f"""
WITH m AS ({rule_match_sql(rules_sql=_VERSIONS)}),
c AS (SELECT DISTINCT change_id, rule_id, published_ms FROM rule_changes),
v AS (SELECT change_id, rule_id, 'edit ' || change_id AS after,
             coalesce((SELECT 'edit ' || max_by(o.change_id, (o.published_ms, o.change_id)) FROM c o WHERE o.rule_id = c.rule_id
                       AND (o.published_ms, o.change_id) < (c.published_ms, c.change_id)), 'stored ' || rule_id) AS before FROM c),
b AS (SELECT v.change_id, m.device_id, count(*) AS n FROM v JOIN m ON m.rule_id = v.before GROUP BY ALL),
a AS (SELECT v.change_id, m.device_id, count(*) AS n FROM v JOIN m ON m.rule_id = v.after GROUP BY ALL),
d AS (SELECT change_id, b.n AS old, a.n AS new FROM b FULL JOIN a USING (change_id, device_id))
SELECT v.change_id, v.rule_id, coalesce(sum(old), 0)::BIGINT AS matches_before, coalesce(sum(new), 0)::BIGINT AS matches_after,
       count(*) FILTER (WHERE old IS NULL AND new IS NOT NULL)::BIGINT AS gained,
       count(*) FILTER (WHERE new IS NULL AND old IS NOT NULL)::BIGINT AS lost,
       count(*) FILTER (WHERE new IS NOT NULL AND old IS NOT NULL)::BIGINT AS kept
FROM v LEFT JOIN d USING (change_id) GROUP BY ALL
"""
