"""Quality queries: schema contract, rule-set check, rule reports and the gate."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lodgeline.operators import quality as q
from lodgeline.operators.cleaning import add_partition_keys
from lodgeline.operators.dependencies import find_dependencies
from lodgeline.operators.profile import daily_profile, quality_drift
from lodgeline.session import load_table, stored

#: Columns that say where a listing is.
PLACE_COLUMNS = ("street", "neighbourhood", "neighbourhood_cleansed", "neighbourhood_group_cleansed", "city", "state", "zipcode",
                 "market", "smart_location", "country_code", "country")


def _rules_for(spark: SparkSession, root: str, df: DataFrame) -> list[q.Rule]:
    return q.load_rules(load_table(spark, root, "quality_rules"), df.columns)


def check_listing_schema(spark: SparkSession, root: str) -> DataFrame:
    """Every missing, extra and retyped column of listings against listing_schema."""
    df = load_table(spark, root, "listings")
    return q.schema_diff(spark, df.schema, load_table(spark, root, "listing_schema"))


def validate_rule_config(spark: SparkSession, root: str) -> DataFrame:
    """Status of every rule of quality_rules before use."""
    return q.validate_rule_config(load_table(spark, root, "quality_rules"),
                                  load_table(spark, root, "listing_schema").select("field"))


def quality_report(spark: SparkSession, root: str) -> DataFrame:
    """Every valid rule run over listings in one aggregate."""
    df = load_table(spark, root, "listings")
    return q.quality_report(df, _rules_for(spark, root, df))


def draft_quality_rules(spark: SparkSession, root: str, max_values: int = 50) -> DataFrame:
    """A first rule set for listings, drafted from the values of the table itself."""
    return q.draft_rules(load_table(spark, root, "listings"), max_values)


def report_quality_drift(spark: SparkSession, root: str, days: int = 31, min_rows: int = 100) -> DataFrame:
    """Each scrape day's columns beside the month before, from profiles that are written once."""
    profile = stored(daily_profile(load_table(spark, root, "listings")), "profile")
    return quality_drift(profile, days, min_rows)


def find_column_dependencies(spark: SparkSession, root: str, columns: tuple[str, ...] = PLACE_COLUMNS, max_size: int = 2, max_share: float = 0.01) -> DataFrame:
    """Which place columns determine others, and how many rows break each dependency."""
    return find_dependencies(load_table(spark, root, "listings"), columns, max_size, max_share)


def _rules_of_kind(spark: SparkSession, root: str, kind: str) -> DataFrame:
    df = load_table(spark, root, "listings")
    rules = [r for r in _rules_for(spark, root, df) if r.rule == kind]
    return q.quality_report(df, rules).select("column", "level", "n_rows", "n_violations", "status")


def check_complete(spark: SparkSession, root: str) -> DataFrame:
    """NULL counts of the columns under a Complete rule."""
    return _rules_of_kind(spark, root, "Complete")


def check_non_negative(spark: SparkSession, root: str) -> DataFrame:
    """Below-zero counts of the columns under a NonNegative rule."""
    return _rules_of_kind(spark, root, "NonNegative")


def check_contained_in(spark: SparkSession, root: str) -> DataFrame:
    """Out-of-list counts of the columns under a ContainedIn rule."""
    return _rules_of_kind(spark, root, "ContainedIn")


def quality_gate(spark: SparkSession, root: str) -> DataFrame:
    """Failed error and warning rules of listings, and the verdict."""
    return q.quality_gate(quality_report(spark, root))


def list_rule_violations(spark: SparkSession, root: str) -> DataFrame:
    """One row per listings row and valid rule it breaks."""
    df = load_table(spark, root, "listings")
    return q.rule_violations(df, _rules_for(spark, root, df), ["id", "scrape_id", "last_scraped"])


def daily_quality_report(spark: SparkSession, root: str) -> DataFrame:
    """The rule suite run per UTC scrape day."""
    df = add_partition_keys(load_table(spark, root, "listings"))
    rules = q.load_rules(load_table(spark, root, "quality_rules"),
                         [c for c in df.columns if c not in ("year", "month", "day")])
    return q.quality_report(df, rules, by=["year", "month", "day"])


def reconcile_row_counts(spark: SparkSession, root: str) -> DataFrame:
    """Announced record counts of each scrape run against the rows loaded."""
    return q.reconcile_counts(load_table(spark, root, "listings").select("scrape_id"),
                              load_table(spark, root, "scrape_runs"))


# Portable SQL over views listings, quality_rules, listing_schema, scrape_runs.
QUALITY_REPORT_SQL = """
WITH rules AS (
  SELECT DISTINCT field, rule, extra,
         CASE rule WHEN 'NonNegative' THEN 'error' ELSE 'warning' END AS level
  FROM quality_rules
  WHERE rule IN ('Complete', 'NonNegative', 'ContainedIn')
    AND field IN (SELECT column_name FROM (DESCRIBE listings))),
wrapped AS (SELECT [COLUMNS(*)::VARCHAR] FROM listings),
cells AS (
  SELECT field, cell[1] AS val FROM (UNPIVOT wrapped ON COLUMNS(*) INTO NAME field VALUE cell)),
n AS (SELECT count(*) AS n_rows FROM listings)
SELECT r.field AS "column", r.rule, r.level, any_value(n.n_rows) AS n_rows,
       count(c.field) FILTER (WHERE CASE r.rule
           WHEN 'Complete' THEN c.val IS NULL
           WHEN 'NonNegative' THEN TRY_CAST(c.val AS DOUBLE) < 0
           ELSE c.val IS NOT NULL AND NOT list_contains(string_split(r.extra, ','), c.val) END) AS n_violations,
       CASE WHEN n_violations = 0 THEN 'pass' ELSE 'fail' END AS status
FROM rules r CROSS JOIN n LEFT JOIN cells c ON c.field = r.field
GROUP BY r.field, r.rule, r.extra, r.level
"""

LIST_RULE_VIOLATIONS_SQL = """
WITH rules AS (
  SELECT DISTINCT field, rule, extra,
         CASE rule WHEN 'NonNegative' THEN 'error' ELSE 'warning' END AS level
  FROM quality_rules
  WHERE rule IN ('Complete', 'NonNegative', 'ContainedIn')
    AND field IN (SELECT column_name FROM (DESCRIBE listings))),
wrapped AS (SELECT id AS _id, scrape_id AS _sid, last_scraped AS _ts, [COLUMNS(*)::VARCHAR] FROM listings),
cells AS (
  SELECT _id, _sid, _ts, field, cell[1] AS val
  FROM (UNPIVOT wrapped ON COLUMNS(* EXCLUDE (_id, _sid, _ts)) INTO NAME field VALUE cell))
SELECT c._id AS id, c._sid AS scrape_id, c._ts AS last_scraped, r.field AS "column", r.rule, r.level
FROM cells c JOIN rules r ON c.field = r.field
WHERE CASE r.rule
        WHEN 'Complete' THEN c.val IS NULL
        WHEN 'NonNegative' THEN TRY_CAST(c.val AS DOUBLE) < 0
        ELSE c.val IS NOT NULL AND NOT list_contains(string_split(r.extra, ','), c.val) END
"""

DAILY_QUALITY_REPORT_SQL = """
WITH rules AS (
  SELECT DISTINCT field, rule, extra,
         CASE rule WHEN 'NonNegative' THEN 'error' ELSE 'warning' END AS level
  FROM quality_rules
  WHERE rule IN ('Complete', 'NonNegative', 'ContainedIn')
    AND field IN (SELECT column_name FROM (DESCRIBE listings))),
wrapped AS (
  SELECT CAST(year(last_scraped AT TIME ZONE 'UTC') AS INTEGER) AS _y,
         CAST(month(last_scraped AT TIME ZONE 'UTC') AS INTEGER) AS _m,
         CAST(day(last_scraped AT TIME ZONE 'UTC') AS INTEGER) AS _d,
         [COLUMNS(*)::VARCHAR] FROM listings),
cells AS (
  SELECT _y, _m, _d, field, cell[1] AS val
  FROM (UNPIVOT wrapped ON COLUMNS(* EXCLUDE (_y, _m, _d)) INTO NAME field VALUE cell)),
days AS (
  SELECT CAST(year(last_scraped AT TIME ZONE 'UTC') AS INTEGER) AS year,
         CAST(month(last_scraped AT TIME ZONE 'UTC') AS INTEGER) AS month,
         CAST(day(last_scraped AT TIME ZONE 'UTC') AS INTEGER) AS day, count(*) AS n_rows
  FROM listings GROUP BY ALL)
SELECT d.year, d.month, d.day, r.field AS "column", r.rule, r.level, any_value(d.n_rows) AS n_rows,
       count(c.field) FILTER (WHERE CASE r.rule
           WHEN 'Complete' THEN c.val IS NULL
           WHEN 'NonNegative' THEN TRY_CAST(c.val AS DOUBLE) < 0
           ELSE c.val IS NOT NULL AND NOT list_contains(string_split(r.extra, ','), c.val) END) AS n_violations,
       CASE WHEN n_violations = 0 THEN 'pass' ELSE 'fail' END AS status
FROM days d CROSS JOIN rules r
LEFT JOIN cells c ON c.field = r.field AND c._y IS NOT DISTINCT FROM d.year
     AND c._m IS NOT DISTINCT FROM d.month AND c._d IS NOT DISTINCT FROM d.day
GROUP BY d.year, d.month, d.day, r.field, r.rule, r.extra, r.level
"""

QUALITY_GATE_SQL = (
    "WITH report AS (" + QUALITY_REPORT_SQL + ") "
    "SELECT count(*) FILTER (WHERE status = 'fail' AND level = 'error') AS n_errors, "
    "count(*) FILTER (WHERE status = 'fail' AND level = 'warning') AS n_warnings, "
    "CASE WHEN n_errors > 0 THEN 'error' WHEN n_warnings > 0 THEN 'warning' ELSE 'pass' END AS verdict "
    "FROM report"
)


def _kind_sql(kind: str) -> str:
    return ("WITH report AS (" + QUALITY_REPORT_SQL + ") "
            f"SELECT \"column\", level, n_rows, n_violations, status FROM report WHERE rule = '{kind}'")


CHECK_COMPLETE_SQL = _kind_sql("Complete")
CHECK_NON_NEGATIVE_SQL = _kind_sql("NonNegative")
CHECK_CONTAINED_IN_SQL = _kind_sql("ContainedIn")

VALIDATE_RULE_CONFIG_SQL = """
SELECT r.rule_id, r.field, r.rule,
       CASE r.rule WHEN 'NonNegative' THEN 'error' WHEN 'Complete' THEN 'warning'
                   WHEN 'ContainedIn' THEN 'warning' END AS level,
       CASE WHEN r.rule NOT IN ('Complete', 'NonNegative', 'ContainedIn') THEN 'unknown_rule'
            WHEN r.field NOT IN (SELECT field FROM listing_schema) THEN 'unknown_field'
            WHEN EXISTS (SELECT 1 FROM quality_rules p WHERE p.field = r.field AND p.rule = r.rule
                         AND p.extra = r.extra AND p.rule_id < r.rule_id) THEN 'duplicate'
            WHEN r.rule = 'ContainedIn' AND coalesce(r.extra, '') = '' THEN 'no_values'
            ELSE 'ok' END AS status
FROM quality_rules r
"""

RECONCILE_ROW_COUNTS_SQL = """
WITH m AS (SELECT scrape_id, max(expected_rows) AS expected_rows FROM scrape_runs GROUP BY scrape_id),
     a AS (SELECT scrape_id, count(*) AS actual_rows FROM listings GROUP BY scrape_id)
SELECT coalesce(m.scrape_id, a.scrape_id) AS scrape_id, m.expected_rows,
       coalesce(a.actual_rows, 0) AS actual_rows,
       CASE WHEN m.scrape_id IS NULL THEN 'unannounced'
            WHEN m.expected_rows IS NULL THEN 'unchecked'
            WHEN m.expected_rows = coalesce(a.actual_rows, 0) THEN 'match'
            ELSE 'mismatch' END AS status
FROM m FULL OUTER JOIN a ON m.scrape_id = a.scrape_id
"""
