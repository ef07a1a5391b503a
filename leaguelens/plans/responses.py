"""Queries over stored feed responses. Each takes ``(spark, data_dir)``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from leaguelens.sources import responses
from leaguelens.sources.tables import read_table


def _responses(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "feed_responses")


def unwrap_feed_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """The records of every usable stored response, one row per array element."""
    return responses.unwrap_responses(_responses(spark, data_dir))


def feed_health_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Responses, failures and records per feed and UTC receipt day."""
    return responses.feed_health(_responses(spark, data_dir))


def land_feed_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """The records as they are landed: numbered per feed and UTC receipt day."""
    return responses.landed_records(_responses(spark, data_dir))


# Expected-result SQL (DuckDB dialect). Records are re-serialised JSON, compared as values.

FEED_HEALTH_REPORT_SQL = """
WITH r AS (
  SELECT *, CAST(timezone('UTC', received_at) AS DATE) AS received_date,
    CASE WHEN status = 200 AND regexp_matches(body, '^\\s*\\{')
              AND json_valid(trim(body, ' \t\n\r'))
              AND json_type(trim(body, ' \t\n\r'), '$.response') = 'ARRAY'
         THEN json_array_length(trim(body, ' \t\n\r'), '$.response') END AS n
  FROM feed_responses
)
SELECT feed, received_date, count(*) AS responses,
  count(*) FILTER (WHERE status IS DISTINCT FROM 200) AS error_status,
  count(*) FILTER (WHERE status = 200 AND n IS NULL) AS bad_body,
  count(*) FILTER (WHERE n IS NOT NULL) AS usable,
  count(*) FILTER (WHERE n = 0) AS empty,
  CAST(coalesce(sum(n), 0) AS BIGINT) AS records
FROM r GROUP BY feed, received_date"""
