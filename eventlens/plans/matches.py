"""Match jobs: per-game outcomes, top scorers and league standings.

Exact repeated rows count once. Rows are clustered by game first, so removing
repeats, the per-game window and the per-game aggregate share one shuffle;
games hold a handful of rows, so no group is large.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlens.functions import norm_upper
from eventlens.operators.ranking import group_leaders, match_outcome
from eventlens.plans import feeds


def match_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per game: total goals and the single top-scoring team, or DRAW."""
    rows = feeds.match_rows(spark, data_dir)
    return match_outcome(rows, "game_id", "team_name", "goals_scored")


def match_top_scorers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every team row tying for its game's highest score."""
    rows = feeds.match_rows(spark, data_dir).select("game_id", "team_name", "goals_scored")
    return group_leaders(rows, "game_id", "goals_scored")


def league_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standings per league and team from games with exactly two valid rows.

    Each counted game is reduced to its two (team, goals, league) structs in
    one aggregate, turned into one row per side with ``explode``; the
    standings are a second aggregate over those rows.
    """
    rows = (feeds.match_rows(spark, data_dir)
            .select("game_id", "league", norm_upper("team_name").alias("team"), "goals_scored"))
    side = F.struct("team", "goals_scored", "league")
    games = (rows.groupBy("game_id")
                 .agg(F.count(F.lit(1)).alias("_rows"),
                      F.count("team").alias("_teams"),
                      F.count("goals_scored").alias("_goals"),
                      F.min(side).alias("a"), F.max(side).alias("b"))
                 .filter((F.col("_rows") == 2) & (F.col("_teams") == 2) & (F.col("_goals") == 2)
                         & (F.col("a.team") != F.col("b.team"))))

    def view(me: str, other: str):
        return F.struct(F.col(f"{me}.league").alias("league"), F.col(f"{me}.team").alias("team"),
                        F.col(f"{me}.goals_scored").alias("gf"),
                        F.col(f"{other}.goals_scored").alias("ga"))

    per_team = (games.select(F.explode(F.array(view("a", "b"), view("b", "a"))).alias("v"))
                     .select("v.*"))
    won, drawn, lost = (F.col("gf") > F.col("ga"), F.col("gf") == F.col("ga"),
                        F.col("gf") < F.col("ga"))
    return (per_team.groupBy("league", "team")
                    .agg(F.count(F.lit(1)).alias("played"), F.count_if(won).alias("won"),
                         F.count_if(drawn).alias("drawn"), F.count_if(lost).alias("lost"),
                         F.sum("gf").alias("goals_for"), F.sum("ga").alias("goals_against"))
                    .withColumn("points", F.col("won") * 3 + F.col("drawn")))


MATCH_OUTCOMES_SPARK_SQL = """
WITH r AS (SELECT DISTINCT * FROM match_results),
t AS (SELECT *, MAX(goals_scored) OVER (PARTITION BY game_id) AS top FROM r)
SELECT game_id, SUM(goals_scored) AS total_goals,
       CASE WHEN count_if(goals_scored = top) > 1 THEN 'DRAW'
            WHEN count_if(goals_scored = top) = 1
              THEN max(CASE WHEN goals_scored = top THEN team_name END) END AS winning_team
FROM t GROUP BY game_id
"""


def sql_match_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The match outcome report as one SQL statement."""
    feeds.feed(spark, data_dir, "match_results").createOrReplaceTempView("match_results")
    return spark.sql(MATCH_OUTCOMES_SPARK_SQL)


# Reference results in DuckDB SQL over the raw tables, used by the tests.

MATCH_OUTCOMES_SQL = """
WITH r AS (SELECT DISTINCT * FROM match_results),
t AS (SELECT *, MAX(goals_scored) OVER (PARTITION BY game_id) AS top FROM r)
SELECT game_id, CAST(SUM(goals_scored) AS BIGINT) AS total_goals,
       CASE WHEN COUNT(*) FILTER (WHERE goals_scored = top) > 1 THEN 'DRAW'
            WHEN COUNT(*) FILTER (WHERE goals_scored = top) = 1
              THEN MAX(team_name) FILTER (WHERE goals_scored = top) END AS winning_team
FROM t GROUP BY game_id
"""

MATCH_TOP_SCORERS_SQL = """
WITH r AS (SELECT DISTINCT * FROM match_results),
t AS (SELECT *, MAX(goals_scored) OVER (PARTITION BY game_id) AS top FROM r)
SELECT game_id, team_name, goals_scored FROM t WHERE goals_scored = top
"""

LEAGUE_TABLE_SQL = """
WITH r AS (SELECT DISTINCT * FROM match_results),
n AS (SELECT game_id, league, upper(trim(team_name)) AS team, goals_scored FROM r),
g AS (SELECT game_id FROM n GROUP BY game_id
      HAVING COUNT(*) = 2 AND COUNT(team) = 2 AND COUNT(goals_scored) = 2
         AND MIN(team) <> MAX(team)),
s AS (SELECT a.league, a.team, a.goals_scored AS gf, b.goals_scored AS ga
      FROM n a JOIN n b ON a.game_id = b.game_id AND a.team <> b.team
      WHERE a.game_id IN (SELECT game_id FROM g))
SELECT league, team, CAST(COUNT(*) AS BIGINT) AS played,
       CAST(COUNT(*) FILTER (WHERE gf > ga) AS BIGINT) AS won,
       CAST(COUNT(*) FILTER (WHERE gf = ga) AS BIGINT) AS drawn,
       CAST(COUNT(*) FILTER (WHERE gf < ga) AS BIGINT) AS lost,
       CAST(SUM(gf) AS BIGINT) AS goals_for, CAST(SUM(ga) AS BIGINT) AS goals_against,
       CAST(3 * COUNT(*) FILTER (WHERE gf > ga) + COUNT(*) FILTER (WHERE gf = ga) AS BIGINT)
         AS points
FROM s GROUP BY 1, 2
"""
