"""Analytics over repeated-game logs.

``game_moves`` holds one row per agent, match and turn with both actions
('C' cooperate, 'B' betray); each match appears once from each side, and a
few rows are exact copies. Payoffs are not stored: they come from the
payoff table of the game, joined as a literal map (four entries).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fathom.operators.ordered import running_totals
from fathom.sources.tables import read_table

# Payoff to the agent by (own action, opponent action): the classic
# prisoner's-dilemma values, temptation 4 > reward 3 > punishment 1 > sucker 0.
PAYOFFS = {("C", "C"): 3, ("C", "B"): 0, ("B", "C"): 4, ("B", "B"): 1}


def read_moves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Moves with repeated (match, agent, turn) rows kept once."""
    return read_table(spark, data_dir, "game_moves").dropDuplicates(["match_id", "agent", "turn"])


def payoff(own="agent_action", other="opponent_action") -> Column:
    table = F.create_map(*[x for (a, b), v in PAYOFFS.items() for x in (F.lit(a + b), F.lit(v))])
    return F.element_at(table, F.concat(F.col(own), F.col(other)))


def _rate(cond: Column) -> Column:
    return F.avg(F.when(cond, 1.0).otherwise(0.0))


def interaction_metrics(moves: DataFrame) -> DataFrame:
    """Per agent: rounds, payoffs and cooperation, betrayal, exploitation and
    victim rates. One partial hash aggregate per agent."""
    own, opp = F.col("agent_action"), F.col("opponent_action")
    return moves.groupBy("agent").agg(
        F.min("agent_strategy").alias("agent_strategy"),
        F.count(F.lit(1)).alias("rounds"),
        F.sum(payoff()).cast("long").alias("total_payoff"),
        _rate(own == "C").alias("coop_rate"),
        _rate(opp == "C").alias("opp_coop_rate"),
        _rate((own == "C") & (opp == "C")).alias("mutual_coop_rate"),
        _rate((own == "B") & (opp == "B")).alias("mutual_betrayal_rate"),
        _rate((own == "B") & (opp == "C")).alias("exploit_rate"),
        _rate((own == "C") & (opp == "B")).alias("victim_rate"),
    ).withColumn("mean_payoff", F.col("total_payoff") / F.col("rounds")).select(
        "agent", "agent_strategy", "rounds", "total_payoff", "mean_payoff", "coop_rate", "opp_coop_rate",
        "mutual_coop_rate", "mutual_betrayal_rate", "exploit_rate", "victim_rate")


def game_interaction_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-agent payoffs and interaction rates."""
    return interaction_metrics(read_moves(spark, data_dir))


_MOVES_SQL = """moves AS (SELECT DISTINCT ON (match_id, agent, turn) * FROM game_moves),
m AS (SELECT *, CASE agent_action || opponent_action WHEN 'CC' THEN 3 WHEN 'CB' THEN 0 WHEN 'BC' THEN 4
                 WHEN 'BB' THEN 1 END AS payoff FROM moves),
per_agent AS (SELECT agent, min(agent_strategy) AS agent_strategy, count(*) AS rounds,
        CAST(sum(payoff) AS BIGINT) AS total_payoff, sum(payoff) / count(*) AS mean_payoff,
        avg(CASE WHEN agent_action = 'C' THEN 1.0 ELSE 0.0 END) AS coop_rate,
        avg(CASE WHEN opponent_action = 'C' THEN 1.0 ELSE 0.0 END) AS opp_coop_rate,
        avg(CASE WHEN agent_action = 'C' AND opponent_action = 'C' THEN 1.0 ELSE 0.0 END) AS mutual_coop_rate,
        avg(CASE WHEN agent_action = 'B' AND opponent_action = 'B' THEN 1.0 ELSE 0.0 END) AS mutual_betrayal_rate,
        avg(CASE WHEN agent_action = 'B' AND opponent_action = 'C' THEN 1.0 ELSE 0.0 END) AS exploit_rate,
        avg(CASE WHEN agent_action = 'C' AND opponent_action = 'B' THEN 1.0 ELSE 0.0 END) AS victim_rate
      FROM m GROUP BY agent)"""

GAME_INTERACTION_METRICS_SQL = f"WITH {_MOVES_SQL} SELECT * FROM per_agent"


def strategy_summary(metrics: DataFrame) -> DataFrame:
    """Per strategy: agents, total and mean score, and unweighted means of
    the agents' rates rounded half-to-even to four decimals."""
    rates = ("coop_rate", "mutual_coop_rate", "mutual_betrayal_rate", "exploit_rate", "victim_rate")
    return metrics.groupBy("agent_strategy").agg(
        F.count(F.lit(1)).alias("agents"),
        F.sum("total_payoff").cast("long").alias("total_score"),
        F.avg("total_payoff").alias("mean_score"),
        *[F.avg(F.bround(r, 4)).alias(r) for r in rates])


def game_strategy_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-strategy scores and mean interaction rates."""
    return strategy_summary(game_interaction_metrics(spark, data_dir))


STRATEGY_SUMMARY_SQL = f"""
WITH {_MOVES_SQL}
SELECT agent_strategy, count(*) AS agents, CAST(sum(total_payoff) AS BIGINT) AS total_score,
       avg(total_payoff) AS mean_score, avg(round_even(coop_rate, 4)) AS coop_rate,
       avg(round_even(mutual_coop_rate, 4)) AS mutual_coop_rate,
       avg(round_even(mutual_betrayal_rate, 4)) AS mutual_betrayal_rate,
       avg(round_even(exploit_rate, 4)) AS exploit_rate, avg(round_even(victim_rate, 4)) AS victim_rate
FROM per_agent GROUP BY agent_strategy
"""


def rolling_action_rate(moves: DataFrame, window: int | None = None, min_window: int = 200,
                        buckets: int = 64) -> DataFrame:
    """Share of cooperative moves over each agent's last ``w`` moves, full
    windows only; ``w`` = max(200, T // 100) per agent unless given.

    An agent's position and running count of cooperative moves are bucketed
    running totals in (match, turn) order (each match starts after the longest
    turn of the one before), so even an agent with a large
    share of all moves is spread over ``buckets`` tasks. The rate at a
    position is the running count minus its value ``w`` positions earlier,
    found by an equi-join on (agent, position).
    """
    lengths = moves.groupBy("match_id").agg((F.max("turn") + 1).cast("long").alias("_len"))
    starts = running_totals(lengths, None, "match_id", {"start": "_len"}, inclusive=False)
    order = F.col("cum_start") + F.col("turn")
    base = moves.join(starts.select("match_id", "cum_start"), "match_id").select("agent", order.alias("_ord"), F.lit(1).alias("_one"),
                        (F.col("agent_action") == "C").cast("long").alias("_c"))
    run = running_totals(base, "agent", "_ord", {"pos": "_one", "run": "_c"}, buckets=buckets)
    sizes = moves.groupBy("agent").agg(F.count(F.lit(1)).alias("_t"))
    width = F.lit(window) if window else F.greatest(F.lit(min_window), F.floor(F.col("_t") / 100))
    pos = run.join(sizes, "agent").select("agent", F.col("cum_pos").cast("long").alias("position"),
                                          F.col("cum_run").alias("_run"), width.cast("int").alias("window"))
    back = pos.select("agent", (F.col("position") + F.col("window")).alias("position"), F.col("_run").alias("_prev"))
    full = pos.where(F.col("position") >= F.col("window"))
    joined = full.join(back, ["agent", "position"], "left")
    rate = (F.col("_run") - F.coalesce(F.col("_prev"), F.lit(0))) / F.col("window")
    return joined.select("agent", "position", "window", rate.alias("coop_rate"))


def rolling_cooperation_rate(spark: SparkSession, data_dir: str, window: int | None = None) -> DataFrame:
    """Rolling cooperation share per agent over its whole move history."""
    return rolling_action_rate(read_moves(spark, data_dir), window)


ROLLING_COOPERATION_RATE_SQL = """
WITH moves AS (SELECT DISTINCT ON (match_id, agent, turn) * FROM game_moves),
p AS (SELECT agent, row_number() OVER (PARTITION BY agent ORDER BY match_id, turn) AS position,
        CASE WHEN agent_action = 'C' THEN 1 ELSE 0 END AS c,
        greatest(200, floor(count(*) OVER (PARTITION BY agent) / 100)) AS w FROM moves),
r AS (SELECT *, sum(c) OVER (PARTITION BY agent ORDER BY position ROWS UNBOUNDED PRECEDING) AS run FROM p)
SELECT a.agent, CAST(a.position AS BIGINT) AS position, CAST(a.w AS INTEGER) AS window,
       (a.run - coalesce(b.run, 0)) / a.w AS coop_rate
FROM r a LEFT JOIN r b ON b.agent = a.agent AND b.position = a.position - a.w
WHERE a.position >= a.w
"""
