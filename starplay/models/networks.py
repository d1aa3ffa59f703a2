"""Graph analysis of teammate and assist networks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starplay.functions.plays import MADE_SHOT_EVENT, UNKNOWN_ID, is_known_id
from starplay.operators.flatten import flatten_path
from starplay.operators.graph import compute_hop_distances, page_rank
from starplay.reports.dashboard import FEATURED_PLAYER, filter_players_by_name
from starplay.schemas import GAME_KEYS, PBP_DOCS, PLAY_BY_PLAY, PLAYERS
from starplay.session import checkpoint
from starplay.sources.documents import get_latest_fetches_with_plays, get_play_keys
from starplay.sources.tables import read_bodies, read_table

DAMPING = 0.85


def compute_teammate_separation(
    plays: DataFrame, source_players: DataFrame
) -> DataFrame:
    """Return each player's hop distance from ``source_players``; teammates share a game and team."""
    valid_plays = plays.filter(is_known_id("player_id") & is_known_id("team_id"))
    member = F.col("player_id").alias("member")
    memberships = valid_plays.select(
        member, F.struct(*GAME_KEYS, "team_id").alias("group")
    )
    return compute_hop_distances(memberships, source_players.select(member)).toDF(
        "player_id", "links"
    )


def count_assists(fetches: DataFrame) -> DataFrame:
    """Count assisted baskets by scorer (``source``) and passer (``target``)."""
    keys = get_play_keys(["event_type", "player_id", "other_player_id"])
    plays = flatten_path(get_latest_fetches_with_plays(fetches, keys), ["plays"], keys)
    scorer = F.col("player_id")
    passer = F.col("other_player_id")
    is_valid_pair = (
        (scorer != passer) & ~scorer.isin("", UNKNOWN_ID) & ~passer.isin("", UNKNOWN_ID)
    )
    assists = plays.filter((F.col("event_type") == MADE_SHOT_EVENT) & is_valid_pair)
    return assists.groupBy(scorer.alias("source"), passer.alias("target")).count()


def rank_playmakers(assists: DataFrame, iterations: int = 20) -> DataFrame:
    """Compute assist totals and PageRank, with edges directed from scorers to their passers."""
    assists = checkpoint(assists)
    endpoints = assists.unpivot("count", ["source", "target"], "end", "node")
    assists_given = F.sum(F.when(F.col("end") == "target", F.col("count")).otherwise(0))
    totals = endpoints.groupBy("node").agg(
        assists_given.alias("assists_given"),
        (F.sum("count") - assists_given).alias("assists_received"),
    )
    ranked = totals.join(page_rank(assists, iterations, DAMPING), "node")
    return ranked.withColumnRenamed("node", "player_id")


def teammate_separation(
    spark: SparkSession, data_dir: str, name: str = FEATURED_PLAYER
) -> DataFrame:
    """Compute each player's degrees of separation from the named player in the teammate graph.

    ``links`` is 0 for all players with that full name, and null for unreachable players.
    """
    source_players = filter_players_by_name(read_table(spark, data_dir, PLAYERS), name)
    return compute_teammate_separation(
        read_table(spark, data_dir, PLAY_BY_PLAY), source_players
    )


def assist_network_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank passers, giving more weight to assists to other highly ranked passers.

    Scores are computed with PageRank over the assists in each game's latest document, and sum to
    1.
    """
    return rank_playmakers(count_assists(read_bodies(spark, data_dir, PBP_DOCS)))
