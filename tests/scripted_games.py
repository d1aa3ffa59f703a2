"""Synthetic play-by-play documents with their ground-truth lineups and possessions."""

from __future__ import annotations

import random
from collections import Counter
from dataclasses import dataclass, field

from tests.builders import FREE_THROW, MISSED_TWO, MADE_THREE, MADE_TWO, game_body


@dataclass
class PlayState:
    """On-court lineups, elapsed seconds and points scored for one play."""

    lineups: dict[str, tuple[str, ...]]
    seconds: int
    points: dict[str, int]


@dataclass
class ScriptedGame:
    home: str
    visitor: str
    rng: random.Random
    periods: list[list[dict]] = field(default_factory=list)
    moments: list[PlayState] = field(default_factory=list)
    possessions: Counter = field(default_factory=Counter)
    score: Counter = field(default_factory=Counter)
    on_court: dict[str, list[str]] = field(default_factory=dict)

    def __post_init__(self) -> None:
        for _ in range(3):
            self._period()

    @property
    def body(self) -> dict:
        return game_body(*self.periods)

    @staticmethod
    def _squad(team: str) -> list[str]:
        return [f"{team}{number}" for number in range(7)]

    def _period(self) -> None:
        self.periods.append([])
        self.clock = 720
        teams = self.rng.sample([self.home, self.visitor], 2)
        self.on_court = {team: self.rng.sample(self._squad(team), 5) for team in teams}
        self._note(12, "Start Period", team="0", player="0")
        for possession_index in range(14):
            self._possession(
                teams[possession_index % 2], teams[1 - possession_index % 2]
            )
            while self.rng.random() < 0.3:
                self._substitute(self.rng.choice(teams))
        # On-court players with no events in a period would be missing from the feed, so give each a foul.
        players_with_events = {
            str(play[key]) for play in self.periods[-1] for key in ("pid", "epid")
        }
        for team in teams:
            for player in sorted(set(self.on_court[team]) - players_with_events):
                self._note(6, "Foul", team, player)
        self._note(13, "End Period", team="0", player="0", seconds=self.clock)

    def _possession(self, team: str, opponent: str) -> None:
        self.possessions[team] += 1
        if self.rng.random() < 0.25:
            self._note(2, MISSED_TWO, team, seconds=9)
            self._note(4, "Team Rebound", team, player="0")
        seconds = self.rng.randint(4, 24)
        match self.rng.choice(
            ["two", "and one", "three", "miss", "fouled", "turnover"]
        ):
            case "two":
                scorer, passer = self.rng.sample(self.on_court[team], 2)
                self._note(1, MADE_TWO, team, scorer, passer, seconds, points=2)
            case "and one":
                self._note(1, MADE_TWO, team, seconds=seconds, points=2)
                self._note(6, "Foul", opponent)
                self._note(3, FREE_THROW, team, points=1)
            case "three":
                self._note(1, MADE_THREE, team, seconds=seconds, points=3)
            case "miss":
                self._note(2, MISSED_TWO, team, seconds=seconds)
                self._note(4, "Rebound", opponent)
            case "fouled":
                self._note(6, "Foul", opponent, seconds=seconds)
                self._note(3, f"{FREE_THROW} Missed", team)
                self._note(3, FREE_THROW, team, points=1)
            case "turnover":
                self._note(5, "Turnover", team, seconds=seconds)

    def _substitute(self, team: str) -> None:
        lineup = self.on_court[team]
        player_out = self.rng.choice(lineup)
        player_in = self.rng.choice(
            [player for player in self._squad(team) if player not in lineup]
        )
        self._note(8, "Substitution", team, player_out, player_in)
        lineup[lineup.index(player_out)] = player_in

    def _note(
        self,
        event_type,
        description,
        team,
        player=None,
        secondary_player="",
        seconds=0,
        points=0,
    ) -> None:
        """Record a play, occasionally corrupting its event type or duplicating it to mimic the real feed."""
        self.clock -= seconds
        self.score[team] += points
        lineups = {
            team_id: tuple(sorted(lineup)) for team_id, lineup in self.on_court.items()
        }
        points_by_team = {team_id: points * (team_id == team) for team_id in lineups}
        self.moments.append(PlayState(lineups, seconds, points_by_team))
        play = {
            "evt": len(self.moments),
            "cl": f"{self.clock // 60:02d}:{self.clock % 60:02d}",
            "de": description,
            "etype": self.rng.choice([event_type] * 18 + [None, 99]),
            "tid": int(team),
            "pid": int(player or self.rng.choice(self.on_court[team])),
            "epid": secondary_player,
            "hs": self.score[self.home],
            "vs": self.score[self.visitor],
        }
        self.periods[-1] += [play] * self.rng.choice([1] * 19 + [2])
