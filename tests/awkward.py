"""Generate a small dataset of edge cases and malformed input.

Values are sampled from short lists of edge cases, so ties, duplicates, nulls and hot keys are
common. All data, including the corrupted JSON and CSV, is synthetic.
"""

from __future__ import annotations

import csv
import io
import json
import random
from datetime import date
from pathlib import Path

from starplay import schemas
from starplay.sources.documents import PLAYER_KEYS, TEAM_KEYS
from tests.builders import (
    csv_object,
    fetch,
    game_body,
    roster_body,
    schedule_body,
    write_table,
)

TEXTS = [None, "", " ", "\xa0", "null", "Ash", "ash", " Ash ", "Zoë", "𝒜"]
TEXTS += ['a, "b"\\', "x\ny", "x\r"]
NUMBERS = [None, "", "null", "0", "6", "0011", "12345", "6.5", "-1", "7\n", "٣"]
DATE_TEXTS = ["2020-01-05"] * 4 + [
    "2020-02-29",
    "2019-02-29",
    "2020-1-5",
    " 2020-01-05",
]
DATE_TEXTS += ["TBD", "", None]
DESCRIPTIONS = [
    *["[AAA 12-10] Ash Jump shot: Made (2 PTS)", "[AAA] Ash Jump shot: Missed"] * 4,
    *["[BBB 103-9] Ash 3pt Shot: Made", "[BBB] Ash 3pt Shot: Missed"] * 2,
    *[
        "[AAA 7-7] Ash Free Throw 1 of 2",
        "[AAA] Ash Free Throw 2 of 2 Missed",
        "Team Rebound",
    ],
    *["Ash Jump Shot: Made", " [AAA 200-1] Ash Dunk Shot: Made"],
    "[AAA 1000-1] ASH JUMP SHOT: MADE",
    *[
        "Free Throw after 3pt Shot and Jump shot: Made",
        "Jump shot: Made, not: Missed",
        "3pt Shot",
    ],
    *[None, "", "Game End", 'Review: "stands",\nsee \\ ' + "é" * 130],
]
COORDINATES = [
    0,
    0,
    0,
    -1,
    45,
    60,
    75,
    100,
    125,
    175,
    225,
    250,
    -50,
    890,
    99999,
    -(2**31),
    None,
]
EVENT_TYPES = [None, "0", "1", "1", "2", "3", "4", "5", "6", "20", "21", "01", "(none)"]
PLAYER_IDS = ["1"] * 5 + ["2", "3", "10", "11", "12", "é", "", "null", "0", None]
TEAM_IDS = ["7100000001", "7100000002", "9", "10", "t", "unlisted"]
DAYS = [
    date(2016, 3, 1),
    date(2016, 8, 31),
    date(2016, 9, 1),
    date(2016, 9, 25),
    date(2016, 9, 30),
]
CODES = [
    f"{day:%Y%m%d}/{teams}" for day in DAYS for teams in ("AAABBB", "BBBAAA", "AAAZZZ")
]
CODES += [
    "20160230/AAABBB",
    "20160301/AAAAAA",
    "20160301/aaabbb",
    "20160301/AAABBB\n",
    "",
]
GAME_IDS = ["001"] * 4 + ["002", "003", "004", "005", "006", "007"]
BROKEN_BODIES = [
    None,
    "",
    "null",
    "[]",
    "<Error>No such document</Error>",
    '{"message":"too many requests"}',
    '{"g":[],"lscd":{},"league":7}',
    "{'g':{'gcode':'quoted wrongly'}}",
]


def _generate_rows(rng: random.Random, count: int, **choices: list) -> list[dict]:
    return [
        {name: rng.choice(values) for name, values in choices.items()}
        for _ in range(count)
    ]


def _generate_plays(
    rng: random.Random, count: int, team_ids: list, **game_choices: list
) -> list[dict]:
    return _generate_rows(
        rng,
        count,
        description=DESCRIPTIONS,
        event_type=EVENT_TYPES,
        locx=COORDINATES,
        locy=COORDINATES,
        make_type=[None, "", "0", "11"],
        player_id=PLAYER_IDS,
        team_id=[*team_ids * 4, "0", None],
        **game_choices,
    )


def _generate_fact_rows(rng: random.Random) -> list[dict]:
    rows = []
    for code in [*CODES[:9], *CODES[15:], CODES[0], CODES[1]]:
        team_ids = rng.sample(TEAM_IDS, rng.choice([2, 2, 2, 2, 2, 2, 1, 3]))
        num_plays = rng.choice([4, 40, 150])
        game_date = rng.choice(DAYS)
        game = _generate_plays(
            rng, num_plays, team_ids, game_code=[code], game_date=[game_date]
        )
        rows += (game + game[:2]) * rng.choice([1, 1, 1, 2, 3])
    for code, description in [("level", "Jump shot: Made"), ("scoreless", None)]:
        game = {"game_code": code, "game_date": DAYS[0], "description": description}
        rows += [
            game | {"team_id": team, "player_id": f"{code} {team}"}
            for team in TEAM_IDS[:2]
        ]
    primary_keys = rng.sample(range(-400_000, 2_000_000), len(rows))
    return [row | {"pk_id": key} for row, key in zip(rows, primary_keys)]


def _schedule_rows(rng: random.Random, game_codes: list) -> list[dict]:
    venue_choices = dict.fromkeys(["arena", "city", "state"], TEXTS[:2] + TEXTS[5:9])
    rows = _generate_rows(
        rng,
        28,
        game_id=GAME_IDS,
        game_code=game_codes,
        game_date=[*DAYS, None],
        **venue_choices,
    )
    return rows + rows[:3]


def _player_rows(rng: random.Random, player_ids: list) -> list[dict]:
    choices = {
        name: NUMBERS if name.startswith(("height", "weight", "draft")) else TEXTS
        for name in schemas.PLAYERS.columns
    }
    choices |= {
        "first_name": ["Tavrin", "Tavrin", "Ash", "null", "", None],
        "last_name": ["Okselund", "Okselund", "Elm", "null", None],
        "player_id": player_ids,
        "team_id": [*TEAM_IDS[:3], "9 10", "null", "", None],
        "isactive": ["True", "False", "yes", "", None],
        "date_of_birth": DATE_TEXTS,
    }
    rows = _generate_rows(rng, 14, **choices)
    return rows + rows[:4]


def _team_rows(rng: random.Random, team_ids: list) -> list[dict]:
    choices = dict.fromkeys(schemas.TEAMS.columns, TEXTS) | {
        "team_id": team_ids,
        "isnbafranchise": [True, True, True, False, None],
        "tricode": ["AAA", "AAA", "BBB", "BBB", "CC", "DDDD", None],
        "conference_name": ["East", "East", "unknown", "", None],
    }
    rows = _generate_rows(rng, 8, **choices)
    return rows + rows[:2]


def _drop_random_null_keys(rng: random.Random, entry: dict) -> dict:
    """Return a copy of the entry with about half of its null-valued keys removed."""
    return {
        key: value
        for key, value in entry.items()
        if value is not None or rng.random() < 0.5
    }


def _serialize_with_corruption(rng: random.Random, body: dict) -> str | None:
    text = json.dumps(
        body, indent=rng.choice([None, 1]), ensure_ascii=rng.random() < 0.5
    )
    corrupted = [
        text[:-1],
        text[: len(text) // 2],
        text + "}",
        text + text,
        f"[{text}]",
    ]
    return (
        rng.choice([*corrupted, *BROKEN_BODIES])
        if rng.random() < 0.25
        else f" {text}\n"
    )


def _fetch_rows(
    rng: random.Random, bodies: list[dict], first_id: int = 0, **metadata_choices: list
) -> list[dict]:
    metadata_rows = _generate_rows(
        rng,
        len(bodies),
        league=["a/b=c", "007", ""],
        season=[2019, 2020],
        hour=[0, 1, 23, 24],
        **metadata_choices,
    )
    return [
        fetch(doc_id, _serialize_with_corruption(rng, body), **columns)
        for doc_id, (body, columns) in enumerate(zip(bodies, metadata_rows), first_id)
    ]


def _game_bodies(rng: random.Random) -> list[dict]:
    plays = _generate_rows(
        rng,
        25,
        evt=[1, 2, None, 2.5],
        cl=["00:00", "04:59", "05:00", "05:01", "4:00", None],
        de=DESCRIPTIONS,
        etype=[1, 1, 2, 8, None],
        locX=[-3, 0, 7, 1.5, "12", 2**31, None],
        locY=[5, None],
        mtype=[0, None],
        pid=[1, 2, 3, 0, None],
        tid=[7100000001, 9, None],
        epid=["1", "2", "3", "4", "0", "", None],
        hs=[10, 10, 15, 16, None],
        vs=[10, 10, -(2**31), None],
        locx=[1, None, None],
    )
    plays = [
        *(_drop_random_null_keys(rng, play) for play in plays),
        {"de": "Game End"},
        None,
        4,
    ]
    bodies = []
    for _ in range(60):
        count = rng.choice([0, 2, 5, 5])
        periods = [rng.choices(plays, k=rng.choice([0, 2, 8])) for _ in range(count)]
        body = game_body(*periods, code=rng.choice([*CODES[:3] * 3, "", None]))
        body["g"]["pd"] += rng.choice(
            [[]] * 5 + [[{"p": 6}], [{"p": 6, "pla": None}], [None]]
        )
        bodies.append(body)
    return bodies


def _schedule_bodies(rng: random.Random) -> list[dict]:
    def generate_month_games() -> list | None:
        games = _generate_rows(
            rng,
            rng.choice([0, 3, 6]),
            gid=[*GAME_IDS[:-1], "never", "", None],
            gcode=[*CODES[:1] * 6, *CODES[1:3], "", None],
            gdte=DATE_TEXTS,
            **dict.fromkeys(["an", "ac", "as"], TEXTS),
        )
        return rng.choice(
            [[_drop_random_null_keys(rng, game) for game in games]] * 5 + [None]
        )

    return [
        schedule_body(generate_month_games(), generate_month_games()) for _ in range(30)
    ]


def _roster_bodies(
    rng: random.Random, rows: list[dict], json_keys: dict[str, str]
) -> list[dict]:
    def build_entry(row: dict) -> dict:
        booleans = {"True": True, "False": False}
        fields = {
            key: booleans.get(row[name], row[name]) for name, key in json_keys.items()
        }
        draft = {
            key.partition(".")[2]: fields.pop(key) for key in list(fields) if "." in key
        }
        return _drop_random_null_keys(
            rng, fields | {"draft": rng.choice([draft, draft, None])}
        )

    return [
        roster_body(*map(build_entry, rng.choices(rows, k=rng.choice([0, 4, 9]))))
        for _ in range(20)
    ]


def _csv_objects(
    rng: random.Random, staging_data: dict[str, tuple[schemas.Table, list[dict]]]
) -> list[dict]:
    bad_values = [
        "12.0",
        "12.5",
        "2147483648",
        " 1",
        "2019-02-29",
        "TRUE",
        "yes",
        "ABCD",
    ]
    bad_values.append("𝒜𝒜𝒜")
    objects = [
        csv_object("Other/file", "header\nignored\n"),
        csv_object("PlayByPlay/empty", ""),
    ]
    for prefix, (table, rows) in staging_data.items():
        for file_index in range(24):
            sampled_rows = rng.sample(rows, file_index % 4)
            records = [[row[name] for name in table.columns] for row in sampled_rows]
            if records and rng.random() < 0.6:
                rng.choice(records)[rng.randint(1, 4)] = rng.choice(bad_values)
            buffer = io.StringIO()
            buffer.write(rng.choice(["a,b\n", 'open "quote\n', "\n", "header\n\n"]))
            csv.writer(buffer, lineterminator=rng.choice(["\n", "\n\n"])).writerows(
                records
            )
            buffer.write(
                rng.choice([""] * 8 + ["too,few\n", "," * 20, '"never closed,\nx\n'])
            )
            objects.append(
                csv_object(
                    f"{prefix}/north/{file_index}", buffer.getvalue(), file_index % 2
                )
            )
    return objects + [
        row | {"object_key": row["object_key"] + ".copy"} for row in objects[2:9]
    ]


def write_edge_case_tables(data_dir: Path, seed: int = 1) -> None:
    rng = random.Random(seed)
    non_null_player_ids = [
        player_id for player_id in PLAYER_IDS if player_id is not None
    ]
    schedule = _schedule_rows(rng, CODES)
    players = _player_rows(rng, non_null_player_ids)
    teams = _team_rows(rng, TEAM_IDS[:-1])
    plays = _generate_plays(rng, 200, TEAM_IDS, game_code=[*CODES[5:], None])
    staging_data = {
        "PlayByPlay": (schemas.STAGING_PBP, plays * 2),
        "Schedule": (
            schemas.STAGING_SCHEDULE,
            _schedule_rows(rng, [*CODES[3:], None]) + schedule[:4],
        ),
        "Players": (
            schemas.STAGING_PLAYERS,
            _player_rows(rng, [*PLAYER_IDS, "new"]) + players[:4],
        ),
        "Teams": (
            schemas.STAGING_TEAMS,
            _team_rows(rng, [*TEAM_IDS[1:], "new", None]) + teams[:2],
        ),
    }
    player_bodies = _roster_bodies(rng, staging_data["Players"][1], PLAYER_KEYS)
    team_bodies = _roster_bodies(rng, staging_data["Teams"][1], TEAM_KEYS)
    rows_by_table = {
        schemas.PLAY_BY_PLAY: _generate_fact_rows(rng),
        schemas.GAME_SCHEDULE: schedule,
        schemas.PLAYERS: players,
        schemas.TEAMS: teams,
        schemas.PBP_DOCS: _fetch_rows(rng, _game_bodies(rng), game_id=GAME_IDS),
        schemas.SCHEDULE_DOCS: _fetch_rows(rng, _schedule_bodies(rng)),
        schemas.ROSTER_DOCS: _fetch_rows(rng, player_bodies, kind=["players"])
        + _fetch_rows(rng, team_bodies, first_id=100, kind=["teams"]),
        schemas.CSV_OBJECTS: _csv_objects(rng, staging_data),
        **dict(staging_data.values()),
    }
    for table, rows in rows_by_table.items():
        for file_rows in (rows[::2], rows[1::2]):
            write_table(data_dir, table, file_rows)
