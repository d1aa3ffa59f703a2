"""Schemas for the fetched JSON documents, and parsers that never fail on a malformed body.

Each ``parse_*`` function takes fetches (one row per request, with the response in ``body``), keeps
their columns and adds the parsed content. They support both streaming and batch DataFrames.
"""

from __future__ import annotations

import math
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    IntegerType,
    StringType,
    StructField,
    StructType,
)

from starplay.functions.text import empty_to_null, first_matching_reason
from starplay.operators.ranking import top_n_per_group
from starplay.schemas import PLAY_COLUMNS
from starplay.session import rows_per_task

# Mappings from column name to JSON key in the feed.
SCHEDULE_KEYS = {
    "game_id": "gid",
    "game_code": "gcode",
    "game_date": "gdte",
    "arena": "an",
    "city": "ac",
    "state": "as",
}
PLAY_KEYS = {
    "description": "de",
    "event_type": "etype",
    "locx": "locX",
    "locy": "locY",
    "make_type": "mtype",
    "player_id": "pid",
    "team_id": "tid",
    "event_no": "evt",
    "clock": "cl",
    "other_player_id": "epid",
    "home_score": "hs",
    "visitor_score": "vs",
}
PLAYER_KEYS = {
    "first_name": "firstName",
    "last_name": "lastName",
    "player_id": "personId",
    "team_id": "teamId",
    "jersey": "jersey",
    "isactive": "isActive",
    "position": "pos",
    "height_feet": "heightFeet",
    "height_inches": "heightInches",
    "weight_pound": "weightPounds",
    "date_of_birth": "dateOfBirthUTC",
    "college_name": "collegeName",
    "country": "country",
    "draft_team_id": "draft.teamId",
    "draft_pick_num": "draft.pickNum",
    "draft_round": "draft.roundNum",
    "draft_season_year": "draft.seasonYear",
}
TEAM_KEYS = {
    "team_id": "teamId",
    "isnbafranchise": "isNBAFranchise",
    "city": "city",
    "full_name": "fullName",
    "tricode": "tricode",
    "nickname": "nickname",
    "conference_name": "confName",
    "division_name": "divName",
}

# All other keys are read as strings, including numeric codes.
_KEY_TYPES: dict[str, DataType] = {
    **dict.fromkeys(["locX", "locY", "evt", "hs", "vs"], IntegerType()),
    "isNBAFranchise": BooleanType(),
}

# The description of the last play of a finished game.
GAME_END_DESCRIPTION = "Game End"

# Sort columns that order the fetches of one resource from oldest to newest.
FETCH_ORDER = ["fetched_at", "doc_id"]

# Approximate number of plays in a game. Only used to decide how many games go in each task.
PLAYS_PER_GAME = 500

# Above this average, dropping each game's stale fetches early is worth an extra shuffle.
FETCHES_PER_GAME_THRESHOLD = 4

_STRICT_JSON = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "unread",
}


def _build_struct_type(**fields: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in fields.items()]
    )


def _build_entry_schema(keys: Iterable[str]) -> StructType:
    """Build a schema for the given JSON keys. Dotted keys become nested struct fields."""
    fields: dict[str, DataType] = {}
    for key in keys:
        parent_key, _, nested_key = key.partition(".")
        if nested_key:
            fields.setdefault(parent_key, StructType()).add(nested_key, StringType())
        else:
            fields[key] = _KEY_TYPES.get(key, StringType())
    return _build_struct_type(**fields)


def get_play_keys(columns: Iterable[str] = PLAY_COLUMNS) -> dict[str, str]:
    """Map play columns to their JSON keys. Defaults to the columns that are loaded."""
    return {name: PLAY_KEYS[name] for name in columns}


def build_play_schema(columns: Iterable[str] = PLAY_COLUMNS) -> StructType:
    """Build a play schema pruned to ``columns``, so that the parser skips all other keys."""
    return _build_entry_schema(get_play_keys(columns).values())


def extract_play_columns(
    play: Column, columns: Iterable[str] = PLAY_COLUMNS
) -> list[Column]:
    """Return the fields of a parsed play, aliased to their column names."""
    return [play[PLAY_KEYS[name]].alias(name) for name in columns]


def _parse_with_envelope(body: Column, schema: DataType) -> Column:
    """Parse a body wrapped in an envelope, because ``from_json`` ignores trailing content."""
    wrapped_body = F.concat(F.lit('{"values":['), body, F.lit('],"closed":true}'))
    envelope_schema = _build_struct_type(
        values=ArrayType(schema), closed=BooleanType(), unread=StringType()
    )
    return F.from_json(wrapped_body, envelope_schema, _STRICT_JSON)


def _is_single_json_value(envelope: Column) -> Column:
    return (
        envelope["closed"]
        & envelope["unread"].isNull()
        & (F.size(envelope["values"]) == 1)
    )


def _with_string_elements(schema: DataType) -> DataType:
    if isinstance(schema, StructType):
        return _build_struct_type(
            **{field.name: _with_string_elements(field.dataType) for field in schema}
        )
    return ArrayType(StringType()) if isinstance(schema, ArrayType) else schema


def _parse_entries(value: Column, schema: DataType) -> Column:
    if isinstance(schema, ArrayType):
        entry_schema = _with_string_elements(schema.elementType)
        entries = F.transform(value, lambda text: F.from_json(text, entry_schema))
        return F.transform(
            entries, lambda entry: _parse_entries(entry, schema.elementType)
        )
    if _with_string_elements(schema) == schema:
        return value
    return F.struct(
        *(_parse_entries(value[f.name], f.dataType).alias(f.name) for f in schema)
    )


def parse_bodies(fetches: DataFrame, schema: StructType) -> DataFrame:
    """Add ``is_json`` (the body is a single complete JSON value) and ``doc`` (null if it is not).

    A body that matches the schema is parsed once. Spark discards an entire array when one element
    has the wrong type, so the rare valid body that does not match is reparsed element by element.
    """
    body = F.col("body")

    def build_result(is_json: bool, doc: Column) -> Column:
        return F.struct(F.lit(is_json).alias("is_json"), doc.alias("doc"))

    def unwrap(envelope: Column) -> Column:
        fallback_doc = _parse_entries(F.array(body), ArrayType(schema))[0]
        return (
            F.when(
                _is_single_json_value(envelope),
                build_result(True, envelope["values"][0]),
            )
            .when(
                _is_single_json_value(_parse_with_envelope(body, StringType())),
                build_result(True, fallback_doc),
            )
            .otherwise(build_result(False, F.lit(None).cast(schema)))
        )

    # The generator stops Spark from inlining the parse expression into every downstream filter.
    parsed = F.transform(F.array(_parse_with_envelope(body, schema)), unwrap)
    return fetches.select("*", F.inline(parsed))


def _flatten_arrays(arrays: Column) -> Column:
    """Flatten an array of arrays, treating null arrays as empty."""
    return F.coalesce(F.flatten(F.array_compact(arrays)), F.array())


def _document_error(**content_errors: Column) -> Column:
    body_errors = {"no_body": F.col("body").isNull(), "invalid_json": ~F.col("is_json")}
    return first_matching_reason(body_errors | content_errors)


def _with_entries(parsed_df: DataFrame, entries: Column) -> DataFrame:
    entries_df = parsed_df.withColumn("entries", entries).drop("doc")
    return entries_df.withColumn(
        "fault", _document_error(no_entries=F.size("entries") == 0)
    )


def parse_schedules(fetches: DataFrame) -> DataFrame:
    """Add ``entries`` (the games from all months) and ``fault`` (null for a valid document)."""
    month_schema = _build_struct_type(
        mscd=_build_struct_type(
            g=ArrayType(_build_entry_schema(SCHEDULE_KEYS.values()))
        )
    )
    parsed_df = parse_bodies(fetches, _build_struct_type(lscd=ArrayType(month_schema)))
    return _with_entries(parsed_df, _flatten_arrays(F.col("doc.lscd.mscd.g")))


def parse_rosters(fetches: DataFrame, kind: str, keys: Iterable[str]) -> DataFrame:
    """Filter fetches by ``kind``, then add ``entries`` (with the given JSON keys) and ``fault``."""
    schema = _build_struct_type(
        league=_build_struct_type(standard=ArrayType(_build_entry_schema(keys)))
    )
    parsed_df = parse_bodies(fetches.filter(F.col("kind") == kind), schema)
    return _with_entries(parsed_df, F.coalesce("doc.league.standard", F.array()))


def _is_missing_play_list(body: Column) -> Column:
    """Check if any period lacks the ``pla`` key. A typed parse cannot tell missing from null."""
    periods = F.from_json(body, "g struct<pd: array<string>>")["g"]["pd"]
    period_keys = F.transform(
        periods, lambda period: F.coalesce(F.json_object_keys(period), F.array())
    )
    return F.exists(period_keys, lambda keys: ~F.array_contains(keys, "pla"))


def parse_games(fetches: DataFrame, play_schema: DataType | None = None) -> DataFrame:
    """Parse play-by-play documents using ``play_schema`` (by default, the loaded fields).

    Adds ``game_code`` (null if empty), ``periods`` (each with ``p`` and ``pla``), ``plays`` (in
    document order across periods), ``is_partial`` (a period lacks its play list) and ``fault``,
    the first validation error that excludes the document from the CSV extract.
    """
    period_schema = _build_struct_type(
        p=IntegerType(),
        pla=ArrayType(build_play_schema() if play_schema is None else play_schema),
    )
    parsed_df = parse_bodies(
        fetches,
        _build_struct_type(
            g=_build_struct_type(gcode=StringType(), pd=ArrayType(period_schema))
        ),
    )
    play_lists = F.col("doc.g.pd.pla")
    has_null_list = F.exists(play_lists, lambda plays: plays.isNull())
    games_df = parsed_df.withColumns(
        {
            "game_code": empty_to_null(F.col("doc.g.gcode")),
            "periods": F.col("doc.g.pd"),
            "plays": _flatten_arrays(play_lists),
            "is_partial": F.when(
                has_null_list, _is_missing_play_list(F.col("body"))
            ).otherwise(False),
        }
    )
    error = _document_error(
        no_game_code=F.col("game_code").isNull(),
        period_without_pla=F.col("is_partial"),
        no_plays=~has_plays(),
    )
    return games_df.withColumn("fault", error).drop("doc")


def has_plays() -> Column:
    return F.size("plays") > 0


def is_finished() -> Column:
    """Check whether the document contains the end-of-game play."""
    return F.coalesce(F.array_contains("plays.de", GAME_END_DESCRIPTION), F.lit(False))


def lenient_document_error() -> Column:
    """Return a variant of ``fault`` for jobs that keep the valid periods of a partial document."""
    return _document_error(
        no_game_code=F.col("game_code").isNull(), no_plays=~has_plays()
    )


def get_latest_fetches(documents_df: DataFrame, *key_columns: str) -> DataFrame:
    """Return the latest fetch for each key."""
    latest_first = [F.desc(name) for name in FETCH_ORDER]
    return top_n_per_group(documents_df, key_columns, latest_first, 1).drop("place")


def get_latest_valid_fetches(documents_df: DataFrame, *key_columns: str) -> DataFrame:
    """Return the latest valid fetch for each key, so a failed refetch cannot mask valid data."""
    return get_latest_fetches(
        documents_df.filter(F.col("fault").isNull()), *key_columns
    )


def get_latest_fetches_with_plays(
    fetches: DataFrame, columns: Iterable[str]
) -> DataFrame:
    """Parse play-by-play documents and return each game's latest one with at least one play.

    Games are counted first, then repartitioned by ID based on their estimated number of plays.
    Adaptive query execution would size the partitions by the compressed documents, whose plays
    need many times that much memory once they are exploded and sorted.
    """
    spark = fetches.sparkSession
    games_per_task = math.ceil(rows_per_task(spark) / PLAYS_PER_GAME)
    fetch_counts_df = fetches.groupBy("game_id").count()
    num_games, avg_fetches, max_fetches = fetch_counts_df.agg(
        F.count("*"), F.avg("count"), F.max("count")
    ).first()
    documents_df = parse_games(fetches, build_play_schema(columns)).filter(has_plays())
    if num_games and (
        avg_fetches > FETCHES_PER_GAME_THRESHOLD or max_fetches > games_per_task
    ):
        # If keyed on game_id alone, Spark could reuse this shuffle in place of the next one and
        # coalesce its partitions.
        documents_df = get_latest_fetches(documents_df, "game_id", "game_code")
    num_partitions = max(
        math.ceil(num_games / games_per_task), spark.sparkContext.defaultParallelism
    )
    return get_latest_fetches(
        documents_df.repartition(num_partitions, "game_id"), "game_id"
    )
