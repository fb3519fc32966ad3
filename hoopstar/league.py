"""The league's data model: table schemas, keys and data quality rules."""

from hoopstar.operators.keys import ForeignKey, Key

# Inclusive range of league team ids.
TEAM_ID_RANGE = (1610612737, 1610612766)

# The unknown dimension member, used for missing or non-league teams.
UNKNOWN_TEAM_ID = 0
UNKNOWN_TEAM = {
    "team_id": UNKNOWN_TEAM_ID,
    "full_name": "Unknown Team",
    "abbreviation": "UNK",
    "city": "N/A",
}


def _typed_columns(data_type: str, names: str, suffix: str = "") -> dict[str, str]:
    return {name + suffix: data_type for name in names.split()}


def _box_score_columns(suffix: str) -> dict[str, str]:
    shooting = "fgm fga fg_pct fg3m fg3a fg3_pct ftm fta ft_pct"
    return {
        **_typed_columns(
            "double", f"{shooting} oreb dreb reb ast stl blk tov pf pts", suffix
        ),
        **_typed_columns("bigint", "plus_minus video_available", suffix),
    }


def _team_scoring_columns(suffix: str) -> dict[str, str]:
    return {
        **_typed_columns("bigint", "team_id", suffix),
        **_typed_columns("string", "team_abbreviation team_city", suffix),
        **_typed_columns(
            "bigint", "pts_paint pts_2nd_chance pts_fb largest_lead", suffix
        ),
    }


def _team_possession_columns(suffix: str) -> dict[str, str]:
    return _typed_columns(
        "double", "team_turnovers total_turnovers team_rebounds pts_off_to", suffix
    )


# Raw column names and types of every input table, in stored order.
TABLE_SCHEMAS = {
    "team": {
        "id": "bigint",
        **_typed_columns("string", "full_name abbreviation nickname city state"),
        "year_founded": "double",
    },
    "player": {
        "id": "bigint",
        **_typed_columns("string", "full_name first_name last_name"),
        "is_active": "bigint",
    },
    "common_player_info": {
        "person_id": "bigint",
        **_typed_columns(
            "string", "display_name birthdate school country height weight season_exp"
        ),
        "court_position": "string",
        "team_id": "bigint",
        **_typed_columns("double", "from_year to_year"),
        **_typed_columns("string", "draft_year draft_round"),
    },
    "game": {
        **_typed_columns("bigint", "game_id season_id team_id_home"),
        **_typed_columns("string", "team_abbreviation team_name", "_home"),
        **_typed_columns("string", "game_date matchup_home wl_home"),
        "min": "bigint",
        **_box_score_columns("_home"),
        "team_id_away": "bigint",
        **_typed_columns("string", "team_abbreviation team_name matchup wl", "_away"),
        **_box_score_columns("_away"),
        "season_type": "string",
    },
    "game_summary": {
        "game_id": "bigint",
        "game_date_est": "string",
        "game_sequence": "double",
        "game_status_id": "bigint",
        **_typed_columns("string", "game_status_text gamecode"),
        **_typed_columns("bigint", "home_team_id visitor_team_id season live_period"),
        "live_period_time_bcast": "string",
        **_typed_columns("bigint", "wh_status attendance"),
        "notes": "string",
    },
    "other_stats": {
        **_typed_columns("bigint", "game_id league_id"),
        **_team_scoring_columns("_home"),
        **_typed_columns("bigint", "lead_changes times_tied"),
        **_team_possession_columns("_home"),
        **_team_scoring_columns("_away"),
        **_team_possession_columns("_away"),
    },
    "score_sheet": _typed_columns(
        "string", "gameid teamid fecha wl pts fg_pct video_available updated_dt remark"
    ),
    "summary_updates": {
        "update_id": "bigint",
        "delivery_no": "int",
        "revised_at": "timestamp_ntz",
        "game_id": "bigint",
        "game_date_est": "string",
        "game_status_id": "bigint",
        "game_status_text": "string",
    },
    "team_xref": _typed_columns("bigint", "old_team_id new_team_id"),
}

# Measures that arrive as strings and whose types cannot be inferred from their names.
TEXT_MEASURES = {
    "score_sheet": {"pts": "double", "fg_pct": "double"},
    "common_player_info": {"weight": "double", "season_exp": "bigint"},
}

# The expected primary key of each of the model's six tables.
PRIMARY_KEYS = {
    "team": "team_id",
    "player": "player_id",
    "common_player_info": "player_id",
    "game": "game_id",
    "game_summary": "game_id",
    "other_stats": "game_id",
}
TABLES = tuple(PRIMARY_KEYS)

# Team id columns in each game-level table.
TEAM_COLUMNS = {
    "game": ("team_id_home", "team_id_away"),
    "other_stats": ("team_id_home", "team_id_away"),
    "game_summary": ("home_team_id", "visitor_team_id"),
}


def foreign_key(table: str, column: str, parent: str) -> ForeignKey:
    """Build a foreign key from ``table.column`` to the primary key of ``parent``."""
    return ForeignKey(Key(table, column), Key(parent, PRIMARY_KEYS[parent]))


GAME_TEAM_KEYS = tuple(
    foreign_key(table, column, "team")
    for table in ("game", "other_stats")
    for column in TEAM_COLUMNS[table]
)

# The warehouse's foreign key constraints.
FOREIGN_KEYS = (
    *GAME_TEAM_KEYS,
    foreign_key("common_player_info", "team_id", "team"),
    foreign_key("common_player_info", "player_id", "player"),
    foreign_key("game_summary", "game_id", "game"),
)

# Joins used by reports, and the minimum fraction of rows that should match in each.
REPORTING_JOINS = (
    *FOREIGN_KEYS,
    foreign_key("other_stats", "game_id", "game"),
    foreign_key("game", "game_id", "game_summary"),
)
MINIMUM_COVERAGE = 0.98

# Columns that must be populated for a row to be usable.
REQUIRED_COLUMNS = {
    "team": ("team_id", "full_name"),
    "player": ("player_id", "full_name"),
    "common_player_info": ("player_id",),
    "game": (
        "game_id",
        "team_id_home",
        "team_id_away",
        "game_date",
        "pts_home",
        "pts_away",
    ),
    "game_summary": ("game_id", "game_date_est"),
    "other_stats": ("game_id", "team_id_home", "team_id_away"),
}

# Target types for the warehouse's key and date columns.
WAREHOUSE_TYPES = {
    "team": {"team_id": "int"},
    "player": {"player_id": "int"},
    "common_player_info": {"player_id": "int"},
    "game": {"game_id": "bigint", "team_id_home": "int", "team_id_away": "int"},
    "game_summary": {"game_date_est": "date"},
    "other_stats": {"game_id": "bigint", "team_id_home": "int", "team_id_away": "int"},
}


def get_schema_ddl(table: str) -> str:
    """Return an input table's schema as a DDL string for Spark readers."""
    return ", ".join(
        f"`{name}` {data_type}" for name, data_type in TABLE_SCHEMAS[table].items()
    )
