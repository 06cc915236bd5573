"""Names, roles and types of the columns in the clan tables."""

from clanlens.spec import TableSpec

TAG = "clan_tag"
LOCATION = "clan_location"
CLAN_TYPE = "clan_type"
FAMILY_FRIENDLY = "isfamilyfriendly"
MEMBER_LEVEL = "mean_member_level"
MEMBER_TROPHIES = "mean_member_trophies"
MODEL_NAME = "model_name"

# The 27 columns of the crawler's export, grouped by role and in file order.
TEXT_COLUMNS = (TAG, "clan_name", "clan_description", "clan_badge_url")
CATEGORICAL_COLUMNS = (
    "war_frequency",
    "clan_war_league",
    "capital_league",
    LOCATION,
    CLAN_TYPE,
    FAMILY_FRIENDLY,
)
TRAITS = (
    "clan_level",
    "clan_points",
    "clan_builder_base_points",
    "clan_versus_points",
    "required_trophies",
    "war_win_streak",
    "war_wins",
    "war_ties",
    "war_losses",
    "num_members",
    "required_builder_base_trophies",
    "required_versus_trophies",
    "required_townhall_level",
    "clan_capital_hall_level",
    "clan_capital_points",
)
TARGETS = (MEMBER_LEVEL, MEMBER_TROPHIES)
MEASURES = TRAITS + TARGETS
EXPORT_COLUMNS = TEXT_COLUMNS + CATEGORICAL_COLUMNS + MEASURES

# Valid clan_type values (membership policies), as they appear in the export.
OPEN, INVITE_ONLY, CLOSED = CLAN_TYPES = ("open", "inviteOnly", "closed")

CLAN_SPEC = TableSpec(
    key=TAG,
    flags={CLAN_TYPE: OPEN, FAMILY_FRIENDLY: "True"},
    measures=MEASURES,
    outcomes=(CLAN_TYPE, *TARGETS),
)
PREDICTORS = CLAN_SPEC.predictors
MEASURE_SPEC = CLAN_SPEC.only(*MEASURES)
TRAIT_SPEC = CLAN_SPEC.only(*TRAITS)
PREDICTOR_SPEC = CLAN_SPEC.only(*PREDICTORS)
TYPE_MODEL_SPEC = CLAN_SPEC.only(CLAN_TYPE, *PREDICTORS)
TROPHY_MODEL_SPEC = CLAN_SPEC.only(*PREDICTORS, MEMBER_TROPHIES)

# Performance metrics for reports, mapping each output column to the source column it averages.
PERFORMANCE_MEANS = {
    "avg_member_trophies": MEMBER_TROPHIES,
    "avg_member_level": MEMBER_LEVEL,
}

# Sort keys for selecting a clan's latest update or score. Higher values are more recent.
FETCH_ORDER = ("fetched_at", "update_id")
SCORE_ORDER = ("scored_at", "score_id")

_EXPORT_TYPES = dict.fromkeys(EXPORT_COLUMNS, "string")
_SCORE_TYPES = {
    "score_id": "bigint",
    "scored_at": "timestamp",
    MODEL_NAME: "string",
    TAG: "string",
    LOCATION: "string",
    "label": "int",
}

TABLE_TYPES = {
    "clans": _EXPORT_TYPES,
    "clan_csv": {"record_id": "bigint", "file_name": "string", "csv_text": "string"},
    "clan_updates": {
        "update_id": "bigint",
        "fetched_at": "timestamp",
        "received_at": "timestamp",
        **_EXPORT_TYPES,
        FAMILY_FRIENDLY: "boolean",
        **dict.fromkeys(TRAITS, "int"),
        **dict.fromkeys(TARGETS, "double"),
    },
    "type_scores": {
        **_SCORE_TYPES,
        "prediction": "int",
        "probability": "array<double>",
    },
    "trophy_scores": {**_SCORE_TYPES, "prediction": "double"},
}
