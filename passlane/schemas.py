"""Declared schemas.

Reading with a declared schema matters for event files: inference drops
``pass.outcome`` when no pass in a file failed, and the completed-pass filter
then cannot resolve. JSON outcomes are read as text, because a wrongly typed
value in a struct field nulls the field (turning a failed pass into a
completed one) and marks the whole file corrupt; only nullness is used.
"""

from pyspark.sql import types as T

NAMED = T.StructType([T.StructField("name", T.StringType())])
ID_NAME = T.StructType([T.StructField("id", T.LongType()),
                        T.StructField("name", T.StringType())])

# Fields of an event that the pass jobs read, as landed in Parquet.
EVENT_PARQUET = T.StructType([
    T.StructField("event_id", T.StringType()),
    T.StructField("type", T.StructType([T.StructField("id", T.IntegerType()),
                                        T.StructField("name", T.StringType())])),
    T.StructField("possession", T.IntegerType()),
    T.StructField("under_pressure", T.BooleanType()),
    T.StructField("team", ID_NAME),
    T.StructField("player", ID_NAME),
    T.StructField("pass", T.StructType([
        T.StructField("recipient", ID_NAME),
        T.StructField("length", T.DoubleType()),
        T.StructField("outcome", NAMED),
    ])),
])

# The same fields for provider JSON files; ``outcome`` is raw text.
EVENT_JSON = T.StructType([
    T.StructField("id", T.StringType()),
    T.StructField("type", T.StructType([T.StructField("id", T.IntegerType()),
                                        T.StructField("name", T.StringType())])),
    T.StructField("possession", T.IntegerType()),
    T.StructField("under_pressure", T.BooleanType()),
    T.StructField("team", ID_NAME),
    T.StructField("player", ID_NAME),
    T.StructField("pass", T.StructType([
        T.StructField("recipient", ID_NAME),
        T.StructField("length", T.DoubleType()),
        T.StructField("outcome", T.StringType()),
    ])),
])

# A listed player of a lineups file, with the spells played by position.
LINEUP_JSON = T.StructType([
    T.StructField("team_id", T.LongType()),
    T.StructField("team_name", T.StringType()),
    T.StructField("player_id", T.LongType()),
    T.StructField("player_name", T.StringType()),
    T.StructField("jersey_number", T.IntegerType()),
    T.StructField("positions", T.ArrayType(T.StructType([
        T.StructField("position", T.StringType()),
        T.StructField("from_minute", T.IntegerType()),
        T.StructField("to_minute", T.IntegerType()),
        T.StructField("start_reason", T.StringType()),
        T.StructField("end_reason", T.StringType()),
    ]))),
])

MANAGER = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("name", T.StringType()),
    T.StructField("nickname", T.StringType()),
    T.StructField("dob", T.StringType()),
    T.StructField("country", NAMED),
])
MANAGERS = T.ArrayType(MANAGER)


def _team(prefix: str) -> T.StructType:
    return T.StructType([
        T.StructField(f"{prefix}_team_id", T.LongType()),
        T.StructField(f"{prefix}_team_name", T.StringType()),
        T.StructField(f"{prefix}_team_gender", T.StringType()),
        T.StructField("country", NAMED),
        T.StructField("managers", MANAGERS),
    ])


# A match record as the provider lists it in a season file.
MATCH_RECORD = T.StructType([
    T.StructField("match_id", T.LongType()),
    T.StructField("match_date", T.StringType()),
    T.StructField("kick_off", T.StringType()),
    T.StructField("competition", T.StructType([
        T.StructField("competition_id", T.IntegerType()),
        T.StructField("country_name", T.StringType()),
        T.StructField("competition_name", T.StringType()),
    ])),
    T.StructField("season", T.StructType([
        T.StructField("season_id", T.IntegerType()),
        T.StructField("season_name", T.StringType()),
    ])),
    T.StructField("home_team", _team("home")),
    T.StructField("away_team", _team("away")),
    T.StructField("home_score", T.IntegerType()),
    T.StructField("away_score", T.IntegerType()),
    T.StructField("match_status", T.StringType()),
    T.StructField("match_week", T.IntegerType()),
    T.StructField("last_updated", T.StringType()),
])

SILVER = T.StructType([
    T.StructField("match_id", T.StringType()),
    T.StructField("passer", T.StringType()),
    T.StructField("recipient", T.StringType()),
    T.StructField("team", T.StringType()),
    T.StructField("pass_count", T.LongType()),
])

GOLD = T.StructType([
    T.StructField("match_id", T.StringType()),
    T.StructField("passer", T.StringType()),
    T.StructField("recipient", T.StringType()),
    T.StructField("team", T.StringType()),
    T.StructField("pass_count", T.IntegerType()),
])

CATALOGUE = T.StructType([
    T.StructField("match_id", T.LongType()),
    T.StructField("match_date", T.StringType()),
    T.StructField("competition", T.StringType()),
    T.StructField("season", T.StringType()),
    T.StructField("home_team", T.StringType()),
    T.StructField("away_team", T.StringType()),
    T.StructField("home_team_managers", MANAGERS),
    T.StructField("away_team_managers", MANAGERS),
])

CATALOGUE_FIELDS = [f.name for f in CATALOGUE.fields]
SILVER_KEY = ["match_id", "passer", "recipient", "team"]
GOLD_KEY = ["match_id", "passer", "recipient"]
EDGE_KEY = ["src", "dst", "match_id"]
