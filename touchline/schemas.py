"""Declared schemas of the bronze and silver tables.

Tables are held to these schemas by :mod:`touchline.operators.contract`. Match ids are declared
``bigint`` because feed ids do not fit 32 bits.
"""

from __future__ import annotations

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)


def _schema(*fields: tuple[str, DataType]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


# Columns of a landed rating CSV file, in file order.
RATING_CSV = _schema(
    ("Rank", LongType()),
    ("Club", StringType()),
    ("Country", StringType()),
    ("Level", IntegerType()),
    ("Elo", DoubleType()),
    ("From", DateType()),
    ("To", DateType()),
)

# bronze rating table: the CSV columns stamped with the landed file's modification time.
CLUB_ELO = StructType(RATING_CSV.fields + [StructField("file_modification_time", TimestampType(), True)])

MATCH_INFO = _schema(
    ("match_id", LongType()),
    ("home_team", StringType()),
    ("away_team", StringType()),
    ("venue", StringType()),
    ("date", DateType()),
    ("file_modification_time", TimestampType()),
)

MATCH_SUMMARY = _schema(
    ("match_id", LongType()),
    ("team_id", StringType()),
    ("goals", IntegerType()),
    ("shots", IntegerType()),
    ("possession", IntegerType()),
    ("file_modification_time", TimestampType()),
)

# Every version of a match's facts with the time span in which it held.
FIXTURE_HISTORY = _schema(
    ("match_id", LongType()),
    ("version", IntegerType()),
    ("home_team", StringType()),
    ("away_team", StringType()),
    ("venue", StringType()),
    ("date", DateType()),
    ("valid_from", TimestampType()),
    ("valid_to", TimestampType()),
)

CALCULATED_SUMMARY = _schema(
    ("venue", StringType()),
    ("date", DateType()),
    ("home_team", StringType()),
    ("home_elo", DoubleType()),
    ("home_goals", IntegerType()),
    ("home_shots", IntegerType()),
    ("home_possession", IntegerType()),
    ("away_team", StringType()),
    ("away_elo", DoubleType()),
    ("away_goals", IntegerType()),
    ("away_shots", IntegerType()),
    ("away_possession", IntegerType()),
)

PLAYER = _schema(
    ("provider_id", LongType()),
    ("player_name", StringType()),
    ("first_name", StringType()),
    ("last_name", StringType()),
    ("date_of_birth", DateType()),
    ("gender", StringType()),
    ("country", StringType()),
)

PLAYER_EXTRA = StructType(
    PLAYER.fields
    + [
        StructField("nickname", StringType(), True),
        StructField("jersey_number", IntegerType(), True),
        StructField("nationality", StringType(), True),
    ]
)

BLENDED_PLAYER = StructType(
    [
        StructField("global_player_id", LongType(), True),
        StructField("provider_1", PLAYER_EXTRA, True),
        StructField("provider_2", PLAYER_EXTRA, True),
        StructField("provider_3", PLAYER, True),
    ]
)

PLAYER_ID_TABLE = _schema(
    ("global_player_id", LongType()),
    ("name", StringType()),
    ("dob", DateType()),
    ("provider_id1", LongType()),
    ("provider_id2", LongType()),
    ("provider_id3", LongType()),
)

# Rating feed responses, one row per request.
FEED_RESPONSE = _schema(
    ("fetch_id", LongType()),
    ("club_key", StringType()),
    ("requested_at", TimestampType()),
    ("status", IntegerType()),
    ("body", StringType()),
)

# Bronze ratings that keep the landed file name of each row's version, so that files with equal
# modification times resolve the same way in whatever order they are loaded.
CLUB_ELO_VERSIONED = StructType(CLUB_ELO.fields + [StructField("file_name", StringType(), True)])

FILE_REGISTER = _schema(
    ("file_name", StringType()),
    ("file_modification_time", TimestampType()),
    ("run", IntegerType()),
    ("late", BooleanType()),
    ("rows", LongType()),
    ("live_rows", LongType()),
)

PLAYER_ID_REGISTER = _schema(
    ("provider", IntegerType()),
    ("provider_id", LongType()),
    ("player_id", LongType()),
    ("first_id", LongType()),
    ("first_run", IntegerType()),
)

# Bronze and silver tables by catalog name (database.table), with their declared schemas.
BRONZE_TABLES = {
    "raw_club_elo": CLUB_ELO,
    "raw_match_info": MATCH_INFO,
    "raw_match_summary": MATCH_SUMMARY,
    "provider_1_players": PLAYER_EXTRA,
    "provider_2_players": PLAYER_EXTRA,
    "provider_3_players": PLAYER,
}
SILVER_TABLES = {
    "calculated_summary": CALCULATED_SUMMARY,
    "player_id_table": PLAYER_ID_TABLE,
}

# Which declared bronze schema each raw feed table is checked against.
RAW_TABLE_CONTRACTS = {
    "club_ratings": CLUB_ELO,
    "match_info": MATCH_INFO,
    "match_stats": MATCH_SUMMARY,
    "provider_1_players": PLAYER_EXTRA,
    "provider_2_players": PLAYER_EXTRA,
    "provider_3_players": PLAYER,
}
