"""Declared schemas of the input tables and of the stored layers.

Files are always read with these schemas: inference would turn a run id such
as ``00123456`` into a number, and a declared schema keeps every layer stable.
"""

from pyspark.sql import types as T

S = T.StringType()
L = T.LongType()
B = T.BooleanType()
D = T.DoubleType()
TS = T.TimestampNTZType()


def _struct(*fields):
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


ROUND_KEY = ["run_id", "player_1", "player_2", "round_no"]
MATCH_KEY = ["run_id", "player_1", "player_2"]

GAME_ROUNDS = _struct(
    ("run_id", S), ("player_1", S), ("player_2", S), ("round_no", L),
    ("move_1", S), ("move_2", S), ("logged_at", TS), ("src_file", S),
)
PLAYERS = _struct(("player", S), ("rule", S), ("profile", S), ("registered_at", TS))
PAYOFFS = _struct(("move_1", S), ("move_2", S), ("payoff_1", L), ("payoff_2", L))
RUNS = _struct(
    ("run_id", S), ("started_at", S), ("ai_enabled", B), ("rounds_coded", L),
    ("rounds_ai", L), ("model_name", S),
)
RUN_ROSTER = _struct(("run_id", S), ("list", S), ("pos", L), ("player", S))
MODEL_REPLIES = _struct(
    ("reply_id", S), ("run_id", S), ("player", S), ("opponent", S), ("seat", L),
    ("round_no", L), ("requested_at", TS), ("body", S),
)

# Columns each input table must carry; a file without one of them is rejected
# instead of being read as all-NULL.
TABLES = {
    "game_rounds": GAME_ROUNDS,
    "players": PLAYERS,
    "payoffs": PAYOFFS,
    "runs": RUNS,
    "run_roster": RUN_ROSTER,
    "model_replies": MODEL_REPLIES,
}
REQUIRED = {
    "game_rounds": GAME_ROUNDS.fieldNames(),
    "players": ["player"],
    "payoffs": PAYOFFS.fieldNames(),
    "runs": ["run_id", "started_at", "ai_enabled", "rounds_coded", "rounds_ai"],
    "run_roster": RUN_ROSTER.fieldNames(),
    "model_replies": MODEL_REPLIES.fieldNames(),
}

QUARANTINE = T.StructType(GAME_ROUNDS.fields + [T.StructField("reason", S, True)])

BRONZE = _struct(
    ("run_id", S), ("run_ts", TS), ("match_id", S), ("player_1", S), ("player_2", S),
    ("kind_1", S), ("kind_2", S), ("round_no", L), ("move_1", S), ("move_2", S),
    ("payoff_1", L), ("payoff_2", L), ("score_1", L), ("score_2", L),
)
SILVER_FLAGS = ["cooperated_1", "cooperated_2", "mutual_coop", "betrayal_1", "betrayal_2"]
SILVER = T.StructType(BRONZE.fields + [T.StructField(c, B, True) for c in SILVER_FLAGS])

# Sums per match and logging hour kept by the round stream, and the live tables made of them.
MATCH_HOURS = _struct(
    ("run_id", S), ("player_1", S), ("player_2", S), ("window_start", TS), ("score_1", L), ("score_2", L), ("n_rounds", L),
    ("n_c_moves", L), ("n_mutual", L), ("last_round", L), ("first_logged_at", TS), ("last_logged_at", TS),
)
LIVE_RUN_PROGRESS = _struct(
    ("run_id", S), ("n_rounds", L), ("n_matches", L), ("first_logged_at", TS), ("last_logged_at", TS), ("n_quarantined", L),
)
LIVE_LEADERBOARD = _struct(("rank", L), ("player", S), ("total_score", L), ("n_rounds", L), ("mean_payoff", D))
HOURLY_COOPERATION = _struct(("window_start", TS), ("n_rounds", L), ("coop_pct", D), ("mutual_coop_pct", D))
PLAY_SESSIONS = _struct(("run_id", S), ("session_start", TS), ("session_end", TS), ("n_rows", L), ("n_matches", L))
