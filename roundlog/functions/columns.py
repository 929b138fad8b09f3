"""Scalar column helpers used by every report.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

MATCH_SEPARATOR = "_vs_"
DRAW = "draw"


def col(c):
    return F.col(c) if isinstance(c, str) else c


def r2(x) -> Column:
    """Round to two decimals as round(100 * x) / 100, halves away from zero.

    ``F.round(x, 2)`` rounds the decimal expansion of the double and can differ
    by one cent (201 / 200 gives 1.01 instead of 1.0); scaling first does not.
    """
    return F.round(col(x).cast("double") * 100.0) / 100.0


def ratio(a, b) -> Column:
    """a / b as a double, NULL when b is zero or NULL."""
    return F.try_divide(col(a).cast("double"), col(b).cast("double"))


def share(cond) -> Column:
    """1.0 when the condition holds, else 0.0; a NULL condition counts as 0.0."""
    return F.when(cond, F.lit(1.0)).otherwise(F.lit(0.0))


def pct(cond) -> Column:
    """Aggregate: percentage of the group's rows meeting ``cond``, rounded by r2.

    A NULL condition stays in the denominator, as if false.
    """
    return r2(F.avg(share(cond)) * 100.0)


def pct_of(k, n) -> Column:
    """r2(k / n * 100) for already counted k and n."""
    return r2(ratio(k, n) * 100.0)


def count_if(cond) -> Column:
    """Aggregate: number of rows where ``cond`` is true, as a long."""
    return F.sum(F.when(cond, F.lit(1)).otherwise(F.lit(0))).cast("long")


def match_label(p1="player_1", p2="player_2") -> Column:
    """The match label player_1 + '_vs_' + player_2."""
    return F.concat(col(p1), F.lit(MATCH_SEPARATOR), col(p2))


def winner(score_1, score_2, p1="player_1", p2="player_2") -> Column:
    """The player with the strictly higher score, else 'draw'."""
    return (
        F.when(col(score_1) > col(score_2), col(p1))
        .when(col(score_2) > col(score_1), col(p2))
        .otherwise(F.lit(DRAW))
    )


# Outcome classes of a pairing by its rounded mean payoffs (seat 1 = a, seat 2 = b);
# the first class whose condition holds wins, anything else is mixed.
COOPERATIVE_MIN = 2.5
MUTUAL_DEFECTION_MAX = 1.5
EXPLOIT_HIGH = 3.0
EXPLOIT_LOW = 1.0
OUTCOME_CLASSES = ["cooperative", "mutual_defection", "exploitation", "reverse_exploitation", "mixed"]


def outcome(
    a, b, cooperative_min: float = COOPERATIVE_MIN, mutual_defection_max: float = MUTUAL_DEFECTION_MAX,
    exploit_high: float = EXPLOIT_HIGH, exploit_low: float = EXPLOIT_LOW,
) -> Column:
    """The outcome class of rounded mean payoffs a (seat 1) and b (seat 2)."""
    a, b = col(a), col(b)
    return (
        F.when((a >= cooperative_min) & (b >= cooperative_min), F.lit("cooperative"))
        .when((a <= mutual_defection_max) & (b <= mutual_defection_max), F.lit("mutual_defection"))
        .when((a >= exploit_high) & (b <= exploit_low), F.lit("exploitation"))
        .when((a <= exploit_low) & (b >= exploit_high), F.lit("reverse_exploitation"))
        .otherwise(F.lit("mixed"))
    )


def display_name(name) -> Column:
    """Underscores to spaces, then each space-separated word capitalised.

    ``initcap`` upper-cases the first letter of each word and lower-cases the
    rest, so 'anchor_tft' gives 'Anchor Tft' and 'echo' and 'Echo' both 'Echo'.
    """
    return F.initcap(F.translate(col(name), "_", " "))
