"""Text built from logged history and read from model replies, as column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Wording of the history lines and of the prompt given to model-driven players.
FIRST_ROUND_TEXT = "First round, no history."
HISTORY_LINE = "Round %d: me=%s, opponent=%s"
PROMPT_PROFILE = "Profile: "
PROMPT_HISTORY = "\nRecent rounds:\n"
PROMPT_RULES = "\nRules: C cooperates, D defects.\nAnswer with C or D only."
MODEL_TEMPERATURE = 0.3
DEFAULT_MOVE = "C"


def history_text(history: Column) -> Column:
    """One numbered line per remembered round (1 is the oldest in the array), or the first-round sentence."""
    lines = F.transform(
        history, lambda x, i: F.format_string(HISTORY_LINE, i + 1, x["move"], x["opp_move"])
    )
    return F.when(F.size(history) == 0, F.lit(FIRST_ROUND_TEXT)).otherwise(F.array_join(lines, "\n"))


def prompt_text(profile: Column, history: Column) -> Column:
    return F.concat(
        F.lit(PROMPT_PROFILE), F.coalesce(profile, F.lit("")), F.lit(PROMPT_HISTORY), history, F.lit(PROMPT_RULES)
    )


def request_json(model: Column, prompt: Column) -> Column:
    """The request body for the model server; a missing model name stays a JSON null."""
    body = F.struct(
        model.alias("model"),
        prompt.alias("prompt"),
        F.lit(False).alias("stream"),
        F.struct(F.lit(MODEL_TEMPERATURE).alias("temperature")).alias("options"),
    )
    return F.to_json(body, {"ignoreNullFields": "false"})


def reply_text(body: Column) -> Column:
    """The top-level 'response' string of a JSON object body, else NULL.

    Truncated or invalid JSON, text after the object, a body that is not an
    object, a missing field and a non-string field all give NULL. The parser
    ignores what follows the first value, so the body is read as the first of
    two array elements, with two different second ones: no text after the object
    leaves both in their place.
    """
    v, other = (F.try_parse_json(F.concat(F.lit("["), body, F.lit(f",{end}]"))) for end in (0, 1))
    kind = lambda path: F.schema_of_variant(F.variant_get(v, path, "variant"))
    whole = (F.try_variant_get(v, "$[1]", "string") == "0") & (F.try_variant_get(other, "$[1]", "string") == "1")
    is_text = kind("$[0]").startswith("OBJECT") & (kind("$[0].response") == "STRING")
    return F.when(whole & is_text, F.try_variant_get(v, "$[0].response", "string"))


def decoded_move(text: Column) -> Column:
    """The first C or D of the upper-cased text, NULL when there is none.

    Letters inside words count, as in the players' own decoder.
    """
    return F.nullif(F.upper(F.regexp_extract(text, "[CDcd]", 0)), F.lit(""))
