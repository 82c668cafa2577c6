"""Assistant conversations: token accounting and the code the assistant wrote.

The analysis assistant talks with analysts turn by turn and answers with
fenced Python or SQL. Token use is estimated as characters / 4 and summed
through each turn of a conversation; the fenced blocks are extracted one row
each, so the code run on behalf of analysts can be audited as a table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from haulwise.functions.text import fenced_blocks
from haulwise.operators.quantiles import _null_safe_join, cumulative_counts
from haulwise.operators.schema import conform
from haulwise.sources.tables import Tables

CHARS_PER_TOKEN = 4
CODE_LANGUAGES = ("python", "sql")


def build_token_usage(turns: DataFrame) -> DataFrame:
    """Per turn: estimated tokens, tokens through this turn and the conversation's total.

    Tokens of a turn are its characters / 4 (an empty text counts 0). Repeated
    (conversation, turn) rows are summed into the turn first. The running
    total comes from range-partitioned slices with per-slice offsets, so one
    very long conversation is still spread over many tasks.
    """
    rows = turns.select("conv_id", "turn", "role",
                        (F.coalesce(F.char_length("text"), F.lit(0)) / CHARS_PER_TOKEN).alias("tokens"))
    per_turn = rows.groupBy("conv_id", "turn").agg(F.sum("tokens").alias("c"))
    running = (cumulative_counts(per_turn.filter(F.col("turn").isNotNull()), ["conv_id"], "turn")
               .select("conv_id", "turn", F.col("cum").alias("running_tokens"),
                       F.col("n").alias("conversation_tokens")))
    return _null_safe_join(rows, running, ["conv_id", "turn"], "left")


def token_usage(spark: SparkSession, base: str) -> DataFrame:
    """Estimated tokens per conversation turn with running and conversation totals."""
    return conform(build_token_usage(Tables(spark, base).conversations),
                   "conv_id bigint, turn bigint, role string, tokens double, running_tokens double, "
                   "conversation_tokens double")


TOKEN_USAGE_SQL = """
WITH r AS (SELECT conv_id, turn, role, coalesce(length(text), 0) / 4 AS tokens FROM conversations),
t AS (SELECT conv_id, turn, sum(tokens) AS c FROM r WHERE turn IS NOT NULL GROUP BY ALL),
s AS (SELECT conv_id, turn, sum(c) OVER (PARTITION BY conv_id ORDER BY turn) AS running_tokens,
             sum(c) OVER (PARTITION BY conv_id) AS conversation_tokens FROM t)
SELECT r.conv_id, r.turn, r.role, r.tokens, s.running_tokens, s.conversation_tokens
FROM r LEFT JOIN s ON s.conv_id = r.conv_id AND s.turn = r.turn
"""


def build_code_blocks(turns: DataFrame) -> DataFrame:
    """One row per fenced Python or SQL block of a turn, numbered from 1 within its language."""
    per_lang = [turns.select("conv_id", "turn", "role", F.lit(lang).alias("lang"),
                             F.posexplode(fenced_blocks("text", lang)).alias("pos", "code"))
                for lang in CODE_LANGUAGES]
    out = per_lang[0]
    for more in per_lang[1:]:
        out = out.unionByName(more)
    return out.withColumn("block_no", F.col("pos") + 1).drop("pos")


def code_blocks(spark: SparkSession, base: str) -> DataFrame:
    """Every fenced Python or SQL block in the conversations, one row each."""
    return conform(build_code_blocks(Tables(spark, base).conversations),
                   "conv_id bigint, turn bigint, role string, lang string, block_no int, code string")
