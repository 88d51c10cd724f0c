"""Whole jobs over guessing-game transcripts, shop sessions and raw agent actions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sprig.functions.text import clean_action, extract_field
from sprig.operators import games as gm
from sprig.sources.tables import read_table


def guessing_game_rewards(spark: SparkSession, folder: str, max_steps: int = 20) -> DataFrame:
    """Twenty-questions transcripts scored step by step against the target's aliases."""
    return gm.score_games(read_table(spark, folder, "game_transcripts"), read_table(spark, folder, "guess_words"), max_steps)


def guessing_success_by_category(spark: SparkSession, folder: str) -> DataFrame:
    """Success rate, mean game length and mean return of guessing games per target category."""
    games = read_table(spark, folder, "game_transcripts")
    lexicon = read_table(spark, folder, "guess_words")
    return gm.success_by_category(gm.score_games(games, lexicon), games, lexicon)


def bc_examples(spark: SparkSession, folder: str) -> DataFrame:
    """Behaviour-cloning examples: the questions so far as observation, the next question as action."""
    return gm.expand_prefixes(read_table(spark, folder, "game_transcripts"))


def shop_session_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Logged shop actions replayed through the page-state rules, each labelled valid or invalid."""
    return gm.audit_sessions(read_table(spark, folder, "shop_actions"))


def clean_agent_actions(spark: SparkSession, folder: str, stop: str = "</s>", keep_stop: bool = False) -> DataFrame:
    """Raw logged actions without leading newlines, cut at the first stop string."""
    t = read_table(spark, folder, "transitions").where(F.col("action").isNotNull())
    return t.select("episode_id", "step", "logged_at", clean_action(F.col("action"), stop, keep_stop).alias("clean_action"))


def parse_agent_responses(spark: SparkSession, folder: str, key: str = "Response") -> DataFrame:
    """The response field read leniently from chat agents' JSON-like actions."""
    t = read_table(spark, folder, "transitions").where((F.col("env") == "chat") & F.col("action").isNotNull())
    return t.select("episode_id", "step", "logged_at", extract_field(F.col("action"), key).alias("response"))


# Equivalent SQL (DuckDB) for the jobs above that are plain string and list work.
BC_EXAMPLES_SQL = """SELECT episode_id, (i - 1)::INT AS idx,
  'Questions:' || chr(10) || array_to_string(lines[1:i - 1], chr(10)) AS observation,
  split_part(lines[i], '?', 1) || '?' || chr(10) AS action
FROM (SELECT episode_id, lines, unnest(range(1, len(lines) + 1)) AS i FROM game_transcripts)"""

CLEAN_AGENT_ACTIONS_SQL = """SELECT episode_id, step, logged_at,
  split_part(regexp_replace(action, '^\\n{1,3}', ''), '</s>', 1) AS clean_action
FROM transitions WHERE action IS NOT NULL"""

GUESSING_GAME_REWARDS_SQL = """WITH l AS (
  SELECT g.episode_id, g.word_id, unnest(g.lines[1:20]) AS line, generate_subscripts(g.lines[1:20], 1) AS step
  FROM game_transcripts g),
q AS (
  SELECT l.*, position('?' IN line) AS k,
    CASE WHEN position('?' IN line) > 0 THEN substr(line, 1, position('?' IN line)) ELSE line END AS question,
    CASE WHEN position('?' IN line) > 0 THEN regexp_replace(substr(line, position('?' IN line) + 1),
      '\\A[\\t\\n\\x0B\\f\\r\\x1C-\\x1F \\x{85}\\x{A0}\\x{1680}\\x{2000}-\\x{200A}\\x{2028}\\x{2029}\\x{202F}\\x{205F}\\x{3000}]+|[\\t\\n\\x0B\\f\\r\\x1C-\\x1F \\x{85}\\x{A0}\\x{1680}\\x{2000}-\\x{200A}\\x{2028}\\x{2029}\\x{202F}\\x{205F}\\x{3000}]+\\z', '', 'g')
      ELSE '' END AS answer
  FROM l),
s AS (
  SELECT q.episode_id, q.step::INT AS step, q.question,
    CASE WHEN contains(lower(q.answer), 'yes') THEN 'Yes.' WHEN contains(lower(q.answer), 'no') THEN 'No.'
         ELSE 'Invalid Question.' END AS norm_answer,
    coalesce(regexp_replace(q.question, '\\PL+$', '') <> ''
      AND list_contains(list_transform(string_split(w.aliases, ';'), lambda a: lower(a)),
                        lower(string_split(regexp_replace(q.question, '\\PL+$', ''), ' ')[-1])), false) AS correct
  FROM q JOIN guess_words w USING (word_id)),
r AS (
  SELECT *, CASE WHEN norm_answer = 'Yes.' AND correct THEN 0.0 ELSE -1.0 END AS reward,
    (norm_answer = 'Yes.' AND correct) OR step = 20 AS done FROM s),
f AS (SELECT *, min(CASE WHEN done THEN step END) OVER (PARTITION BY episode_id) AS first_done FROM r)
SELECT episode_id, step, question, norm_answer, correct, reward, done FROM f
WHERE first_done IS NULL OR step <= first_done"""

GUESSING_SUCCESS_BY_CATEGORY_SQL = f"""WITH g AS ({GUESSING_GAME_REWARDS_SQL}),
per AS (
  SELECT episode_id, arg_max(reward, step) AS last_reward, count(*) AS n_steps, sum(reward) AS ret FROM g GROUP BY episode_id)
SELECT w.category, count(*) AS n_games, count(*) FILTER (WHERE last_reward = 0) AS n_success,
  count(*) FILTER (WHERE last_reward = 0) / count(*) AS success_rate, avg(n_steps) AS mean_steps, avg(ret) AS mean_return
FROM per JOIN game_transcripts t USING (episode_id) JOIN guess_words w ON t.word_id = w.word_id
GROUP BY w.category"""
