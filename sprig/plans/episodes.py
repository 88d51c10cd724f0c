"""Episodes for agent training: a replay store from stored dialogues and games, and the openings of new chat episodes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sprig.functions.ordering import seeded_hash, with_positions
from sprig.operators import dialogues as dlg
from sprig.operators.games import score_games
from sprig.operators.rollouts import with_returns
from sprig.plans.dialogues import CHAT_REWARDS_SQL, DIALOGUE_TRANSITIONS_SQL
from sprig.plans.games import GUESSING_GAME_REWARDS_SQL
from sprig.plans.synthesis import DEFAULT_SEED, clarification_triples
from sprig.session import checkpoint_root, work_path
from sprig.sources.files import read_parquet, write_parquet
from sprig.sources.tables import read_table

GREETING = "Helper: Hello, how can I help you today?\n"
_STORED = ["env", "episode_id", "step", "observation", "action", "next_observation", "reward", "done", "trajectory_reward", "mc_return"]


def chat_steps(dialogues: DataFrame, success_word: str = "thank", max_steps: int = 5) -> DataFrame:
    """Rewarded steps of each dialogue with their texts; scored before they are exploded, so nothing is joined."""
    steps = F.filter(dlg.dialogue_steps_column(F.col("messages")), lambda s: s["step"] <= max_steps)

    def scored(s):
        success, reward = dlg.chat_reward(dlg.reply_after_last_question(s["reply"]), s["step"], success_word)
        done = success | (s["step"] == max_steps)
        return F.struct(s["step"].alias("step"), *[s[c].alias(c) for c in ("observation", "action", "next_observation")], reward.alias("reward"), done.alias("done"))

    return dialogues.select(F.col("conv_id").alias("episode_id"), F.inline(dlg.until_first_done(F.transform(steps, scored))))


def game_steps(games: DataFrame, lexicon: DataFrame, header: str = "Questions:\n") -> DataFrame:
    """Rewarded steps of each guessing game; a step observes all questions before it with their answers."""
    before = Window.partitionBy("episode_id").orderBy("step").rowsBetween(Window.unboundedPreceding, -1)
    line = F.concat("question", F.lit(" "), "norm_answer", F.lit("\n"))
    seen = F.concat(F.lit(header), F.array_join(F.collect_list(line).over(before), ""))
    steps = score_games(games, lexicon).withColumn("observation", seen)
    return steps.select("episode_id", "step", "observation", F.col("question").alias("action"), F.concat("observation", line).alias("next_observation"), "reward", "done")


def build_replay_store(dialogues: DataFrame, games: DataFrame, lexicon: DataFrame, out_dir: str, gamma: float = 0.95) -> DataFrame:
    """Dialogues and games as transitions with returns, written to ``out_dir`` by environment and read back.

    Returns are computed for each environment by itself, since both may use one episode id.
    """
    chat = with_returns(chat_steps(dialogues), gamma).withColumn("env", F.lit("chat"))
    guess = with_returns(game_steps(games, lexicon), gamma).withColumn("env", F.lit("guess"))
    path = write_parquet(chat.select(*_STORED).unionByName(guess.select(*_STORED)), out_dir, ["env"])
    return read_parquet(dialogues.sparkSession, path).select(*_STORED)


def offline_replay_store(spark: SparkSession, folder: str) -> DataFrame:
    """One replay store for offline training from all stored dialogues and guessing games."""
    tables = [read_table(spark, folder, name) for name in ("dialogues", "game_transcripts", "guess_words")]
    return build_replay_store(*tables, work_path(spark, "offline-replay"))


def draw_openings(prompts: DataFrame, iterations: int = 100, rollout_size: int = 32, seed=DEFAULT_SEED) -> DataFrame:
    """A prompt for each episode of each iteration, drawn with replacement from the distinct ``prompt`` values.

    A draw depends on the seed, the iteration and the episode alone, not on the order or partitions of the prompts.
    Null prompts take no part; without prompts there are no rows.
    """
    spark = prompts.sparkSession
    checkpoint_root(spark)
    known = prompts.where("prompt is not null").select("prompt").distinct().withColumn("_order", seeded_hash(seed, "prompt")).checkpoint()
    episodes = spark.range(iterations * rollout_size).select(
        F.floor(F.col("id") / rollout_size).cast("int").alias("iteration"), (F.col("id") % rollout_size + 1).cast("int").alias("episode")
    )
    draw = seeded_hash(seed, F.concat_ws(":", "iteration", "episode")) % max(1, known.count()) + 1
    return (
        episodes.withColumn("position", draw)
        .join(with_positions(known, "_order", ["prompt"]), "position")
        .select("iteration", "episode", "prompt", F.concat(F.lit(f"{GREETING}User: "), "prompt", F.lit("\n")).alias("observation"))
    )


def episode_openings(spark: SparkSession, folder: str) -> DataFrame:
    """The opening user prompt and first observation of every chat episode to roll out."""
    return draw_openings(clarification_triples(spark, folder))


OFFLINE_REPLAY_STORE_SQL = f"""WITH chat AS (
  SELECT 'chat' AS env, conv_id AS episode_id, step, observation, action, next_observation, reward, done
  FROM ({CHAT_REWARDS_SQL}) JOIN ({DIALOGUE_TRANSITIONS_SQL}) USING (conv_id, step)),
game AS (
  SELECT *, 'Questions:' || chr(10) || coalesce(string_agg(question || ' ' || norm_answer || chr(10), '' ORDER BY step) OVER (
    PARTITION BY episode_id ORDER BY step ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), '') AS observation
  FROM ({GUESSING_GAME_REWARDS_SQL})),
steps AS (
  SELECT * FROM chat UNION ALL
  SELECT 'guess', episode_id, step, observation, question, observation || question || ' ' || norm_answer || chr(10), reward, done FROM game),
returns AS (
  SELECT s.env, s.episode_id, s.step, sum(f.reward * power(0.95, f.step - s.step)) AS mc_return
  FROM steps s JOIN steps f ON s.env = f.env AND s.episode_id = f.episode_id AND f.step >= s.step GROUP BY ALL)
SELECT steps.*, sum(reward) OVER (PARTITION BY env, episode_id) AS trajectory_reward, mc_return
FROM steps JOIN returns USING (env, episode_id, step)"""
