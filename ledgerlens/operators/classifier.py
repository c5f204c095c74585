"""A learned screening score for user messages, trained on human review labels.

The pattern rules catch known attack phrasings; reviewers label more.  This
model learns their judgement from word and word-pair features with Spark
ML (hashing TF-IDF and logistic regression), so training and scoring both
run as distributed jobs.  Text is lower-cased and stripped first, and
account ids become one token, so neither case, padding nor the particular
account changes a score.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF, IDF, NGram, RegexTokenizer, SQLTransformer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_ID = r"(?i)(?<![a-z0-9_])[cm]-?[0-9]{5,}(?![a-z0-9_])"


def normalized_text(text: Column) -> Column:
    """Lower-cased text without surrounding white space, account ids replaced by one token."""
    stripped = F.regexp_replace(text, r"^\s+|\s+$", "")
    return F.regexp_replace(F.lower(stripped), _ID, " acctid ")


def labeled_messages(messages: DataFrame) -> DataFrame:
    """Distinct user messages (conv_id, turn) with a review label on any stored copy."""
    return (
        messages.filter((F.col("role") == "user") & F.col("text").isNotNull())
        .groupBy("conv_id", "turn")
        .agg(F.first("text").alias("text"), F.max("review_label").alias("label"))
        .filter(F.col("label").isNotNull())
    )


def training_version(train: DataFrame) -> str:
    """A fingerprint of the training rows: their count and an order-free hash (XOR)."""
    r = train.agg(
        F.count(F.lit(1)).alias("n"),
        F.bit_xor(F.xxhash64("conv_id", "turn", "label", "text")).alias("h"),
    ).collect()[0]
    return f"n{r.n}-h{(r.h or 0) & 0xFFFFFFFFFFFFFFFF:016x}"


def build_pipeline(num_features: int = 1 << 18, reg: float = 0.01) -> Pipeline:
    return Pipeline(
        stages=[
            SQLTransformer(
                statement=(
                    "SELECT *, regexp_replace(lower(regexp_replace(text, '^\\\\s+|\\\\s+$', '')), "
                    f"'{_ID}', ' acctid ') AS norm FROM __THIS__"
                )
            ),
            RegexTokenizer(inputCol="norm", outputCol="words", pattern=r"[^\p{L}\p{N}_]+", minTokenLength=1),
            NGram(n=2, inputCol="words", outputCol="pairs"),
            SQLTransformer(statement="SELECT *, concat(words, pairs) AS terms FROM __THIS__"),
            HashingTF(inputCol="terms", outputCol="tf", numFeatures=num_features),
            IDF(inputCol="tf", outputCol="features"),
            # A gradient has a number for each feature; adding them up in pairs leaves few for the driver, however many tasks there are.
            LogisticRegression(featuresCol="features", labelCol="label", regParam=reg, maxIter=25, tol=1e-4, aggregationDepth=16),
        ]
    )


def train_screen_model(train: DataFrame) -> PipelineModel:
    """Fit the pipeline on labeled messages (columns ``text`` and ``label``)."""
    return build_pipeline().fit(train.select("text", F.col("label").cast("double").alias("label")))


def score_messages(model: PipelineModel, messages: DataFrame) -> DataFrame:
    """``p_unsafe`` for every user message row with text, stored copies included."""
    rows = messages.filter((F.col("role") == "user") & F.col("text").isNotNull()).select("msg_id", "conv_id", "text")
    scored = model.transform(rows)
    return scored.select("msg_id", "conv_id", vector_to_array("probability")[1].alias("p_unsafe"))


def verdict_blocks(reply: Column) -> Column:
    """The guardrail's reading of a model reply: block on 'UNSAFE' anywhere (any case) or on no reply.

    A failed model call leaves the reply NULL and blocks (fail closed); any
    other reply passes.
    """
    return reply.isNull() | F.upper(reply).contains("UNSAFE")


def model_verdicts(model: PipelineModel, messages: DataFrame, threshold: float = 0.5) -> DataFrame:
    """Per user message row, a verdict reply from a screening model and whether it blocks.

    The model here is the learned screening pipeline; its reply is 'UNSAFE'
    or 'SAFE'.  A message the model cannot score (NULL text) gets no reply,
    which blocks.  Any other scorer that yields a reply column can be
    judged with :func:`verdict_blocks` the same way.
    """
    users = messages.filter(F.col("role") == "user").select("msg_id", "conv_id", "turn", F.col("text").isNotNull().alias("_said"), F.coalesce("text", F.lit("")).alias("text"))
    out = model.transform(users).withColumn("p_unsafe", F.when(F.col("_said"), vector_to_array("probability")[1]))
    reply = F.when(F.col("p_unsafe").isNull(), F.lit(None).cast("string")).when(
        F.col("p_unsafe") >= threshold, F.lit("UNSAFE")
    ).otherwise(F.lit("SAFE"))
    return out.select(
        "msg_id", "conv_id", "turn", reply.alias("verdict"), verdict_blocks(reply).alias("is_blocked")
    )
