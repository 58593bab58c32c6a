"""How approving or angry posts read, learnt from posts that say so with a sign.

Applause or a raised arm marks a post as approving, an angry face or a thumb down as
angry. The signs themselves are taken out of every text before it is read, in
training and after, so posts are judged by their words alone.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chirpstat.functions.text import subscription_pieces
from chirpstat.session import materialize

APPROVING = "👏💪"
ANGRY = "😡👎"
WORD_SLOTS = 1 << 16
HELD_OUT = 5  # one text in so many is kept out of training
RIDGE = 0.05


def words(text: Column | str) -> Column:
    """Folded, lower-case words of a text without the signs."""
    pieces = subscription_pieces(F.translate(text, APPROVING + ANGRY, ""))
    return F.filter(pieces, lambda piece: piece != "")


def signed_posts(posts: DataFrame) -> DataFrame:
    """``words``, ``label`` (1 approving, 0 angry) and ``held_out`` of the posts with signs of one kind only.

    Equal word sequences, as in retweets, are all held out or all used for training.
    """
    approving, angry = F.col("text").rlike(f"[{APPROVING}]"), F.col("text").rlike(f"[{ANGRY}]")
    found = posts.where(approving != angry).select(words("text").alias("words"), approving.cast("double").alias("label"))
    return found.withColumn("held_out", F.pmod(F.xxhash64("words"), F.lit(HELD_OUT)) == 0)


def train(signed: DataFrame) -> tuple[PipelineModel | None, DataFrame]:
    """A model from ``signed_posts``, and its quality on the posts held out.

    Quality is one row: ``posts`` held out, ``ranking`` (the chance that an approving post is
    judged above an angry one), ``mean_approval`` and the ``approving`` share, which it should meet.
    There is no model if the training posts lack one of the two kinds.
    """
    signed = materialize(signed)
    spark = signed.sparkSession
    kinds = {r.label for r in signed.where("NOT held_out").select("label").distinct().collect()}
    if len(kinds) < 2:
        return None, spark.createDataFrame([], "posts BIGINT, ranking DOUBLE, mean_approval DOUBLE, approving DOUBLE")
    steps = [HashingTF(inputCol="words", outputCol="features", numFeatures=WORD_SLOTS), LogisticRegression(regParam=RIDGE)]
    model = Pipeline(stages=steps).fit(signed.where("NOT held_out"))
    judged = materialize(model.transform(signed.where("held_out")).select("label", "rawPrediction", approval().alias("approval")))
    both = judged.select("label").distinct().count() == 2
    ranking = BinaryClassificationEvaluator().evaluate(judged) if both else None
    return model, judged.agg(F.count(F.lit(1)).alias("posts"), F.lit(ranking).cast("double").alias("ranking"),
                             F.avg("approval").alias("mean_approval"), F.avg("label").alias("approving"))


def approval() -> Column:
    """The model's probability that a post is approving."""
    return vector_to_array("probability")[1]


def judge(posts: DataFrame, model: PipelineModel | None) -> DataFrame:
    """``posts`` with ``approval``, null without a model. Serves batch frames and streams."""
    if model is None:
        return posts.withColumn("approval", F.lit(None).cast("double"))
    return model.transform(posts.withColumn("words", words("text"))).select(*posts.columns, approval().alias("approval"))
