"""A learned outcome model: multinomial logistic regression from the two teams' venue
profiles (as of kick-off) to home win, draw or away win, replacing the fixed form weights.

Features are the point-in-time profiles of ``operators.backtest``, so no match is described
with information from its own future. Matches before a cut-off kick-off train the model and
later ones are held out, which is how the model would be used. Training is Spark ML's
distributed L-BFGS over the feature rows.
"""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leaguelens.operators import backtest, predict
from leaguelens.sources.tables import checkpoint_root

FEATURES = ["hw", "hg", "aw", "ag"]
LABELS = ["home_win", "draw", "away_win"]
TRAIN_SHARE = 0.8


def labelled_matches(matches: DataFrame) -> DataFrame:
    """Backtest matches with profiles for both teams, their features and the label index."""
    m = backtest.with_point_in_time_profiles(matches).filter(
        F.col("status") == F.lit(predict.OK)
    )
    label = (
        F.when(F.col("home_goals") > F.col("away_goals"), 0.0)
        .when(F.col("home_goals") == F.col("away_goals"), 1.0)
        .otherwise(2.0)
    )
    return m.withColumn("label", label)


def outcome_model(
    matches: DataFrame, train_share: float = TRAIN_SHARE, reg: float = 0.01
) -> DataFrame:
    """Fit on the earliest ``train_share`` of matches by kick-off and predict every match.

    Output: ``match_id, home_team, away_team, match_date, split`` (``train`` or ``test``),
    ``p_home, p_draw, p_away``, ``predicted`` and ``actual``.
    """
    # used three times (cut-off, fit, predictions): checkpointed once to the cluster's
    # checkpoint folder rather than cached, so nothing is left in executor memory
    checkpoint_root(matches.sparkSession)
    data = labelled_matches(matches).checkpoint(eager=True)
    cutoff = data.select(F.unix_micros(F.col("match_date").cast("timestamp")).alias("t")) \
        .approxQuantile("t", [train_share], 0.001)[0]
    t = F.unix_micros(F.col("match_date").cast("timestamp"))
    data = data.withColumn(
        "split", F.when(t <= F.lit(int(cutoff)), F.lit("train")).otherwise(F.lit("test"))
    )
    assembled = VectorAssembler(inputCols=FEATURES, outputCol="features").transform(data)
    model = LogisticRegression(
        family="multinomial", regParam=reg, maxIter=100, labelCol="label",
        featuresCol="features",
    ).fit(assembled.filter(F.col("split") == "train"))
    probs = vector_to_array(F.col("probability"))
    out = model.transform(assembled).select(
        "match_id", "home_team", "away_team", "match_date", "split",
        probs[0].alias("p_home"), probs[1].alias("p_draw"), probs[2].alias("p_away"),
        F.element_at(F.array(*[F.lit(x) for x in LABELS]),
                     F.col("prediction").cast("int") + 1).alias("predicted"),
        F.element_at(F.array(*[F.lit(x) for x in LABELS]),
                     F.col("label").cast("int") + 1).alias("actual"),
    )
    return out
