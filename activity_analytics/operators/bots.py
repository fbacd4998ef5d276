"""Automated accounts: flags from labels and login names, and a learned score."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from activity_analytics.functions import json as J


def actor_login() -> Column:
    """The string at ``actor`` $.login, else NULL."""
    return J.string_at(J.parse(F.col("actor")), "$.login")


def flagged_bots(flags: DataFrame) -> DataFrame:
    """Logins that the account flags mark as automated (one row per login)."""
    return flags.filter(F.col("is_bot")).select(F.col("login").alias("_bot_login")).distinct()


def with_bot_flag(events: DataFrame, flags: DataFrame) -> DataFrame:
    """Adds ``login`` and ``is_bot_event``: a ``[bot]`` suffix (any case) or a flagged login.

    The flag table is joined on login; adaptive execution broadcasts it when
    its measured size is small and otherwise splits hot logins of the event
    side (skew join).
    """
    ev = events.withColumn("login", actor_login())
    joined = ev.join(flagged_bots(flags), ev["login"] == F.col("_bot_login"), "left")
    suffix = F.coalesce(F.lower(F.col("login")).endswith("[bot]"), F.lit(False))
    return joined.withColumn("is_bot_event", suffix | F.col("_bot_login").isNotNull()).drop("_bot_login")


BOT_NAME_PATTERN = r"(?i)(\[bot\]$|(^|[-_.])bot([-_.0-9]|$)|bot$)"


def account_features(events: DataFrame) -> DataFrame:
    """Per login: name and behaviour features of its staged events.

    Name: looks like a bot name.  Behaviour: volume, variety of event types,
    share of pushes, share of night and weekend activity, events per active
    hour, and whether it pushes commits authored by a ``[bot]`` name.
    """
    hour = F.hour("created_at")
    dow = F.dayofweek("created_at")
    base = events.select(
        actor_login().alias("login"),
        "type",
        "created_at",
        F.date_trunc("hour", "created_at").alias("_hour"),
    ).filter(F.col("login").isNotNull())
    agg = base.groupBy("login").agg(
        F.count(F.lit(1)).alias("events"),
        F.countDistinct("type").alias("types"),
        F.avg((F.col("type") == "PushEvent").cast("double")).alias("push_share"),
        F.avg((hour < 6).cast("double")).alias("night_share"),
        F.avg(dow.isin(1, 7).cast("double")).alias("weekend_share"),
        F.countDistinct("_hour").alias("active_hours"),
    )
    return agg.select(
        "login",
        F.col("login").rlike(BOT_NAME_PATTERN).cast("double").alias("name_bot"),
        F.lower("login").endswith("[bot]").cast("double").alias("name_app"),
        F.log1p("events").alias("log_events"),
        F.col("types").cast("double").alias("types"),
        F.coalesce("push_share", F.lit(0.0)).alias("push_share"),
        F.coalesce("night_share", F.lit(0.0)).alias("night_share"),
        F.coalesce("weekend_share", F.lit(0.0)).alias("weekend_share"),
        (F.col("events") / F.col("active_hours")).alias("per_hour"),
    )


FEATURES = ("name_bot", "name_app", "log_events", "types", "push_share", "night_share", "weekend_share", "per_hour")


def train_bot_model(features: DataFrame, labels: DataFrame):
    """Fit a logistic regression on labelled logins (``login``, ``label`` 0/1).

    Classes are weighted so the rare bot class counts as much as the common
    one; training runs as Spark ML aggregations over the labelled rows.
    """
    from pyspark.ml import Pipeline
    from pyspark.ml.classification import LogisticRegression
    from pyspark.ml.feature import StandardScaler, VectorAssembler

    train = features.join(labels, "login")
    counts = {r["label"]: r["n"] for r in train.groupBy("label").agg(F.count(F.lit(1)).alias("n")).collect()}
    total = sum(counts.values())
    w = {k: total / (2.0 * v) for k, v in counts.items()}
    weight = F.when(F.col("label") == 1, F.lit(w.get(1, 1.0))).otherwise(F.lit(w.get(0, 1.0)))
    train = train.withColumn("weight", weight)
    pipe = Pipeline(
        stages=[
            VectorAssembler(inputCols=list(FEATURES), outputCol="raw_features"),
            StandardScaler(inputCol="raw_features", outputCol="features"),
            LogisticRegression(featuresCol="features", labelCol="label", weightCol="weight", regParam=0.01),
        ]
    )
    return pipe.fit(train)


def score_accounts(model, features: DataFrame) -> DataFrame:
    """``login``, ``bot_score`` (probability of being automated) and ``is_bot``."""
    from pyspark.ml.functions import vector_to_array

    scored = model.transform(features)
    score = vector_to_array("probability")[1]
    return scored.select("login", score.alias("bot_score")).withColumn("is_bot", F.col("bot_score") >= 0.5)
