"""Intent classification for customer messages, trained on labelled messages.

The model is multinomial naive Bayes over hashed unigrams and bigrams. It is trained in one pass from integer
counts, so it doesn't depend on how the rows are partitioned, and its size doesn't depend on the vocabulary.
"""

from dataclasses import dataclass

from pyspark.ml.classification import NaiveBayes, NaiveBayesModel
from pyspark.ml.feature import HashingTF, NGram
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedloom.concurrency import run_concurrently
from feedloom.sinks.files import read_json, write_json
from feedloom.storage import Location

NUM_FEATURES = 2**15

_WORD_PATTERN = r"[\p{L}\p{M}\p{N}']++"
_SMOOTHING = 0.05
_INTENTS_SCHEMA = "intents array<string>"


@dataclass(frozen=True)
class IntentModel:
    """A classifier and its intents, ordered by label index. A model with no intents predicts null."""

    intents: tuple[str, ...]
    classifier: NaiveBayesModel | None

    @classmethod
    def train(cls, messages: DataFrame, features: int = NUM_FEATURES) -> "IntentModel":
        """Train on the `chat` text of messages with a non-null `intent`, hashed into `features` dimensions."""
        labelled = (
            messages.select("chat", "intent")
            .filter(F.col("intent").isNotNull())
            .persist()
        )
        try:
            intents = sorted(
                intent for (intent,) in labelled.select("intent").distinct().collect()
            )
            if not intents:
                return cls((), None)
            indexed = labelled.withColumn(
                "label", F.array_position(F.lit(intents), F.col("intent")) - 1
            )
            estimator = NaiveBayes(
                smoothing=_SMOOTHING, rawPredictionCol="", probabilityCol=""
            )
            return cls(tuple(intents), estimator.fit(_with_features(indexed, features)))
        finally:
            labelled.unpersist()

    def predict(self, messages: DataFrame) -> DataFrame:
        """Add `predicted_intent`, based only on `chat`. Requires no shuffle."""
        if self.classifier is None:
            return messages.withColumn("predicted_intent", F.lit(None).cast("string"))
        intent = F.get(
            F.lit(list(self.intents)), F.col("prediction").cast("int")
        ).alias("predicted_intent")
        featurized = _with_features(messages, self.classifier.numFeatures)
        return self.classifier.transform(featurized).select(*messages.columns, intent)

    def save(self, location: Location) -> None:
        intents = F.lit(list(self.intents)).cast("array<string>").alias("intents")
        run_concurrently(
            location.spark,
            lambda: write_json(
                location.spark.range(1, numPartitions=1).select(intents),
                location / "intents",
            ),
            lambda: self.classifier
            and self.classifier.write()
            .overwrite()
            .save((location / "classifier").path),
        )

    @classmethod
    def load(cls, location: Location) -> "IntentModel":
        intents = tuple(
            read_json(location / "intents", _INTENTS_SCHEMA).first().intents
        )
        return cls(
            intents,
            NaiveBayesModel.load((location / "classifier").path) if intents else None,
        )


def with_labels(messages: DataFrame, labels: DataFrame) -> DataFrame:
    """Add each message's `intent`, which is null for unlabelled messages."""
    return messages.join(labels, "line_id", "left")


def train_and_predict(messages: DataFrame, model_location: Location) -> DataFrame:
    """Train on the labelled messages that aren't `held_out`, save the model and predict for all messages."""
    model = IntentModel.train(messages.filter(~F.col("held_out")))
    model.save(model_location)
    return model.predict(messages).select(
        "line_id", "intent", "held_out", "predicted_intent"
    )


def compute_accuracy(predictions: DataFrame) -> DataFrame:
    """Compute accuracy per intent on labelled, held-out messages. The row with a null intent is the overall total."""
    holdout = predictions.filter(F.col("held_out") & F.col("intent").isNotNull())
    counts = holdout.rollup("intent").agg(
        F.count("*").alias("messages"),
        F.count_if(F.col("intent") == F.col("predicted_intent")).alias("correct"),
    )
    return counts.withColumn("accuracy", F.col("correct") / F.col("messages"))


def compute_daily_distribution(messages: DataFrame, model: IntentModel) -> DataFrame:
    """Compute each intent's daily message count and share, using predictions for unlabelled messages."""
    intent = F.coalesce("intent", "predicted_intent").alias("intent")
    by_day = model.predict(messages).groupBy(
        F.col("received_at").cast("date").alias("chat_date"), intent
    )
    counts = by_day.agg(
        F.count("*").alias("messages"), F.count("intent").alias("labelled")
    )
    return counts.withColumn(
        "day_share",
        F.col("messages") / F.sum("messages").over(Window.partitionBy("chat_date")),
    )


def _with_features(messages: DataFrame, features: int) -> DataFrame:
    tokenized = messages.withColumn(
        "words", F.regexp_extract_all(F.lower("chat"), F.lit(_WORD_PATTERN), 0)
    )
    with_bigrams = NGram(inputCol="words", outputCol="pairs").transform(tokenized)
    with_terms = with_bigrams.withColumn("terms", F.concat("words", "pairs"))
    return HashingTF(
        inputCol="terms", outputCol="features", numFeatures=features, binary=True
    ).transform(with_terms)
