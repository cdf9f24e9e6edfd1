"""Train and apply a classifier that predicts the syslog level from the message text."""

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF, RegexTokenizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starload.functions.messages import mask_numbers
from starload.plans.transform import events
from starload.session import checkpoint

_HASH_BUCKETS = 1 << 13


def train_level_model(records: DataFrame, model_path: str) -> bool:
    """Fit and save a model on events with a level from 0 to 7; return False if there are none.

    The model is a logistic regression on message tokens, with numbers masked. Duplicates are
    aggregated into weighted examples, so training iterates over distinct templates, not the full log.
    """
    labelled = events(
        records.where(F.col("log_level").between(0, 7)),
        mask_numbers().alias("template"),
        "log_level",
    )
    examples = checkpoint(labelled.groupBy("template", "log_level").count())
    if examples.isEmpty():
        return False
    stages = [
        RegexTokenizer(
            inputCol="template",
            outputCol="words",
            pattern=r"[\s,:()\"]+",
            toLowercase=False,
        ),
        HashingTF(
            inputCol="words",
            outputCol="features",
            numFeatures=_HASH_BUCKETS,
            binary=True,
        ),
        LogisticRegression(
            labelCol="log_level",
            weightCol="count",
            family="multinomial",
            regParam=1e-3,
            maxIter=30,
        ),
    ]
    Pipeline(stages=stages).fit(examples).save(model_path)
    return True


def predict_levels(df: DataFrame, model_path: str) -> DataFrame:
    """Add ``predicted_level`` using the saved model, with ``message`` as its only input."""
    scored = PipelineModel.load(model_path).transform(
        df.withColumn("template", mask_numbers())
    )
    return scored.select(
        *df.columns, F.col("prediction").cast("int").alias("predicted_level")
    )
