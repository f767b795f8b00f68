"""Detect the language of page titles using naive Bayes on character n-grams."""

import logging

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF, IndexToString, StringIndexer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pagetide.operators.sharing import join_lookup
from pagetide.runtime import run_concurrently
from pagetide.sources.store import Table, TableStore

MODEL = "language_model"
PREDICTIONS = Table(
    "predictions",
    "page_id bigint, page_title string, lang string, predicted_lang string",
)
ACCURACY = Table("accuracy", "held_out_pages bigint, accuracy double")

_HOLDOUT_MODULUS = 5
_NGRAM_LENGTHS = (1, 2, 3, 4, 5)
_NUM_FEATURES = 1 << 17

_logger = logging.getLogger(__name__)


def _with_ngrams(pages: DataFrame) -> DataFrame:
    """Add the overlapping character n-grams of `page_title`. Underscores mark word boundaries."""
    text = F.col("text")

    def ngrams_at(start: Column) -> Column:
        return F.array(
            *(F.substr(text, start, F.lit(length)) for length in _NGRAM_LENGTHS)
        )

    ngrams = F.flatten(F.transform(F.sequence(F.lit(1), F.length(text)), ngrams_at))
    padded_title = F.concat(F.lit("_"), F.lower("page_title"), F.lit("_"))
    return pages.withColumn("text", padded_title).withColumn("grams", ngrams)


def fit_language_model(labelled_pages: DataFrame) -> PipelineModel | None:
    """Fit a classifier that predicts `lang` from `page_title`. Return None for empty input."""
    indexer = StringIndexer(inputCol="lang", outputCol="label").fit(labelled_pages)
    if not indexer.labels:
        return None
    stages = [
        HashingTF(
            inputCol="grams",
            outputCol="features",
            numFeatures=_NUM_FEATURES,
            binary=True,
        ),
        NaiveBayes(smoothing=0.01),
        IndexToString(
            inputCol="prediction", outputCol="predicted_lang", labels=indexer.labels
        ),
    ]
    return Pipeline(stages=stages).fit(_with_ngrams(indexer.transform(labelled_pages)))


def predict_languages(pages: DataFrame, model: PipelineModel | None) -> DataFrame:
    """Add `predicted_lang`, which is null only if there is no model."""
    if model is None:
        return pages.withColumn("predicted_lang", F.lit(None).cast("string"))
    return model.transform(_with_ngrams(pages)).select(*pages.columns, "predicted_lang")


def train_and_evaluate(
    dump: DataFrame, projects: DataFrame, store: TableStore
) -> DataFrame:
    """Train on 80% of the pages whose project has a language, and predict on all other pages.

    Stores the model, the predictions and the accuracy on the 20% holdout set.
    """
    pages = join_lookup(
        dump, projects.select("projectcode", "lang"), ["projectcode"], "left"
    )
    in_training = F.isnotnull("lang") & (F.col("page_id") % _HOLDOUT_MODULUS != 0)
    model = fit_language_model(pages.filter(in_training))
    with store.transaction() as transaction:

        def evaluate() -> None:
            transaction.replace(
                PREDICTIONS, predict_languages(pages.filter(~in_training), model)
            )
            is_correct = (F.col("lang") == F.col("predicted_lang")).cast("double")
            metrics = [
                F.count("lang").alias("held_out_pages"),
                F.avg(is_correct).alias("accuracy"),
            ]
            transaction.replace(ACCURACY, transaction.read(PREDICTIONS).agg(*metrics))

        run_concurrently(
            store.spark, evaluate, lambda: transaction.save_model(MODEL, model)
        )
    _logger.info(
        "languages of held-out pages: %s", store.read(ACCURACY).first().asDict()
    )
    return store.read(PREDICTIONS)
