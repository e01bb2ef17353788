"""Learning the expense category from free-text descriptions.

Descriptions are short Thai or English phrases ("cream 4", "ค่าไฟ มิ.ย."),
so the features are character n-grams (1 to 3) of the normalised text,
hashed into a fixed-width vector, weighted by IDF and fed to a multinomial
naive Bayes model -- a Spark ML pipeline trained in one pass over the
examples and applied on the executors.  A description equal to a category label always gets that label.

Labelled rows are the intake's requests with a category and a non-blank
description; the latest 20% by receipt time are held out for accuracy.
Predictions run once per distinct description and are joined back.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF, IDF, IndexToString, NGram, RegexTokenizer, SQLTransformer, StringIndexer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.functions.parsing import is_blank, squeezed
from tillbook.operators.ingest import distinct_requests
from tillbook.operators.sequence import with_row_numbers

HOLDOUT_FRACTION = 0.2
NUM_FEATURES = 1 << 14


def _text(c: str) -> F.Column:
    return F.lower(squeezed(c))


def labelled_examples(expense_requests: DataFrame) -> DataFrame:
    """``seq, received_at, text, category`` of the usable labelled requests (one per seq)."""
    rows = distinct_requests(expense_requests)
    return (rows.where(F.col("category").isNotNull() & ~is_blank("description"))
                .select("seq", "received_at", _text("description").alias("text"), "category"))


def split_holdout(examples: DataFrame, work_dir: str, fraction: float = HOLDOUT_FRACTION) -> tuple[DataFrame, DataFrame]:
    """``(train, holdout)``: the holdout is the latest ``fraction`` of rows by (received_at, seq).

    The numbered examples are written once to ``work_dir`` and read back, so the
    fitting stages, which each read the examples again, start from a table.
    """
    spark = examples.sparkSession
    ordered = examples.withColumn("_t", F.unix_micros("received_at"))
    n = ordered.count()
    keep = n - int(round(n * fraction))
    with_row_numbers(ordered, ["_t", "seq"], "_rank").drop("_t").write.parquet(f"{work_dir}/examples")
    numbered = spark.read.parquet(f"{work_dir}/examples")
    return (numbered.where(F.col("_rank") <= keep).drop("_rank"),
            numbered.where(F.col("_rank") > keep).drop("_rank"))


def category_pipeline() -> Pipeline:
    tokens = RegexTokenizer(inputCol="text", outputCol="chars", pattern=".", gaps=False, toLowercase=True)
    grams = [NGram(n=n, inputCol="chars", outputCol=f"g{n}") for n in (2, 3)]
    combine = SQLTransformer(statement="SELECT *, concat(chars, g2, g3) AS grams FROM __THIS__")
    hashed = HashingTF(inputCol="grams", outputCol="tf", numFeatures=NUM_FEATURES)
    idf = IDF(inputCol="tf", outputCol="features", minDocFreq=1)
    index = StringIndexer(inputCol="category", outputCol="label", handleInvalid="keep")
    model = NaiveBayes(featuresCol="features", labelCol="label", smoothing=0.1, modelType="multinomial")
    return Pipeline(stages=[tokens, *grams, combine, hashed, idf, index, model])


def train(train_rows: DataFrame) -> PipelineModel:
    return category_pipeline().fit(train_rows)


def model_labels(model: PipelineModel) -> list[str]:
    """The category labels the model predicts, as found in its training rows."""
    return list(model.stages[-2].labels)


def predict(model: PipelineModel, texts: DataFrame, labels: list[str]) -> DataFrame:
    """Add ``predicted_category`` to a frame with ``text``; exact label matches win."""
    index_model = model.stages[-2]
    to_label = IndexToString(inputCol="prediction", outputCol="_predicted", labels=index_model.labels)
    scored = to_label.transform(model.transform(texts))
    by_text = F.create_map(*[v for label in labels for v in (F.lit(label.lower()), F.lit(label))])
    exact = F.try_element_at(by_text, F.col("text"))
    return scored.select(*texts.columns, F.coalesce(exact, F.col("_predicted")).alias("predicted_category"))


def accuracy(model: PipelineModel, holdout: DataFrame, labels: list[str]) -> float:
    scored = predict(model, holdout, labels)
    row = scored.agg(F.avg((F.col("predicted_category") == F.col("category")).cast("double")).alias("a")).first()
    return float(row["a"] or 0.0)


def categorise_expenses(model: PipelineModel, expenses: DataFrame, labels: list[str]) -> DataFrame:
    """``id, predicted_category`` for every expense, scoring each distinct description once."""
    texts = expenses.select(_text("description").alias("text")).distinct()
    scored = predict(model, texts, labels)
    return (expenses.select("id", _text("description").alias("text"))
                    .join(scored, "text", "left").select("id", "predicted_category"))
