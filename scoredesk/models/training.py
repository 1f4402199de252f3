"""Fit Spark ML pipelines that include their own feature engineering stages.

The token models represent a request as a bag of tokens: the words in its text, one token per
categorical feature, and one per binned numeric feature. Bins are logarithmic, so they suit any
scale and let a linear model capture nonlinear effects. A missing or unseen value yields an ordinary
token or no token, so no input can produce a null or NaN score. Feature hashing avoids building or
pruning a vocabulary, so even rare tokens are used.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.ml import Estimator, Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import (
    HashingTF,
    OneHotEncoder,
    SQLTransformer,
    StringIndexer,
    VectorAssembler,
)
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scoredesk.plans.workspace import materialize

# Number of feature hashing buckets. More buckets mean fewer collisions.
HASH_BUCKETS = 2**18
# Limit cardinality: indexed category values are stored in the model, which every task holds.
MAX_CATEGORIES = 10_000


def word_tokens(column: str) -> str:
    """Return SQL that splits the full text of a column into lowercase words."""
    return (
        rf"regexp_extract_all(lower(coalesce({column}, '')), r'[\p{{L}}\p{{N}}]+', 0)"
    )


def category_token(column: str) -> str:
    """Return SQL for a categorical column's token, trimmed and lowercased."""
    return f"array(concat('{column}=', lower(trim(coalesce(string({column}), '')))))"


def bin_token(column: str) -> str:
    """Return SQL for a numeric column's bin token: two bins per doubling, one for all negatives."""
    bin_expr = (
        f"CASE WHEN {column} < 0 THEN 'negative'"
        f" WHEN {column} < double('inf') THEN string(floor(2 * log2(1D + {column})))"
        " ELSE 'missing' END"
    )
    return f"array(concat('{column}=', {bin_expr}))"


TEXT_TOKENS = (word_tokens("foo"),)
PROFILE_TOKENS = (
    bin_token("amount"),
    bin_token("tenure_days"),
    category_token("channel"),
)


def fit_classifier(
    examples: DataFrame, token_exprs: Sequence[str], n_buckets: int = HASH_BUCKETS
) -> PipelineModel:
    """Fit a logistic regression on the 0/1 ``label`` column. With no examples, it scores 0.5."""

    def make_estimator(n_rows: int) -> Estimator:
        # A fixed prior: regularization weakens as data grows. L1 zeroes out irrelevant words.
        return LogisticRegression(
            family="binomial",
            regParam=4 / n_rows,
            elasticNetParam=0.5,
            standardization=False,
            maxIter=20,
            tol=1e-3,
        )

    return _fit_on_tokens(
        examples, token_exprs, make_estimator, n_buckets, fallback="0.5D"
    )


def fit_multiclass(
    examples: DataFrame, token_exprs: Sequence[str], n_buckets: int
) -> PipelineModel:
    """Fit a softmax model on zero-based classes in ``label``. With no examples, it predicts 0."""

    def make_estimator(n_rows: int) -> Estimator:
        return LogisticRegression(
            family="multinomial",
            regParam=1 / n_rows,
            standardization=False,
            maxIter=20,
            tol=1e-3,
        )

    return _fit_on_tokens(
        examples, token_exprs, make_estimator, n_buckets, fallback="0D"
    )


def fit_regressor(
    examples: DataFrame,
    token_exprs: Sequence[str],
    target: str,
    n_buckets: int = HASH_BUCKETS,
) -> PipelineModel:
    """Fit a ridge regression to predict ``target``. With no examples, it predicts 0."""
    estimator = LinearRegression(solver="l-bfgs", regParam=0.01, maxIter=30, tol=1e-4)
    labelled = examples.withColumnRenamed(target, "label")
    return _fit_on_tokens(
        labelled, token_exprs, lambda n_rows: estimator, n_buckets, fallback="0D"
    )


def fit_length_regression(
    texts: DataFrame, labels: DataFrame, key: str, text: str, label: str
) -> PipelineModel:
    """Fit a least-squares regression of ``label`` on the length of ``text``, joining on ``key``.

    Rows with a null text or label are dropped. If no rows remain, the model predicts null.
    """
    length_stage = SQLTransformer(
        statement=f"SELECT *, length({text}) AS length FROM __THIS__"
    )
    # Compute lengths before the join to avoid shuffling the text.
    lengths = length_stage.transform(texts).select(key, "length")
    examples = materialize(
        lengths.join(labels, key).select("length", label).dropna(), "examples"
    )
    if examples.isEmpty():
        return _constant_model("double(NULL)")
    assembler = VectorAssembler(
        inputCols=["length"], outputCol="features", handleInvalid="keep"
    )
    model = LinearRegression(labelCol=label, solver="normal").fit(
        assembler.transform(examples)
    )
    return PipelineModel([length_stage, assembler, model])


def fit_strict_classifier(
    examples: DataFrame, numeric_cols: Sequence[str], category_col: str
) -> PipelineModel:
    """Fit a logistic regression of ``label`` on raw numeric columns and a low-cardinality category.

    Only complete, finite examples are used for training. Unlike the token models, it cannot score a
    missing value or an empty or unseen category. With no valid examples, every score is 0.5.
    """
    all_finite = F.forall(
        F.array(*numeric_cols), lambda x: F.abs(x.cast("double")) < float("inf")
    )
    train_df = (
        examples.select(*numeric_cols, category_col, "label")
        .dropna()
        .filter(all_finite)
    )
    train_df = materialize(train_df.filter(F.length(category_col) > 0), "examples")
    (n_categories,) = train_df.agg(F.count_distinct(category_col)).first()
    if not n_categories:
        return _constant_model("0.5D")
    if n_categories > MAX_CATEGORIES:
        raise ValueError(
            f"{category_col} has over {MAX_CATEGORIES} values; hash it as a token instead"
        )
    stages = [
        StringIndexer(inputCol=category_col, outputCol="category_index"),
        OneHotEncoder(
            inputCol="category_index", outputCol="category_flags", dropLast=False
        ),
        VectorAssembler(
            inputCols=[*numeric_cols, "category_flags"], outputCol="features"
        ),
        LogisticRegression(family="binomial", regParam=1e-3, maxIter=20, tol=1e-3),
    ]
    return Pipeline(stages=stages).fit(train_df)


def _fit_on_tokens(
    examples: DataFrame,
    token_exprs: Sequence[str],
    make_estimator: Callable[[int], Estimator],
    n_buckets: int,
    fallback: str,
) -> PipelineModel:
    token_sql = ", ".join(token_exprs)
    tokenizer = SQLTransformer(
        statement=f"SELECT *, concat({token_sql}) AS tokens FROM __THIS__"
    )
    train_df = materialize(
        tokenizer.transform(examples).select("tokens", "label"), "examples"
    )
    n_rows = train_df.count()
    if not n_rows:
        return _constant_model(fallback)
    hasher = HashingTF(
        inputCol="tokens", outputCol="features", numFeatures=n_buckets, binary=True
    )
    return PipelineModel(
        [tokenizer, hasher, make_estimator(n_rows).fit(hasher.transform(train_df))]
    )


def _constant_model(value: str) -> PipelineModel:
    statement = f"SELECT *, {value} AS prediction FROM __THIS__"
    return PipelineModel([SQLTransformer(statement=statement)])
