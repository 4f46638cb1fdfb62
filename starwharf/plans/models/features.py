"""One-hot encoding for categorical columns, with null treated as its own category."""

from __future__ import annotations

from pyspark.ml.feature import CountVectorizer
from pyspark.sql import Column
from pyspark.sql.functions import array, concat_ws, lit

_MAX_VOCAB_SIZE = 2**31 - 1


def token(name: Column, value: Column) -> Column:
    """Return ``name=value``, or just ``name`` if the value is null."""
    return concat_ws("=", name, value.cast("string"))


def tokens(**features: Column) -> Column:
    """Build the ``tokens`` array column, with one token per categorical feature."""
    token_columns = [token(lit(name), value) for name, value in features.items()]
    return array(*token_columns).alias("tokens")


def build_binary_vectorizer() -> CountVectorizer:
    """Build a vectorizer that encodes ``tokens`` as binary ``features``, ignoring unseen tokens."""
    return CountVectorizer(
        inputCol="tokens", outputCol="features", vocabSize=_MAX_VOCAB_SIZE
    )
