"""Feature hashing, which needs neither a vocabulary nor a pass over the data."""

from pyspark.ml.feature import HashingTF
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def words(text_col: str) -> Column:
    """Lowercase a text column and split it on non-letters. Null is treated as an empty string."""
    return F.split(F.lower(F.coalesce(text_col, F.lit(""))), r"\P{L}+")


def with_features(df: DataFrame, tokens: Column, num_features: int) -> DataFrame:
    """Add ``features``, a binary vector of hashed tokens with ``num_features`` entries."""
    hashing_tf = HashingTF(
        inputCol="_tokens", outputCol="features", numFeatures=num_features, binary=True
    )
    return hashing_tf.transform(df.withColumn("_tokens", tokens)).drop("_tokens")
