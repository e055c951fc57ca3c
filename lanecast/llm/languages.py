"""Language label statistics for a corpus."""

from pyspark.sql import DataFrame

MAX_LANGUAGES = 256


def count_by_language(documents: DataFrame) -> dict[str, int]:
    """Return the row count for each non-null ``lang``.

    Per-language models are shipped with every task, so more than ``MAX_LANGUAGES`` distinct values
    raises ``ValueError``. A column with that cardinality does not contain language labels.
    """
    counts_df = documents.filter("lang IS NOT NULL").groupBy("lang").count()
    counts = dict(counts_df.take(MAX_LANGUAGES + 1))
    if len(counts) > MAX_LANGUAGES:
        raise ValueError(
            f"The column lang has more than {MAX_LANGUAGES} different values."
        )
    return counts
