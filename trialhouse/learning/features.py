"""Feature hashing for terms, which avoids a bounded vocabulary that would drop rare ones."""

from pyspark.ml.feature import CountVectorizer, CountVectorizerModel, HashingTF
from pyspark.sql import DataFrame
from pyspark.sql.functions import approx_count_distinct, explode, unwrap_udt

_MIN_BITS, _MAX_BITS = 12, 20
_HASHES_COLUMN = "_hashes"


def build_term_hasher(
    df: DataFrame, output_col: str, binary: bool, max_bits: int = _MAX_BITS
) -> HashingTF:
    """Build a hasher for ``terms`` with at least twice as many features as distinct terms.

    Model weights are dense, so ``max_bits`` caps the feature count at the cost of more collisions.
    """
    terms_df = df.select(explode("terms").alias("term"))
    n_distinct = terms_df.agg(approx_count_distinct("term")).first()[0]
    n_bits = min(max(n_distinct.bit_length() + 1, _MIN_BITS), max_bits)
    return HashingTF(
        inputCol="terms", outputCol=output_col, numFeatures=1 << n_bits, binary=binary
    )


def build_binary_feature_stages(
    df: DataFrame, output_col: str
) -> list[HashingTF | CountVectorizerModel]:
    """Build the hasher and optional vectorizer for :func:`with_binary_features`.

    Most hashed features occur in no row and could only get a weight of zero, yet every training
    iteration would send their gradients to the driver. The vectorizer maps the features that do
    occur to contiguous indices. It is omitted when the hash space has the minimum size.
    """
    hasher = build_term_hasher(df, output_col, binary=True)
    if hasher.getNumFeatures() == 1 << _MIN_BITS:
        return [hasher]
    vectorizer = CountVectorizer(
        inputCol=_HASHES_COLUMN, outputCol=output_col, vocabSize=hasher.getNumFeatures()
    )
    return [hasher, vectorizer.fit(_with_hashes(df, hasher))]


def with_binary_features(
    df: DataFrame, hasher: HashingTF, vectorizer: CountVectorizerModel | None = None
) -> DataFrame:
    """Add a binary feature vector that encodes each row's ``terms``."""
    if vectorizer is None:
        return hasher.transform(df)
    return vectorizer.transform(_with_hashes(df, hasher)).drop(_HASHES_COLUMN)


def _with_hashes(df: DataFrame, hasher: HashingTF) -> DataFrame:
    vector_col = hasher.getOutputCol()
    hashes = unwrap_udt(vector_col)["indices"].cast("array<string>")
    return hasher.transform(df).withColumn(_HASHES_COLUMN, hashes).drop(vector_col)
