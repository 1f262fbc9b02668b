"""Rolling word n-grams as column expressions."""

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def word_ngrams(words: Column, width: int) -> Column:
    """Return all n-grams of ``width`` words, in order, as structs. The array is empty if there are too few words."""
    n_ngrams = F.greatest(F.size(words) - (width - 1), F.lit(0))
    return F.arrays_zip(
        *[F.slice(words, start + 1, n_ngrams) for start in range(width)]
    )


def distinct_ngrams(words: Column, width: int) -> Column:
    """Return the distinct ``word_ngrams`` as strings, for exact comparison without hashing."""

    def join_words(ngram: Column) -> Column:
        return F.concat_ws(" ", *[ngram[str(i)] for i in range(width)])

    return F.array_distinct(F.transform(word_ngrams(words, width), join_words))


def explode_ngrams(
    df: DataFrame, keep_cols: Sequence[str], widths: Iterable[int]
) -> DataFrame:
    """Explode ``words`` into one row per n-gram, with ``keep_cols``, ``width``, ``position`` and ``gram_hash``.

    The words are exploded once, into structs of the largest width, and each n-gram is a prefix of its ``window``.
    ``gram_hash`` equals ``xxhash64`` of an array of the n-gram's words.
    """
    widths = sorted(widths)
    windows = F.arrays_zip(
        *[F.slice("words", start + 1, F.size("words")) for start in range(widths[-1])]
    )
    exploded_df = df.select(
        *keep_cols, F.posexplode(windows).alias("position", "window")
    )
    words = [F.col("window")[str(i)] for i in range(widths[-1])]
    is_complete = {
        width: (F.col("width") == width) & words[width - 1].isNotNull()
        for width in widths
    }
    gram_hash = F.coalesce(
        *[F.when(is_complete[width], F.xxhash64(*words[:width])) for width in widths]
    )
    per_width_df = exploded_df.withColumn("width", F.explode(F.lit(widths)))
    return per_width_df.withColumn("gram_hash", gram_hash).dropna(subset=["gram_hash"])
