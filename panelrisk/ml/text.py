"""TF-IDF word features for a text column."""

from __future__ import annotations

import math
from fractions import Fraction

from pyspark.ml.feature import CountVectorizerModel
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    arrays_zip,
    coalesce,
    col,
    concat,
    count_if,
    desc,
    inline,
    lit,
    lower,
    posexplode_outer,
    regexp_extract_all,
    size,
    sqrt,
    unwrap_udt,
    zip_with,
)

from panelrisk.functions.numbers import literal_array
from panelrisk.ml.steps import Step, step

# A term is two or more Unicode letters, numbers or underscores.
TERM_PATTERN = r"[\p{L}\p{N}_]{2,}"


def terms(text_col: str) -> Column:
    return regexp_extract_all(lower(text_col), lit(TERM_PATTERN), 0)


@step
class TfIdf(Step):
    """Explodes each document into one row per in-vocabulary term: the key, ``term``, ``term_count`` and ``weight``.

    The weight is the term count times the smoothed inverse document frequency, L2-normalised per document.
    Documents are transformed independently, without a shuffle.
    """

    key: str
    text: str
    inverse_frequencies: dict[str, float]

    @classmethod
    def fit(
        cls,
        documents_df: DataFrame,
        key_col: str,
        text_col: str,
        min_doc_fraction: float = 0.001,
        max_doc_fraction: float = 0.999,
        max_terms: int = 10_000,
    ) -> TfIdf:
        """Fit IDF weights for the ``max_terms`` most frequent terms within the document frequency bounds."""
        num_docs = documents_df.count()
        # Appending each document's distinct terms gives both term and document frequency without grouping by document.
        terms_df = documents_df.select(terms(text_col).alias("terms")).select(
            size("terms").alias("length"),
            posexplode_outer(concat("terms", array_distinct("terms"))).alias(
                "place", "term"
            ),
        )
        counts_df = terms_df.groupBy("term").agg(
            count_if(col("place") < col("length")).alias("occurrences"),
            count_if(col("place") >= col("length")).alias("documents"),
        )
        min_docs = math.ceil(Fraction(str(min_doc_fraction)) * num_docs)
        max_docs = math.floor(Fraction(str(max_doc_fraction)) * num_docs)
        eligible_df = counts_df.filter(
            col("documents").between(max(min_docs, 1), max_docs)
        )
        vocab_df = eligible_df.orderBy(desc("occurrences"), "term").limit(max_terms)
        return cls(
            key_col,
            text_col,
            {
                term: math.log((1 + num_docs) / (1 + doc_freq)) + 1
                for term, _, doc_freq in vocab_df.collect()
            },
        )

    def _transform(self, dataset: DataFrame) -> DataFrame:
        # MLlib requires a non-empty vocabulary; the empty string is a placeholder that never matches a term.
        idf_by_term = self.inverse_frequencies or {"": 0.0}
        vectoriser = CountVectorizerModel.from_vocabulary(
            list(idf_by_term), inputCol="terms", outputCol="counts"
        )
        counts_df = vectoriser.transform(
            dataset.select(self.key, coalesce(terms(self.text), array()).alias("terms"))
        )
        sparse = unwrap_udt("counts")
        idf = literal_array(idf_by_term.values())
        raw_weights = zip_with(
            sparse["indices"], sparse["values"], lambda index, count: count * idf[index]
        )
        l2_norm = sqrt(aggregate(raw_weights, lit(0.0), lambda acc, x: acc + x * x))
        entries = arrays_zip(
            sparse["indices"].alias("number"), sparse["values"].alias("count")
        )
        exploded_df = counts_df.withColumn("length", l2_norm).select(
            self.key, "length", inline(entries)
        )
        return exploded_df.select(
            self.key,
            literal_array(idf_by_term, "string")[col("number")].alias("term"),
            col("count").cast("bigint").alias("term_count"),
            (col("count") * idf[col("number")] / col("length")).alias("weight"),
        )
