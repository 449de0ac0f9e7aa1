"""Input tables and intermediate results shared by multiple queries."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from quillprint.functions.term_counts import TermRule
from quillprint.operators import examples
from quillprint.operators.cohort import DEFAULT_COHORT, CohortRule
from quillprint.operators.partitioning import (
    ensure_parallelism,
    ensure_review_parallelism,
)
from quillprint.operators.sentiment import Lexicon
from quillprint.operators.terms import cohort_term_rule, corpus_term_rule, with_terms
from quillprint.operators.vocabulary import Vocabulary
from quillprint.sources.tables import read_table


@dataclass(frozen=True)
class QueryInputs:
    """Loads query inputs from a data directory. Nothing is cached: every call rereads the tables."""

    spark: SparkSession
    data_dir: str

    def table(self, name: str) -> DataFrame:
        """Read a table from the data directory."""
        return read_table(self.spark, self.data_dir, name)

    def texts(self) -> DataFrame:
        """Read all reviews, partitioned for parallel text processing."""
        return ensure_review_parallelism(self.table("reviews"))

    def lines(self, name: str) -> DataFrame:
        """Read a table of text lines, partitioned for parallel parsing."""
        return ensure_parallelism(self.table(name))

    def lexicon(self) -> Lexicon:
        """Load the sentiment lexicon."""
        return Lexicon.of(self.table("lexicon"))

    def corpus_terms(self) -> TermRule:
        """Return the term filtering rule for full-corpus jobs."""
        return corpus_term_rule(self.table("stop_words"))

    def cohort_terms(self) -> TermRule:
        """Return the term filtering rule for the author models."""
        return cohort_term_rule(self.table("stop_words"))

    def corpus(self) -> DataFrame:
        """Return all reviews with a ``terms`` column built using the full-corpus term rule."""
        return with_terms(self.texts(), self.corpus_terms())

    def cohort_documents(self) -> DataFrame:
        """Return the cohort's reviews with their ``terms``."""
        return examples.cohort_documents(self.table("reviews"), self.cohort_terms())

    def cohort_examples(self, config: CohortRule = DEFAULT_COHORT) -> DataFrame:
        """Return the cohort's reviews with their features and ``terms``."""
        return examples.build_cohort_examples(
            self.table("reviews"), self.lexicon(), self.cohort_terms(), config
        )

    def cohort_vectors(self) -> tuple[DataFrame, Vocabulary]:
        """Return the cohort's reviews with their ``tfidf`` vectors, and the vocabulary fitted on the full cohort."""
        documents = self.cohort_documents()
        vocabulary = Vocabulary.fit(documents)
        return vocabulary.vectorize(documents), vocabulary
