"""Queries for each stage of text preprocessing."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, size

from reviewlake.operators.sampling import select_split
from reviewlake.queries import inputs
from reviewlake.sources.tables import read_table, write_table
from reviewlake.text import tokens, vocabulary
from reviewlake.text.embeddings import learn_word_vectors
from reviewlake.text.preparation import TextPreprocessor
from reviewlake.workspace import create_scratch_folder


def review_sentences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split review bodies into sentences."""
    return tokens.split_sentences(inputs.reviews(spark, data_dir))


def review_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each sentence into tokens and look up their lemmas."""
    return tokens.split_tokens(
        inputs.reviews(spark, data_dir), read_table(spark, data_dir, "lemma_forms")
    )


def review_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the list of lemmatised, normalised terms from each review body."""
    documents = inputs.load_term_extractor(spark, data_dir).with_terms(
        inputs.reviews(spark, data_dir)
    )
    return documents.select("review_id", "terms", size("terms").alias("term_count"))


def review_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a document vector for each review that has terms by averaging their word vectors."""
    documents = TextPreprocessor.load(spark, data_dir).with_mean_vector(
        inputs.reviews(spark, data_dir)
    )
    non_empty_documents = documents.filter(col("term_count") > 0)
    return non_empty_documents.select(
        "review_id", "updated_ts", "term_count", "known_count", "avg_wordvec"
    )


def term_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the vocabulary and the inverse document frequencies on the training reviews."""
    train = select_split(inputs.load_labelled_corpus(spark, data_dir), "train")
    return vocabulary.fit_vocabulary(
        inputs.load_term_extractor(spark, data_dir).count_terms(train)
    )


def review_tfidf(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute TF-IDF weights for train and test reviews, with the IDF fitted on the train split only."""
    documents = inputs.load_labelled_corpus(spark, data_dir)
    extractor = inputs.load_term_extractor(spark, data_dir)
    train_vocabulary = vocabulary.fit_vocabulary(
        extractor.count_terms(select_split(documents, "train"))
    )
    bags_of_words = extractor.with_bag(documents).select(
        "review_id", "updated_ts", "side", "bag"
    )
    return vocabulary.compute_tfidf(bags_of_words, train_vocabulary)


def unknown_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """List out-of-vocabulary terms, which have no word vector and so dilute the sentiment features."""
    return TextPreprocessor.load(spark, data_dir).unknown_terms(
        inputs.reviews(spark, data_dir)
    )


def approx_frequent_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the terms that account for at least 0.1% of term occurrences within each sentiment class."""
    term_counts = inputs.load_term_extractor(spark, data_dir).count_terms(
        inputs.load_labelled_corpus(spark, data_dir), "label"
    )
    return vocabulary.find_frequent_terms(term_counts, "label")


def word_vectors_train(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train word vectors on the review terms and save them with the same schema as the pretrained vectors."""
    vectors = learn_word_vectors(
        inputs.reviews(spark, data_dir), inputs.load_term_extractor(spark, data_dir)
    )
    return write_table(vectors, create_scratch_folder(spark, "lexicon"), "word_vectors")
