"""tidings: social-post analytics on Spark.

Reads collected posts from CSV, text, Parquet or a landing folder of status
records; filters, deduplicates, cleans and lemmatizes their text; scores
sentiment against a supplied lexicon; and reports daily sentiment, word
counts, top words and TF-IDF keywords per topic, period or document.  Every
operation is a DataFrame -> DataFrame function built from Spark built-ins,
so plans compose with ``DataFrame.transform`` and run unchanged from a laptop
to a cluster.
"""

__version__ = "0.1.0"
