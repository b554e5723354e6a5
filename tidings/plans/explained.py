"""What stands behind the reports: the themes of a file's posts, and the words that move its sentiment.

``run_*`` functions take ``(spark, base_dir)`` and read the tables under ``base_dir``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidings.functions.dates import parse_date_token
from tidings.operators import preprocess as pp
from tidings.operators import terms
from tidings.operators.themes import find_themes
from tidings.plans import analysis as an
from tidings.session import stored
from tidings.sources import dictionaries as dic
from tidings.sources import text_files as tf

# ---------------------------------------------------------------- themes


def line_vectors(pre: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Preprocessed lines with the ``id`` of their vector, and the vectors themselves.

    Lines of a file with the same words equally often share a vector. Its
    weights are occurrences times ln(lines of the file / lines holding the word), scaled to length
    1. Lines whose words all occur in every line have no vector.
    """
    lines = stored(pre.select("line_no", "file_name", F.array_sort("tokens").alias("tokens")), "sorted-lines")
    classes = lines.groupBy("file_name", "tokens").agg(F.min("line_no").alias("id"), F.count("*").alias("n"))
    classes = stored(classes, "line-classes")
    words = classes.select("file_name", "id", "n", F.explode("tokens").alias("word"))
    words = stored(words.groupBy("file_name", "id", "n", "word").agg(F.count("*").alias("times")), "line-words")
    holding = words.groupBy("file_name", "word").agg(F.sum("n").alias("holding"))
    total = classes.groupBy("file_name").agg(F.sum("n").alias("lines"))
    weight = (F.col("times") * F.log(F.col("lines") / F.col("holding"))).alias("weight")
    weighted = words.join(holding, ["file_name", "word"]).join(total, "file_name").select("file_name", "id", "n", "word", weight)
    listed = weighted.where("weight > 0").groupBy("file_name", "id", "n").agg(F.collect_list(F.struct("word", "weight")).alias("w"))
    length = F.sqrt(F.aggregate("w.weight", F.lit(0.0), lambda total, w: total + w * w))
    unit = listed.withColumn("length", length).select(
        F.col("file_name").alias("group"), "id", "n", F.col("w.word").alias("words"), F.transform("w.weight", lambda w: w / F.col("length")).alias("weights")
    )
    return lines.join(classes.drop("n"), ["file_name", "tokens"]), stored(unit, "line-vectors")


def post_themes(pre: DataFrame, k: int = 10) -> tuple[DataFrame, DataFrame]:
    """The theme of each preprocessed line, and each theme's ten heaviest words.

    Returns ``(line_no, file_name, theme)``, themes numbered from 1 within each
    file, and ``(file_name, theme, rank, word, weight)``. Lines without a vector are in theme 1.
    """
    lines, vectors = line_vectors(pre)
    themes, centres = find_themes(vectors, k)
    number = (F.col("theme") + 1).cast("int").alias("theme")
    named = themes.select(F.col("group").alias("file_name"), "id", number)
    placed = lines.join(named, ["file_name", "id"], "left").select("line_no", "file_name", F.coalesce("theme", F.lit(1)).alias("theme"))
    weights = centres.select(F.col("group").alias("file_name"), "word", number, F.col("c").alias("weight"))
    heaviest = terms.top_k(weights, 10, by=("file_name", "theme"), n="weight")
    return placed, heaviest


def run_post_themes(spark: SparkSession, base_dir: str) -> DataFrame:
    """``(line_no, file_name, theme)``: what each file's posts are about, in ten themes."""
    pre, _ = an.preprocessed_lines(spark, base_dir)
    return post_themes(pre)[0]


def post_themes_job(spark: SparkSession, input_path: str, lemma_path: str, stopwords_path: str, output_dir: str, k: int = 10) -> None:
    """Group the dated lines of text files into themes.

    Writes ``themes`` (line, theme) and ``words`` (theme, rank, word, weight) as
    tab-separated values for each input file, replacing earlier output.
    """
    vocab = pp.Vocabulary(
        lemmas=dic.load_lemmas(dic.read_lemma_file(spark, lemma_path), dic.LAYOUT_MULTI),
        stopwords=dic.load_stopwords(dic.read_stopwords_file(spark, stopwords_path)),
    )
    pre = pp.preprocess_dated_lines(tf.read_text_lines(spark, input_path), vocab)
    placed, words = post_themes(pre, k)
    tf.write_results(placed, f"{output_dir}/themes", partition_by="file_name")
    tf.write_results(words, f"{output_dir}/words", partition_by="file_name")


# ---------------------------------------------------------------- sentiment drivers


def sentiment_drivers(pre: DataFrame, lexicon: DataFrame) -> DataFrame:
    """``(file_name, date, word, impact, previous_impact)``: the words behind each day's mean sentiment.

    A word's impact is its score times its occurrences that day, divided by the
    day's lines, so the impacts of a day add up to its mean score. It stands
    beside the impact on the latest earlier day with lines: 0 for a word absent
    then, null on a file's first day. Lines without a date are left out.
    """
    dated = pre.select("file_name", parse_date_token("date_token").alias("date"), "tokens").where("date is not null")
    dated = stored(dated, "dated-tokens")
    days = dated.groupBy("file_name", "date").agg(F.count("*").alias("lines"))
    order = Window.partitionBy("file_name").orderBy("date")
    days = days.select("*", F.lag("date").over(order).alias("previous"), F.lead("date").over(order).alias("next"))
    counts = terms.count_words(dated, "tokens", by=("file_name", "date"))
    scored = counts.join(lexicon.where("score <> 0").select(F.col("term").alias("word"), "score"), "word")
    impact = (F.col("score") * F.col("n") / F.col("lines")).alias("impact")
    today = scored.join(days, ["file_name", "date"]).select("file_name", "date", "next", "word", impact)
    # Each impact counts for its own day and, as the previous one, for the next.
    both = F.array(
        F.struct("date", F.col("impact").alias("impact"), F.lit(0.0).alias("before")),
        F.struct(F.col("next").alias("date"), F.lit(0.0).alias("impact"), F.col("impact").alias("before")),
    )
    spread = today.select("file_name", "word", F.inline(both)).where("date is not null")
    summed = spread.groupBy("file_name", "date", "word").agg(F.sum("impact").alias("impact"), F.sum("before").alias("before"))
    before = F.when(F.col("previous").isNotNull(), F.col("before")).alias("previous_impact")
    return summed.join(days, ["file_name", "date"]).select("file_name", "date", "word", "impact", before)


def run_sentiment_drivers(spark: SparkSession, base_dir: str) -> DataFrame:
    """The words behind each file's sentiment on each day, beside the day before."""
    pre, vocab = an.preprocessed_lines(spark, base_dir, lexicon=True)
    return sentiment_drivers(pre, vocab.lexicon)
