"""Named jobs: each reads the tables of one dump folder and returns a DataFrame.

Every function takes a SparkSession and the folder holding the tables
(``questions``, ``answers``, ``tags``, ``lexicon``, ``stop_terms`` as
Parquet) and returns the lazily planned result; nothing runs until the
caller acts on it, except for jobs whose purpose is to write a table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stackpulse.functions.html import html_to_text as _html_to_text
from stackpulse.operators import expertise as _exp
from stackpulse.operators import scope as _scope
from stackpulse.operators import sentiment as _sent
from stackpulse.operators import trends as _trends
from stackpulse.plans.corpus import Corpus
from stackpulse.session import checkpoint as _checkpoint
from stackpulse.sources.tables import PostTables, read_table


def _tables(spark: SparkSession, folder: str) -> PostTables:
    return PostTables.load(spark, folder)


def _corpus(spark: SparkSession, folder: str) -> Corpus:
    return Corpus(_tables(spark, folder))


# Scoping -------------------------------------------------------------------

def tag_allowlist(spark: SparkSession, folder: str) -> DataFrame:
    """Tag rows carrying one of the allowed language tags."""
    return _scope.tag_allowlist(_tables(spark, folder).tags)


def year_range(spark: SparkSession, folder: str) -> DataFrame:
    """Questions and answers created in the allowed UTC years."""
    t = _tables(spark, folder)
    return _scope.year_range(t.questions, t.answers)


def tagged_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct question ids with an allowed tag."""
    return _scope.tagged_ids(_tables(spark, folder).tags)


def tagged_questions(spark: SparkSession, folder: str) -> DataFrame:
    """Questions with an allowed tag, each once."""
    t = _tables(spark, folder)
    return _scope.tagged_questions(t.questions, t.tags)


def tagged_answers(spark: SparkSession, folder: str) -> DataFrame:
    """Answers whose question has an allowed tag."""
    t = _tables(spark, folder)
    return _scope.tagged_answers(t.answers, t.tags)


def question_tags(spark: SparkSession, folder: str) -> DataFrame:
    """Scoped questions paired with each allowed tag row."""
    t = _tables(spark, folder)
    return _scope.question_tags(t.questions, t.tags)


def post_tags(spark: SparkSession, folder: str) -> DataFrame:
    """Scoped posts paired with each allowed tag row of their thread."""
    t = _tables(spark, folder)
    return _scope.post_tags(t.questions, t.answers, t.tags)


def post_year(spark: SparkSession, folder: str) -> DataFrame:
    """UTC year of every question and answer."""
    t = _tables(spark, folder)
    return _scope.post_year(t.questions, t.answers)


def activity_union(spark: SparkSession, folder: str) -> DataFrame:
    """Author and score of every scoped post."""
    t = _tables(spark, folder)
    return _scope.activity_union(t.questions, t.answers, t.tags)


def html_to_text(spark: SparkSession, folder: str) -> DataFrame:
    """Visible text of every question and answer body."""
    t = _tables(spark, folder)
    return (t.questions.select(F.lit("question").alias("kind"), "id", _html_to_text("body").alias("clean_body"))
            .unionByName(t.answers.select(F.lit("answer").alias("kind"), "id",
                                          _html_to_text("body").alias("clean_body"))))


def post_union(spark: SparkSession, folder: str) -> DataFrame:
    """Scoped questions and answers stacked with their clean text."""
    return _corpus(spark, folder).clean.select(
        "kind", "post_id", "question_id", "creation_date", "clean_body")


def scoped_corpus(spark: SparkSession, folder: str) -> DataFrame:
    """Scoped posts with clean text, stacked with the allowed tag rows."""
    c = _corpus(spark, folder)
    posts = c.clean.select(
        "kind", F.col("post_id").alias("id"), "question_id", "owner_user_id", "creation_date", "score",
        F.lit(None).cast("string").alias("tag"), "clean_body")
    tag_rows = _scope.tag_allowlist(c.tables.tags).select(
        F.lit("tag").alias("kind"), "id", F.col("id").alias("question_id"),
        F.lit(None).cast("long").alias("owner_user_id"), F.lit(None).cast("timestamp").alias("creation_date"),
        F.lit(None).cast("long").alias("score"), "tag", F.lit(None).cast("string").alias("clean_body"))
    return posts.unionByName(tag_rows)


# Sentiment -----------------------------------------------------------------

def lexicon_merge(spark: SparkSession, folder: str) -> DataFrame:
    """The base lexicon with the domain overrides upserted."""
    return _sent.lexicon_merge(_tables(spark, folder).lexicon)


def post_sentiment(spark: SparkSession, folder: str) -> DataFrame:
    """Compound sentiment of every scoped post."""
    return _corpus(spark, folder).scored.select("kind", "post_id", "sentiment")


# Popularity and sentiment trends -------------------------------------------

def tag_popularity(spark: SparkSession, folder: str) -> DataFrame:
    """Questions per year and allowed tag."""
    t = _tables(spark, folder)
    return _trends.tag_popularity(t.questions, t.tags)


def popularity_order(spark: SparkSession, folder: str) -> DataFrame:
    """Popularity cells numbered by year, then count descending."""
    return _trends.popularity_order(tag_popularity(spark, folder))


def tag_sentiment(spark: SparkSession, folder: str) -> DataFrame:
    """Mean sentiment per year and allowed tag."""
    c = _corpus(spark, folder)
    return _trends.tag_sentiment(c.scored, c.tables.tags, c.scope)


def sentiment_order(spark: SparkSession, folder: str) -> DataFrame:
    """Sentiment cells numbered by year, then tag."""
    return _trends.sentiment_order(tag_sentiment(spark, folder))


def sentiment_preview(spark: SparkSession, folder: str, n: int = 100) -> DataFrame:
    """The first n sentiment cells in year and tag order."""
    return _trends.sentiment_preview(tag_sentiment(spark, folder), n)


def popularity_vs_sentiment(spark: SparkSession, folder: str) -> DataFrame:
    """Question count beside mean sentiment per cell."""
    c = _corpus(spark, folder)
    pop = _trends.tag_popularity(c.tables.questions, c.tables.tags, c.scope)
    return _trends.popularity_vs_sentiment(pop, _trends.tag_sentiment(c.scored, c.tables.tags, c.scope))


def popularity_sentiment_corr(spark: SparkSession, folder: str) -> DataFrame:
    """Pearson correlation of count and sentiment over all cells."""
    return _trends.popularity_sentiment_corr(popularity_vs_sentiment(spark, folder))


def tag_sentiment_corr_by_tag(spark: SparkSession, folder: str) -> DataFrame:
    """Per tag, correlation across years of count and sentiment."""
    return _trends.tag_sentiment_corr_by_tag(popularity_vs_sentiment(spark, folder))


def sentiment_by_kind(spark: SparkSession, folder: str) -> DataFrame:
    """Mean sentiment per year, tag and post kind."""
    c = _corpus(spark, folder)
    return _trends.sentiment_by_kind(c.scored, c.tables.tags, c.scope)


def top_tag_per_year(spark: SparkSession, folder: str) -> DataFrame:
    """Most asked-about tag of each year and its share."""
    return _trends.top_tag_per_year(tag_popularity(spark, folder))


def tag_year_growth(spark: SparkSession, folder: str) -> DataFrame:
    """Year-over-year change of each tag's question count."""
    return _trends.tag_year_growth(tag_popularity(spark, folder))


def tag_trend_slope(spark: SparkSession, folder: str) -> DataFrame:
    """Least-squares trend of each tag's yearly question count."""
    return _trends.tag_trend_slope(tag_popularity(spark, folder))


def tag_cooccurrence(spark: SparkSession, folder: str) -> DataFrame:
    """Questions carrying both tags of each pair of allowed tags."""
    t = _tables(spark, folder)
    return _trends.tag_cooccurrence(t.questions, t.tags)


def unanswered_share(spark: SparkSession, folder: str) -> DataFrame:
    """Per year and tag, the share of questions without an answer."""
    t = _tables(spark, folder)
    return _trends.unanswered_share(t.questions, t.answers, t.tags)


def closed_share(spark: SparkSession, folder: str) -> DataFrame:
    """Per year and tag, the share of closed questions."""
    t = _tables(spark, folder)
    return _trends.closed_share(t.questions, t.tags)


def first_answer_delay(spark: SparkSession, folder: str) -> DataFrame:
    """Per year and tag, mean and median hours to the first answer."""
    t = _tables(spark, folder)
    return _trends.first_answer_delay(t.questions, t.answers, t.tags)


def distinct_authors(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct authors and post rows per year and tag."""
    c = _corpus(spark, folder)
    return _trends.distinct_authors(c.posts, c.tables.tags, c.scope)


# Expertise -----------------------------------------------------------------

def user_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Total score per author over the scoped corpus."""
    return _exp.user_scores(activity_union(spark, folder))


def expertise_tier(spark: SparkSession, folder: str) -> DataFrame:
    """Every author's total and tier."""
    return _corpus(spark, folder).levels


def tier_rank(spark: SparkSession, folder: str) -> DataFrame:
    """Every author's tier and its ordinal."""
    return _exp.tier_ranks(_corpus(spark, folder).levels)


def question_expertise(spark: SparkSession, folder: str) -> DataFrame:
    """Question-and-tag rows with the author's tier."""
    c = _corpus(spark, folder)
    rows = c.question_tags.select("id", "tag", "owner_user_id")
    return _exp.question_expertise(rows, c.levels).select(
        "id", "tag", "owner_user_id", "expertise_level", "tier_rank")


def expertise_sentiment(spark: SparkSession, folder: str) -> DataFrame:
    """Mean question sentiment per author tier and tag."""
    c = _corpus(spark, folder)
    return _exp.expertise_sentiment(c.scored_question_tags, c.levels)


def expertise_order(spark: SparkSession, folder: str) -> DataFrame:
    """Expertise cells numbered by tag, then tier."""
    return _exp.expertise_order(expertise_sentiment(spark, folder))


def answer_sentiment_by_tier(spark: SparkSession, folder: str) -> DataFrame:
    """Mean answer sentiment per answering author's tier and tag."""
    c = _corpus(spark, folder)
    return _exp.answer_sentiment_by_tier(c.scored_kind("answer"), c.tables.tags, c.levels, c.scope)


def author_activity(spark: SparkSession, folder: str) -> DataFrame:
    """Profile of every author: posts, total, tier, active years."""
    c = _corpus(spark, folder)
    return _exp.author_activity(c.posts, c.levels)


def tier_distribution(spark: SparkSession, folder: str) -> DataFrame:
    """Authors and asked questions per tier."""
    c = _corpus(spark, folder)
    questions = c.posts.where(F.col("kind") == "question").select("owner_user_id")
    return _exp.tier_distribution(c.levels, questions)




# Vocabulary -----------------------------------------------------------------

def _question_tokens(spark: SparkSession, folder: str):
    from stackpulse.operators import terms as _terms
    c = _corpus(spark, folder)
    questions = c.clean.where(F.col("kind") == "question").select(
        F.col("post_id").alias("id"), "year", "clean_body")
    tag_counts = _scope.thread_tag_counts(c.tables.tags, c.scope.allowed)
    return _terms, _terms.question_tokens(questions, tag_counts, c.tables.stop_terms)


def _grams(spark: SparkSession, folder: str):
    """Per-tag unigram and bigram counts, materialized once for the statistics that share them."""
    terms, tokens = _question_tokens(spark, folder)
    return terms, _checkpoint(terms.gram_counts(tokens))


def _word_counts(spark: SparkSession, folder: str):
    """Per-tag counts of single words, materialized once."""
    terms, tokens = _question_tokens(spark, folder)
    return terms, _checkpoint(terms.word_counts(tokens))


def tag_terms(spark: SparkSession, folder: str) -> DataFrame:
    """Word counts per allowed tag over scoped question bodies."""
    terms, counts = _word_counts(spark, folder)
    return terms.tag_terms(counts)


def tag_collocations(spark: SparkSession, folder: str) -> DataFrame:
    """Strongly associated adjacent word pairs per allowed tag."""
    terms, grams = _grams(spark, folder)
    return terms.tag_collocations(grams).select("tag", "bigram", "n", "llr")


def tag_top_terms(spark: SparkSession, folder: str) -> DataFrame:
    """Top terms and phrases per tag with relative weights."""
    terms, grams = _grams(spark, folder)
    return terms.tag_top_terms(grams)


def term_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Yearly term counts per allowed tag."""
    terms, tokens = _question_tokens(spark, folder)
    return terms.term_trend(tokens)


def tag_tfidf_terms(spark: SparkSession, folder: str) -> DataFrame:
    """Terms most characteristic of each tag by tf-idf."""
    terms, counts = _word_counts(spark, folder)
    return terms.tag_tfidf_terms(counts)


def approx_heavy_terms(spark: SparkSession, folder: str) -> DataFrame:
    """Frequent terms per allowed tag above a support threshold."""
    terms, counts = _word_counts(spark, folder)
    return terms.heavy_terms(counts)


def tag_corpus(spark: SparkSession, folder: str) -> DataFrame:
    """All clean question text of each tag in bounded shards."""
    from stackpulse.operators import terms as _terms
    c = _corpus(spark, folder)
    allowed = _scope.tag_allowlist(c.tables.tags, c.scope.allowed)
    texts = (c.clean.where(F.col("kind") == "question")
             .select(F.col("post_id").alias("id"), "clean_body").join(allowed, "id"))
    return _terms.tag_corpus(texts)



# Sampling --------------------------------------------------------------------

def thread_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Every answer joined to its question and each of its tag rows."""
    from stackpulse.operators import sampling
    t = _tables(spark, folder)
    return sampling.thread_rows(t.questions, t.answers, t.tags)


def seeded_sample(spark: SparkSession, folder: str, n: int = 10000, seed: int = 42) -> DataFrame:
    """A reproducible sample of n distinct thread rows."""
    from stackpulse.operators import sampling
    t = _tables(spark, folder)
    return sampling.seeded_sample(t.questions, t.answers, t.tags, n, seed)


def sample_split(spark: SparkSession, folder: str, n: int = 10000, seed: int = 42) -> DataFrame:
    """The sample projected back into the three input schemas, stacked."""
    from stackpulse.operators import sampling
    return sampling.sample_split(seeded_sample(spark, folder, n, seed))


def sample_dataset(spark: SparkSession, folder: str, n: int = 10000, seed: int = 42,
                   out: str | None = None) -> DataFrame:
    """Write a seeded sample as three CSV tables whose foreign keys resolve.

    ``out`` defaults to a new folder below the shared folder; an existing
    folder is left unchanged.  Returns the written rows' keys, read back.
    """
    from stackpulse.operators import sampling
    from stackpulse.session import new_output_dir
    from stackpulse.sources import csv
    out = out or new_output_dir(spark, "sample")
    split = sampling.sample_split(seeded_sample(spark, folder, n, seed))
    schemas = {"questions": ("id", "owner_user_id", "creation_date", "closed_date", "score", "title", "body"),
               "answers": ("id", "owner_user_id", "creation_date", "parent_id", "score", "body"),
               "tags": ("id", "tag")}
    csv.write_csv_dump({name: split.where(F.col("table_name") == name).select(*cols)
                        for name, cols in schemas.items()}, out)
    back = csv.read_csv_dump(spark, out)
    return back.select("table_name", "id", "parent_id", "tag")


# Data quality -------------------------------------------------------------------

def data_quality_report(spark: SparkSession, folder: str) -> DataFrame:
    """Counts of dirty rows per table and check."""
    from stackpulse.operators import quality
    t = _tables(spark, folder)
    return quality.data_quality_report(t.questions, t.answers, t.tags)


def orphan_answers(spark: SparkSession, folder: str) -> DataFrame:
    """Answers whose question is missing."""
    from stackpulse.operators import quality
    t = _tables(spark, folder)
    return quality.orphan_answers(t.questions, t.answers)


# Sources and sinks ---------------------------------------------------------------

def csv_sink(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Write the three tables as header CSV and report whether they read back intact."""
    from stackpulse.session import new_output_dir
    from stackpulse.sources import csv
    t = _tables(spark, folder)
    return csv.csv_round_trip({"questions": t.questions, "answers": t.answers, "tags": t.tags},
                              out or new_output_dir(spark, "csv"))


def ingest_posts(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Deduplicate, validate and store the raw tables; report the counts."""
    from stackpulse.session import new_output_dir
    from stackpulse.sources.ingest import ingest_tables
    from stackpulse.sources.tables import read_table
    tables = {name: read_table(spark, folder, name) for name in ("questions", "answers", "tags")}
    return ingest_tables(tables, out or new_output_dir(spark, "ingest"))



# Approximate statistics ------------------------------------------------------------

def approx_distinct_authors(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated distinct authors per year and tag."""
    from stackpulse.operators import approx
    c = _corpus(spark, folder)
    return approx.approx_distinct_authors(c.posts, c.tables.tags, c.scope)


def approx_score_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate score percentiles per allowed tag."""
    from stackpulse.operators import approx
    return approx.approx_score_quantiles(_corpus(spark, folder).question_tags)


def approx_first_answer_median(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate median wait for a first answer per year and tag."""
    from stackpulse.operators import approx
    t = _tables(spark, folder)
    return approx.approx_first_answer_median(_trends.first_answer_delays(t.questions, t.answers, t.tags))


def answer_delay_by_tier(spark: SparkSession, folder: str) -> DataFrame:
    """Wait for a first answer per language and tier of the author who gave it."""
    c = _corpus(spark, folder)
    return _trends.answer_delay_by_tier(c.tables.questions, c.tables.answers, c.tables.tags, c.levels, c.scope)


# Reports ----------------------------------------------------------------------------

def chart_series(spark: SparkSession, folder: str) -> DataFrame:
    """Ordered point series per tag for the popularity, sentiment and expertise charts."""
    from stackpulse.plans.report import chart_series as _chart_series
    c = _corpus(spark, folder).materialize_scores()
    popularity = _trends.tag_popularity(c.tables.questions, c.tables.tags, c.scope)
    sentiment = _trends.tag_sentiment(c.scored, c.tables.tags, c.scope)
    return _chart_series(popularity, sentiment, _exp.expertise_sentiment(c.scored_question_tags, c.levels))


def scored_posts_store(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Store every scoped post with clean text and sentiment, partitioned by year."""
    from stackpulse.plans.report import store_scored_posts
    from stackpulse.session import new_output_dir
    return store_scored_posts(_corpus(spark, folder), out or new_output_dir(spark, "scored-posts"))


def full_report(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Run every analysis over one scored corpus and save the result tables."""
    from stackpulse.plans.report import full_report as _full_report
    from stackpulse.session import new_output_dir
    return _full_report(_corpus(spark, folder), out or new_output_dir(spark, "report"))

def report_summary(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Run and save every analysis, and return the main results in one table."""
    from stackpulse.plans.report import full_report as _full_report, summary
    from stackpulse.session import new_output_dir
    out = out or new_output_dir(spark, "report")
    _full_report(_corpus(spark, folder), out)
    return summary(spark, out)


# Graphs -------------------------------------------------------------------------------

def user_rank(spark: SparkSession, folder: str) -> DataFrame:
    """PageRank of authors over who answers whose questions."""
    from stackpulse.operators import graph
    c = _corpus(spark, folder)
    nodes, edges = graph.answer_graph(c.posts, c.tables.questions)
    return graph.pagerank(nodes, edges).select(F.col("node").alias("owner_user_id"), "rank")


def tag_communities(spark: SparkSession, folder: str, min_support: int = 3) -> DataFrame:
    """Families of tags connected by frequent co-occurrence."""
    from stackpulse.operators import graph
    return graph.tag_communities(_tables(spark, folder).tags, min_support)



# Learned models -------------------------------------------------------------------------

def _question_texts(c: Corpus, scoped: bool = True) -> DataFrame:
    """Questions with an allowed tag: id, text (title and clean body) and their allowed tags."""
    questions = c.tables.questions
    if scoped:
        questions = _scope.scoped_questions(questions, c.tables.tags, c.scope)
    labels = (_scope.tag_allowlist(c.tables.tags, c.scope.allowed).groupBy("id")
              .agg(F.array_sort(F.collect_set("tag")).alias("labels")))
    return questions.join(labels, "id").select(
        "id", F.concat_ws(" ", F.coalesce("title", F.lit("")), _html_to_text("body")).alias("text"), "labels")


def tag_classifier(spark: SparkSession, folder: str) -> DataFrame:
    """Language tag predicted from question text, on held-out questions (id ending in 0)."""
    from stackpulse.operators import learn
    c = _corpus(spark, folder)
    return learn.tag_classifier(_question_texts(c, scoped=False), c.tables.stop_terms, (F.col("id") % 10) == 0)


def post_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Scoped questions grouped into content clusters, with each question's languages."""
    from stackpulse.operators import learn
    c = _corpus(spark, folder)
    texts = _question_texts(c)
    return learn.post_clusters(texts.select("id", "text"), c.tables.stop_terms).join(texts.select("id", "labels"), "id")


def topic_model(spark: SparkSession, folder: str) -> DataFrame:
    """Topic mixture of each (year, tag) cell over scoped post text, with each topic's ten top terms."""
    from stackpulse.operators import learn
    c = _corpus(spark, folder)
    allowed = _scope.tag_allowlist(c.tables.tags, c.scope.allowed).withColumnRenamed("id", "question_id")
    posts = c.clean.select("question_id", "year", F.col("clean_body").alias("text")).join(allowed, "question_id")
    mixtures, topics = learn.topic_model(posts, c.tables.stop_terms)
    names = topics.groupBy("topic").agg(F.array_sort(F.collect_list(F.struct("rank", "term"))).alias("_t")) \
        .select("topic", F.array_join("_t.term", " ").alias("terms"))
    return mixtures.join(names, "topic").select("year", "tag", "topic", "weight", "terms")


def term_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Related terms of each language's most frequent terms, from word vectors of all post text."""
    from stackpulse.operators import embeddings
    terms, counts = _word_counts(spark, folder)
    c = _corpus(spark, folder)
    vectors = _checkpoint(embeddings.term_vectors(
        c.clean.select(F.col("clean_body").alias("text")), c.tables.stop_terms))
    top = _checkpoint(terms.most_frequent(counts))
    return top.join(embeddings.nearest_terms(vectors, top), "term").select(
        "tag", "term", "related_term", "similarity", "rank")


def tag_related_terms(spark: SparkSession, folder: str, k: int = 20, neighbours: int = 10) -> DataFrame:
    """For each language's most frequent terms, the terms used most like them in the ``posts`` table."""
    from stackpulse.operators import embeddings, terms
    posts, stop = read_table(spark, folder, "posts", spread=True), read_table(spark, folder, "stop_terms")
    texts = posts.select("id", F.lit(None).cast("int").alias("year"), _html_to_text("body").alias("clean_body"))
    tokens = terms.question_tokens(texts, _scope.listed_tag_counts(posts), stop)
    top = _checkpoint(terms.most_frequent(terms.word_counts(tokens), k))
    vectors = _checkpoint(embeddings.term_vectors(texts.select(F.col("clean_body").alias("text")), stop))
    return top.join(embeddings.nearest_terms(vectors, top, neighbours), "term").select(
        "tag", "term", "n", "rank", "related_term", "similarity")


def answers_by_question_tone(spark: SparkSession, folder: str) -> DataFrame:
    """Whether a question's tone affects if it is answered, and in what tone, per language."""
    c = _corpus(spark, folder).materialize_scores()
    return _trends.answers_by_question_tone(c.scored, c.tables.tags, c.scope)


def language_switches(spark: SparkSession, folder: str) -> DataFrame:
    """How many authors each language keeps, wins and loses from one year to the next."""
    c = _corpus(spark, folder)
    return _trends.language_switches(c.posts, c.tables.tags, c.scope)


def author_sessions(spark: SparkSession, folder: str, gap_minutes: int = 30) -> DataFrame:
    """Each author's runs of activity, separated by half an hour of silence."""
    from stackpulse.streaming.jobs import sessions
    t = _tables(spark, folder)
    part = lambda df, kind: df.where("owner_user_id is not null").select(
        F.lit(kind).alias("kind"), "id", "owner_user_id", "creation_date")
    posts = part(t.questions, "question").unionByName(part(t.answers, "answer")).dropDuplicates(["kind", "id"])
    return sessions(posts.where("creation_date is not null"), gap_minutes)


def tier_tag_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Share of each language's questions asked by authors of each expertise tier."""
    c = _corpus(spark, folder)
    rows = _exp.question_expertise(c.question_tags.select("id", "tag", "owner_user_id"), c.levels)
    return _exp.tier_tag_mix(rows)


def sentiment_trend_slope(spark: SparkSession, folder: str) -> DataFrame:
    """Least-squares trend of each language's mean sentiment over the years."""
    return _trends.sentiment_trend_slope(tag_sentiment(spark, folder))

__all__ = [name for name, value in list(globals().items())
           if callable(value) and getattr(value, "__module__", None) == __name__ and not name.startswith("_")]


def expertise_at_post(spark: SparkSession, folder: str) -> DataFrame:
    """Each scoped post with its author's expertise tier just before it."""
    return _exp.expertise_at_post(_corpus(spark, folder).posts)


def author_survival(spark: SparkSession, folder: str) -> DataFrame:
    """How long authors stay with each language, counting fairly those who are still active."""
    c = _corpus(spark, folder)
    return _exp.author_survival(c.posts, c.tables.tags)


SEARCHES = ("memory leak in server process", "slow database query", "Unicode encoding ERROR")


def question_search(spark: SparkSession, folder: str, searches: tuple[str, ...] = SEARCHES, k: int = 10) -> DataFrame:
    """The scoped questions that match each search best, by title and text."""
    from stackpulse.operators import search
    t = _tables(spark, folder)
    questions = _scope.scoped_questions(t.questions, t.tags).dropDuplicates(["id"])
    texts = questions.select("id", F.concat_ws(" ", F.coalesce("title", F.lit("")), _html_to_text("body")).alias("text"))
    return search.search(search.build_index(texts, t.stop_terms), searches, k)


def activity_subtotals(spark: SparkSession, folder: str) -> DataFrame:
    """Posts and distinct authors by year, language and tier, with every subtotal."""
    from stackpulse.operators import approx
    c = _corpus(spark, folder)
    return approx.activity_subtotals(c.posts, c.tables.tags, c.levels)


def lexicon_suggestions(spark: SparkSession, folder: str) -> DataFrame:
    """Valences for words the lexicon lacks, from the words beside them in scoped posts."""
    from stackpulse.operators import suggestions
    c = _corpus(spark, folder)
    texts = c.posts.dropDuplicates(["kind", "post_id"]).select(_html_to_text("body").alias("clean_body"))
    return suggestions.lexicon_suggestions(texts, c.lexicon, read_table(spark, folder, "stop_terms"))


def sentiment_intervals(spark: SparkSession, folder: str) -> DataFrame:
    """Mean sentiment per year and language with a 95 % confidence interval."""
    from stackpulse.operators import intervals
    c = _corpus(spark, folder)
    return intervals.sentiment_intervals(c.scored, c.tables.tags)


def popularity_breaks(spark: SparkSession, folder: str) -> DataFrame:
    """Stretches of steady trend in each language's monthly questions."""
    from stackpulse.operators import breaks
    return breaks.popularity_breaks(_corpus(spark, folder).question_tags)
