"""A hand-sized corpus whose expected results are worked out by hand.

Every row is made up for the tests.  The lexicon is the domain overrides alone.
"""

from datetime import datetime, timezone

from stackpulse.sources.tables import ANSWERS_SCHEMA, LEXICON_SCHEMA, QUESTIONS_SCHEMA, TAGS_SCHEMA


def ts(text):
    fmt = "%Y-%m-%d %H:%M:%S" if " " in text else "%Y-%m-%d"
    return datetime.strptime(text, fmt).replace(tzinfo=timezone.utc)


QUESTIONS = [
    (1, 10, ts("2014-03-01"), None, 49, None, "<p>fast</p>"),
    (2, 20, ts("2014-06-01"), None, 50, None, "<p>bug</p>"),
    (3, None, ts("2015-12-31 23:59:59"), None, 5, None, "<b>powerful</b>"),
    (4, 30, ts("2016-01-01"), None, 900, None, "<p>slow</p>"),
    (5, 10, ts("2014-01-01"), None, 1000, None, "<p>clean</p>"),
    (6, 30, ts("2015-02-01"), None, 0, None, None),
    (7, 40, ts("2000-01-01"), None, None, None, "<p>slow</p>"),
    (8, 20, ts("1999-12-31"), None, 7, None, "<p>bug</p>"),
]
TAGS = [(1, "python"), (1, "java"), (2, "python"), (2, "sql"), (3, "java"), (4, "go"), (5, "Python"),
        (5, "html"), (6, "c#"), (7, "c"), (8, "c")]
ANSWERS = [
    (101, 30, ts("2014-03-02"), 1, 200, "<p>bug</p>"),
    (102, 50, ts("2015-01-05"), 2, 500, "<p>fast</p>"),
    (103, 10, ts("2016-02-01"), 1, 500, "<p>slow</p>"),
    (104, 60, ts("2015-07-01"), 4, 1000, "<p>powerful</p>"),
    (105, 10, ts("2014-01-02"), 5, 800, "<p>fast</p>"),
]


def tables(spark):
    from stackpulse.sources.tables import PostTables

    return PostTables(
        questions=spark.createDataFrame(QUESTIONS, QUESTIONS_SCHEMA),
        answers=spark.createDataFrame(ANSWERS, ANSWERS_SCHEMA),
        tags=spark.createDataFrame(TAGS, TAGS_SCHEMA),
        lexicon=spark.createDataFrame([], LEXICON_SCHEMA),
    )


def counted(df):
    """``df``, and an accumulator of the rows read from it."""
    read = df.sparkSession.sparkContext.accumulator(0)

    def passed(batches):
        for batch in batches:
            read.add(batch.num_rows)
            yield batch
    return df.mapInArrow(passed, df.schema), read
