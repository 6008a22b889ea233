"""stackpulse: Spark jobs for analysing tagged question-and-answer posts.

The library scopes a forum dump (questions, answers, tags) to a list of
programming languages and a range of years, cleans the HTML bodies, scores
sentiment with a rule-based lexicon method, and reports popularity,
sentiment, author expertise and vocabulary per language and year.  Every
operator is a function from DataFrames to DataFrames; only writers and
streaming jobs trigger actions.
"""

__version__ = "0.1.0"
