"""One scoped corpus, shared by every analysis that reads it."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stackpulse.constants import LEXICON_OVERRIDES
from stackpulse.functions.dates import utc_year
from stackpulse.functions.html import html_to_text
from stackpulse.operators import expertise, scope as scoping, sentiment
from stackpulse.operators.scope import DEFAULT_SCOPE, Scope
from stackpulse.sources.tables import PostTables

POST_KEYS = ("kind", "post_id", "question_id", "owner_user_id", "year", "score")


class Corpus:
    """Scoped posts of a dump, their clean text and their sentiment.

    The frames are built lazily and cached on the object, so analyses that
    share a corpus share one plan; ``scored`` can be replaced by a stored
    table (see ``plans.report.store_scored_posts``) so posts are scored once.
    """

    def __init__(self, tables: PostTables, scope: Scope = DEFAULT_SCOPE,
                 overrides=LEXICON_OVERRIDES, scored: DataFrame | None = None):
        self.tables = tables
        self.scope = scope
        self.overrides = overrides
        if scored is not None:
            self.__dict__["scored"] = scored

    @property
    def spark(self):
        return self.tables.questions.sparkSession

    @cached_property
    def lexicon(self) -> DataFrame:
        """The base lexicon with the overrides.  Raises if the dump has no lexicon."""
        if self.tables.lexicon is None:
            raise ValueError("sentiment needs the dump's lexicon table, which is missing")
        return sentiment.lexicon_merge(self.tables.lexicon, self.overrides)

    @cached_property
    def posts(self) -> DataFrame:
        """Scoped questions and answers with their raw columns and UTC year."""
        return scoping.scoped_posts(self.tables.questions, self.tables.answers, self.tables.tags,
                                    self.scope).withColumn("year", utc_year("creation_date"))

    @cached_property
    def clean(self) -> DataFrame:
        """Scoped posts with the visible text of their bodies."""
        return self.posts.withColumn("clean_body", html_to_text("body")).drop("body")

    @cached_property
    def scored(self) -> DataFrame:
        """One row per scoped post: POST_KEYS plus sentiment."""
        return sentiment.score_text(self.clean, self.lexicon, keep=POST_KEYS)

    def materialize_scores(self) -> "Corpus":
        """Checkpoint the per-post scores (keys and sentiment, no text) for reuse.

        For jobs that read the scores in several branches of one plan; the
        posts are then cleaned and scored once.
        """
        from stackpulse.session import checkpoint
        self.__dict__["scored"] = checkpoint(self.scored)
        return self

    @cached_property
    def question_tags(self) -> DataFrame:
        return scoping.question_tags(self.tables.questions, self.tables.tags, self.scope)

    @cached_property
    def levels(self) -> DataFrame:
        """Author totals with tier names."""
        activity = self.posts.select("owner_user_id", "score")
        return expertise.expertise_tiers(expertise.user_scores(activity))

    def scored_kind(self, kind: str) -> DataFrame:
        """Scores of one kind of post.

        When the scores are already stored or materialized they are filtered;
        otherwise only posts of that kind are cleaned and scored (a filter on
        the kind cannot pass the per-post aggregation of the scoring).
        """
        if "scored" in self.__dict__:
            return self.scored.where(F.col("kind") == kind)
        posts = self.clean.where(F.col("kind") == kind)
        return sentiment.score_text(posts, self.lexicon, keep=POST_KEYS)

    @cached_property
    def scored_question_tags(self) -> DataFrame:
        """Question-and-tag rows with the question's sentiment."""
        allowed = scoping.tag_allowlist(self.tables.tags, self.scope.allowed) \
            .withColumnRenamed("id", "question_id")
        return (self.scored_kind("question")
                .join(allowed, "question_id")
                .select(F.col("question_id").alias("id"), "owner_user_id", "tag", "sentiment"))
