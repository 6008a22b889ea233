"""A quality classifier made of rules, compiled into Spark column expressions.

Shallow trees are grown on counts that describe a text's form.  Each path from
a root to a node is a rule: a conjunction of a few comparisons.  A logistic
model with an L1 penalty weighs the rules and drops most of them.  What is left
is one sum of conditions on columns, which Spark evaluates without any model
code.  All labelled documents take part in the fit; the texts are read once,
since the counts are kept in a narrow table.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import pyarrow as pa
from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stackpulse.llm import tables
from stackpulse.llm.language_model import held_out
from stackpulse.llm.text_statistics import text_statistics
from stackpulse.llm.words import text_blocks

TREES, DEPTH, PENALTY, SEED = 12, 3, 0.002, 7
COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_distinct_words", "n_letters",
          "n_upper", "n_digits", "n_shouts", "n_stops", "n_lines")
# Statistic: what is counted, and what it is divided by.
SHARES = {
    "chars_per_word": ("word_chars", "n_words"),
    "symbols_per_word": ("n_symbols", "n_words"),
    "repeated_words": ("n_repeat_words", "n_words"),
    "distinct_words": ("n_distinct_words", "n_words"),
    "shouts_per_word": ("n_shouts", "n_words"),
    "stops_per_word": ("n_stops", "n_words"),
    "repeated_lines": ("n_dup_lines", "n_lines"),
    "capitals": ("n_upper", "n_letters"),
    "digits": ("n_digits", "word_chars"),
}
STATISTICS = ("n_words", *SHARES)

# A condition is (statistic, whether it must be above, threshold).
Rule = tuple[tuple[str, bool, float], ...]


@dataclass(frozen=True)
class RuleEnsemble:
    """Weighted rules and the intercept of their logistic sum."""

    intercept: float
    rules: dict[Rule, float]

    def probability(self) -> Column:
        """The probability of label 1, from the statistics columns."""
        total = reduce(lambda a, b: a + b, (F.when(_holds(rule), F.lit(weight)).otherwise(0.0)
                                            for rule, weight in self.rules.items()), F.lit(self.intercept))
        return 1 / (1 + F.exp(-total))


def _holds(rule: Rule) -> Column:
    tests = (F.col(name) > value if above else F.col(name) <= value for name, above, value in rule)
    return reduce(lambda a, b: a & b, tests)


def form_statistics(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The id and the statistics of each text; all are 0 for a null or empty one."""
    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in text_blocks(batch.column("text")):
                found = text_statistics(block)
                ids = batch.column("id")[block.first:block.first + block.rows]
                yield pa.RecordBatch.from_arrays([ids, *(pa.array(found[n].astype("int64")) for n in COUNTS)],
                                                 ["id", *COUNTS])

    rows = docs.select(docs[id_col].alias("id"), docs[text_col].alias("text"))
    counts = rows.mapInArrow(counted, f"id {rows.schema['id'].dataType.simpleString()}, "
                                      + ", ".join(f"{n} long" for n in COUNTS))
    return counts.select(F.col("id").alias(id_col), F.col("n_words").cast("double").alias("n_words"), *(
        (F.col(a) / F.greatest(F.col(b), F.lit(1))).alias(name) for name, (a, b) in SHARES.items()))


def _paths(node, path: Rule = ()) -> Iterator[Rule]:
    """The rule of every node below a tree's root."""
    if path:
        yield path
    if node.subtreeDepth():
        name, value = STATISTICS[node.split().featureIndex()], node.split().threshold()
        for child, above in ((node.leftChild(), False), (node.rightChild(), True)):
            yield from _paths(child, (*path, (name, above, value)))


def fit_rules(labelled: DataFrame) -> RuleEnsemble:
    """Fit on rows with the statistics columns and ``label`` (0 or 1).

    Rows with another label or none are left out.  Without both labels the
    ensemble has no rules and always gives their share, or a half.
    """
    rows = labelled.where("label in (0, 1)").select(F.col("label").cast("double").alias("label"), *STATISTICS)
    n, positive = rows.agg(F.count(F.lit(1)), F.sum("label")).first()
    if not n or positive in (0, n):
        return RuleEnsemble(0.0 if not n else 8.0 if positive else -8.0, {})
    forest = RandomForestClassifier(featuresCol="statistics", numTrees=TREES, maxDepth=DEPTH, seed=SEED,
                                    featureSubsetStrategy="onethird").fit(
        VectorAssembler(inputCols=list(STATISTICS), outputCol="statistics").transform(rows))
    rules = sorted({rule for tree in forest._java_obj.trees() for rule in _paths(tree.rootNode())})
    if not rules:
        return RuleEnsemble(0.0, {})
    names = [f"rule_{i}" for i in range(len(rules))]
    applied = rows.select("label", *(_holds(rule).cast("double").alias(n) for n, rule in zip(names, rules)))
    model = LogisticRegression(featuresCol="rules", elasticNetParam=1.0, regParam=PENALTY, standardization=False).fit(
        VectorAssembler(inputCols=names, outputCol="rules").transform(applied))
    weights = zip(rules, model.coefficients.toArray().tolist())
    return RuleEnsemble(float(model.intercept), {rule: w for rule, w in weights if w})


def corpus_quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Quality scores of every row of ``documents``, learnt from four fifths of ``labels``."""
    statistics = tables.stored(form_statistics(tables.read(spark, folder, "documents")), "text-statistics")
    labels = (tables.read(spark, folder, "labels").where(~held_out(5, 0))
              .select("doc_id", F.col("quality").alias("label")))
    model = fit_rules(statistics.join(labels, "doc_id"))
    scored = statistics.withColumn("score", model.probability())
    return scored.select("doc_id", held_out(5, 0).alias("held_out"), "score",
                         (F.col("score") >= 0.3).cast("int").alias("predicted"))
