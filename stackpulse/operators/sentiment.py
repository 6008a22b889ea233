"""Rule-based compound sentiment of post text, as a Spark job.

The method follows Hutto and Gilbert (2014): a valence lexicon plus five
heuristics (capitals, degree modifiers, negation, contrast after 'but', and
punctuation emphasis).  It runs without Python workers:

1. Each post's text is split on white space into an array of tokens; edge
   punctuation is stripped unless two or fewer characters would remain.
   Context words are read from the array, so the rules need no window over
   the exploded tokens.
2. The tokens are exploded and looked up in the lexicon with a broadcast
   hash join (the lexicon is a fixed reference table whose size is checked
   before broadcasting).  Modifier words that are themselves lexicon terms
   lose their modifier role, as the method prescribes.
3. Contributions are summed per post, exactly.  Rows are keyed by hashes of
   their content, so a task that is run again puts every hit on the same post
   whatever order its rows arrive in.  The partial aggregation adds up a post's
   hits inside the task and only one small row per post crosses the shuffle.
   Repeated rows share a key: their sum is divided by their number, and the
   result is given out once for each of them.
"""

from __future__ import annotations

import string
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stackpulse.constants import (
    BOOSTER_INCREMENT, BOOSTER_WORDS, BUT_AFTER, BUT_BEFORE, CAPS_INCREMENT, DAMPENER_WORDS,
    DISTANCE_SCALES, EXCLAMATION_INCREMENT, EXCLAMATION_MAX, LEXICON_OVERRIDES, NEGATE_WORDS,
    NEGATION_SCALAR, NORMALIZE_ALPHA, QUESTION_INCREMENT, QUESTION_MANY,
)
from stackpulse.functions.html import EDGE_SPACE
from stackpulse.session import BROADCAST_ROW_LIMIT
from stackpulse.sources.tables import LEXICON_SCHEMA

# Characters Python's str.split() treats as white space.
WHITE_SPACE = r"[\s\p{Z}\x1C-\x1F\x85]+"
# Those that ASCII text can hold, as a list of single characters, which is matched much faster.
ASCII_SPACE = "[ \t\n\x0b\f\r\x1c\x1d\x1e\x1f]+"
# Parts of one that sums of valences are counted in, and parts of these for what is left.
COARSE, FINE = 2.0 ** 30, 2.0 ** 30


def lexicon_merge(lexicon: DataFrame, overrides: Mapping[str, float] = LEXICON_OVERRIDES) -> DataFrame:
    """Upsert domain terms into the base lexicon; an override's valence wins.

    The overrides are a short literal list, so the base rows they replace are
    dropped by a filter rather than an anti join, and no shuffle is needed.
    """
    spark = lexicon.sparkSession
    extra = spark.createDataFrame([(t, float(v)) for t, v in overrides.items()], LEXICON_SCHEMA)
    base = lexicon.select("term", "valence").where(~F.col("term").isin(list(overrides)))
    return base.unionByName(extra)


def default_lexicon(spark: SparkSession, overrides: Mapping[str, float] = LEXICON_OVERRIDES) -> DataFrame:
    """The override terms alone, for when no base lexicon is supplied."""
    return spark.createDataFrame([(t, float(v)) for t, v in overrides.items()], LEXICON_SCHEMA)


def _in_words(name: str, words) -> Column:
    """``name IN (words)`` built as one SQL expression: one call instead of one per word."""
    quoted = ", ".join('"' + w.replace("\\", "\\\\").replace('"', '\\"') + '"' for w in words)
    return F.expr(f"`{name}` IN ({quoted})")


def _is_upper(word: Column) -> Column:
    """Python's str.isupper(): some cased character and none lower-case."""
    return (F.upper(word) == word) & (F.lower(word) != word)


def _count_char(text: Column, char: str) -> Column:
    return F.length(text) - F.length(F.replace(text, F.lit(char), F.lit("")))


def _emphasis(text: Column) -> Column:
    """Magnitude added for '!' (at most four) and for runs of '?'."""
    bangs = F.least(_count_char(text, "!"), F.lit(EXCLAMATION_MAX)) * F.lit(EXCLAMATION_INCREMENT)
    questions = _count_char(text, "?")
    marks = (F.when(questions <= 1, F.lit(0.0))
             .when(questions <= 3, questions * F.lit(QUESTION_INCREMENT))
             .otherwise(F.lit(QUESTION_MANY)))
    return bangs + marks


def _lookup_key(token: Column) -> Column:
    """Lower-cased token with edge punctuation stripped, unless two or fewer characters would remain."""
    stripped = F.btrim(token, F.lit(string.punctuation))
    # Trimming takes longer than all the rest, and most tokens have nothing to trim.
    edged = F.left(token, F.lit(1)).isin(*string.punctuation) | F.right(token, F.lit(1)).isin(*string.punctuation)
    return F.lower(F.when(edged & (F.length(stripped) > 2), stripped).otherwise(token))


def score_text(posts: DataFrame, lexicon: DataFrame, text: str = "clean_body",
               keep: Sequence[str] = (), output: str = "sentiment") -> DataFrame:
    """Add a compound sentiment in [-1, 1] to every row of ``posts``.

    ``keep`` names the columns carried to the output besides ``output``; the
    text column itself is dropped unless listed.  One output row per input
    row.  A null or empty text scores 0.0.
    """
    keep = list(keep)
    # Terms are unique; a lower-cased token is looked up as it stands.
    lexicon = lexicon.select("term", "valence")
    modifier_words = list(BOOSTER_WORDS) + list(DAMPENER_WORDS) + list(NEGATE_WORDS)
    is_modifier = _in_words("term", modifier_words) | F.col("term").contains("n't")
    # One small job sizes the lexicon (it is broadcast only below the limit)
    # and counts the modifier words that are also terms: those act as words,
    # not modifiers, and when there are none their lookups are skipped.
    sizes = lexicon.agg(F.count(F.lit(1)).alias("terms"), F.count(F.when(is_modifier, 1)).alias("modifiers")).first()
    small = sizes["terms"] <= BROADCAST_ROW_LIMIT
    lex = F.broadcast(lexicon) if small else lexicon
    lexical_modifiers = lexicon.where(is_modifier) \
        .select(F.col("term").alias("_mod"), F.lit(True).alias("_mod_in_lexicon"))
    if small:
        lexical_modifiers = F.broadcast(lexical_modifiers)

    body = F.coalesce(F.col(text), F.lit(""))
    trimmed = F.btrim(body, F.lit(EDGE_SPACE))
    words = F.when(F.octet_length(body) == F.length(body), F.split(trimmed, ASCII_SPACE, -1)).otherwise(
        F.split(trimmed, WHITE_SPACE, -1))
    content = [*[F.col(c).isNull() for c in keep], *keep, body]
    is_but = F.transform("_w", lambda w: F.lower(w).contains("but") & (_lookup_key(w) == "but"))
    prepared = posts.select(
        F.xxhash64(*content).alias("_a"), F.xxhash64(F.lit(1), *content).alias("_b"), *keep,
        _emphasis(body).alias("_emphasis"), F.lower(body).contains("but").alias("_buts"), words.alias("_w")
    ).select(
        "_a", "_b", F.struct(*keep, "_emphasis").alias("_kept"), "_w",
        # The capitals rule holds in posts that mix upper-case tokens with others.
        (F.exists("_w", _is_upper) & F.exists("_w", lambda w: (w != "") & ~_is_upper(w))).alias("_mixed"),
        F.when(F.col("_buts"), F.nullif(F.array_position(is_but, True), F.lit(0).cast("long"))).alias("_but"))
    # There is always a first token; the outer form spares the planner's filter
    # for empty arrays, which would split every text again.
    exploded = prepared.select("*", F.posexplode_outer("_w").alias("_at", "tok"))
    # What belongs to the post rides on its first token only, so a kept text
    # isn't copied for each of its words.  The context rules read a token's three
    # predecessors and its successor.
    keyed = exploded.select(
        "_a", "_b", "_mixed", "_but", (F.col("_at") + 1).alias("pos"), "tok",
        F.when(F.col("_at") == 0, F.col("_kept")).alias("_post"),
        *[F.get("_w", F.col("_at") - k).alias(f"p{k}") for k in (1, 2, 3)],
        F.get("_w", F.col("_at") + 1).alias("nx"), _lookup_key(F.col("tok")).alias("key"))
    looked = keyed.join(lex, keyed["key"] == lex["term"], "left")

    hit = F.col("valence").isNotNull()
    # A booster or dampener is never scored itself, nor 'kind' in 'kind of'.
    skipped = _in_words("key", [*BOOSTER_WORDS, *DAMPENER_WORDS]) | (
        (F.col("key") == "kind") & (_lookup_key(F.col("nx")) == "of"))
    # Only lexicon hits and the first token, which carries what belongs to the post, go on.
    tokens = looked.where(hit | (F.col("pos") == 1)).select(
        "_a", "_b", "_post", "pos", "_but",
        (F.col("_mixed") & _is_upper(F.col("tok"))).alias("_capitals"),
        F.when(hit & ~skipped, F.col("valence")).alias("_val"),
        *[F.when(hit & ~skipped, _lookup_key(F.col(f"p{k}"))).alias(f"_p{k}") for k in (1, 2, 3)],
    )
    lexical = sizes["modifiers"] > 0
    for k in (1, 2, 3):
        if lexical:
            mods = lexical_modifiers.select(F.col("_mod").alias(f"_m{k}"),
                                            F.col("_mod_in_lexicon").alias(f"_l{k}"))
            tokens = tokens.join(mods, tokens[f"_p{k}"] == mods[f"_m{k}"], "left")
        else:
            tokens = tokens.withColumn(f"_l{k}", F.lit(None).cast("boolean"))

    # Each context word's role, computed once: the signed-magnitude weight it
    # adds (booster +, dampener -, scaled by distance) and whether it negates.
    # A word that is itself a lexicon term plays no role.
    roles = []
    for k, scale in zip((1, 2, 3), DISTANCE_SCALES):
        word = F.col(f"_p{k}")
        acts = word.isNotNull() & F.col(f"_l{k}").isNull()
        weight = (F.when(~acts, F.lit(0.0))
                  .when(_in_words(f"_p{k}", BOOSTER_WORDS), F.lit(BOOSTER_INCREMENT * scale))
                  .when(_in_words(f"_p{k}", DAMPENER_WORDS), F.lit(-BOOSTER_INCREMENT * scale))
                  .otherwise(F.lit(0.0)))
        negates = acts & (_in_words(f"_p{k}", NEGATE_WORDS) | word.contains("n't"))
        roles += [weight.alias(f"_w{k}"), negates.alias(f"_g{k}")]

    val = F.col("_val")
    capped = F.when(F.col("_capitals"), F.when(val > 0, val + F.lit(CAPS_INCREMENT))
                    .otherwise(val - F.lit(CAPS_INCREMENT))).otherwise(val)
    context = ["_a", "_b", "_post", "pos", "_but", "_w1", "_w2", "_w3", "_g1", "_g2", "_g3"]
    steps = tokens.select("_a", "_b", "_post", "pos", "_but", *roles, capped.alias("_v0"))
    for k in (1, 2, 3):
        v, weight = F.col(f"_v{k - 1}"), F.col(f"_w{k}")
        boosted = v + F.when(v < 0, -weight).otherwise(weight)
        steps = steps.select(*context, F.when(F.col(f"_g{k}"), boosted * F.lit(NEGATION_SCALAR))
                             .otherwise(boosted).alias(f"_v{k}"))
    factor = (F.when(F.col("pos") < F.col("_but"), F.lit(BUT_BEFORE))
              .when(F.col("pos") > F.col("_but"), F.lit(BUT_AFTER))
              .otherwise(F.lit(1.0)))

    # Contributions are summed exactly, as whole numbers of two sizes, so their
    # order doesn't matter: the sign of a sum that nearly cancels decides whether
    # emphasis is added or removed.
    scaled = steps.select("_a", "_b", "_post", "pos", (F.col("_v3") * factor * F.lit(COARSE)).alias("_x"))
    coarse = F.floor("_x")
    per_post = scaled.groupBy("_a", "_b").agg(
        F.first("_post", ignorenulls=True).alias("_post"),
        F.count(F.when(F.col("pos") == 1, 1)).alias("_copies"),
        F.coalesce(F.sum(coarse), F.lit(0)).alias("_coarse"),
        F.coalesce(F.sum(F.floor((F.col("_x") - coarse) * F.lit(FINE))), F.lit(0)).alias("_fine"),
    )
    # Equal rows share a key and have equal sums, so these divide evenly.
    coarse, fine = F.expr("_coarse div _copies"), F.expr("_fine div _copies")
    carried = F.floor(fine / F.lit(FINE))
    total = ((coarse + carried).cast("double") + (fine - carried * F.lit(int(FINE))).cast("double") / F.lit(FINE)) / F.lit(COARSE)
    summed = per_post.select("_post.*", "_copies", total.alias("_s"))
    s = F.col("_s")
    emphasised = (F.when(s > 0, s + F.col("_emphasis"))
                  .when(s < 0, s - F.col("_emphasis"))
                  .otherwise(s))
    compound = emphasised / F.sqrt(emphasised * emphasised + F.lit(NORMALIZE_ALPHA))
    compound = F.greatest(F.lit(-1.0), F.least(F.lit(1.0), compound))
    scored = summed.select(*keep, "_copies", F.round(compound, 4).cast("double").alias(output))
    return scored.select(*keep, output, F.explode(F.sequence(F.lit(1).cast("long"), F.col("_copies")))).drop("col")


def post_sentiment(posts: DataFrame, lexicon: DataFrame) -> DataFrame:
    """Compound sentiment of every post row: (kind, post_id, sentiment)."""
    return score_text(posts, lexicon, keep=("kind", "post_id"))
