"""Default parameters of the analyses.

Every constant here is a default; the operators take them as arguments.
"""

# The twelve programming-language tags the analyses are scoped to,
# matched exactly (case and surrounding spaces matter).
ALLOWED_TAGS = (
    "javascript", "java", "python", "c#", "php", "c++", "c", "r", "ruby", "scala", "go", "matlab",
)

# Years kept by the scoping step, both inclusive, by UTC calendar year.
START_YEAR = 2000
END_YEAR = 2015

# Expertise tiers by total score: (name, lower bound inclusive).  Scores below
# the first bound above zero fall in the first tier; a null total gets
# NULL_TIER_LABEL.
TIERS = (
    ("Novice", None),
    ("Beginner", 50),
    ("Intermediate", 200),
    ("Advanced", 500),
    ("Expert", 1000),
)
NULL_TIER_LABEL = "Expert"

# Domain terms whose valence replaces the base lexicon's.
LEXICON_OVERRIDES = {
    "bug": -2.0,
    "error": -1.5,
    "crash": -2.5,
    "feature": 1.5,
    "efficient": 2.0,
    "slow": -1.5,
    "fast": 1.5,
    "optimized": 2.0,
    "clean": 1.5,
    "messy": -1.5,
    "intuitive": 2.0,
    "confusing": -2.0,
    "powerful": 2.5,
    "limited": -1.5,
}

# Constants of the rule-based sentiment method of Hutto and Gilbert (2014).
BOOSTER_INCREMENT = 0.293
CAPS_INCREMENT = 0.733
NEGATION_SCALAR = -0.74
BUT_BEFORE = 0.5
BUT_AFTER = 1.5
EXCLAMATION_INCREMENT = 0.292
EXCLAMATION_MAX = 4
QUESTION_INCREMENT = 0.18
QUESTION_MANY = 0.96
NORMALIZE_ALPHA = 15.0
# Weight of a modifier one, two and three tokens before a lexicon hit.
DISTANCE_SCALES = (1.0, 0.95, 0.9)

# Negation words of the method, as it lists them; any token containing
# "n't" also negates.
NEGATE_WORDS = (
    "aint", "arent", "cannot", "cant", "couldnt", "darent", "didnt", "doesnt",
    "ain't", "aren't", "can't", "couldn't", "daren't", "didn't", "doesn't",
    "dont", "hadnt", "hasnt", "havent", "isnt", "mightnt", "mustnt", "neither",
    "don't", "hadn't", "hasn't", "haven't", "isn't", "mightn't", "mustn't",
    "neednt", "needn't", "never", "none", "nope", "nor", "not", "nothing", "nowhere",
    "oughtnt", "shant", "shouldnt", "uhuh", "wasnt", "werent",
    "oughtn't", "shan't", "shouldn't", "uh-uh", "wasn't", "weren't",
    "without", "wont", "wouldnt", "won't", "wouldn't", "rarely", "seldom", "despite",
)

# Intensifiers of the method (they add BOOSTER_INCREMENT in magnitude).
BOOSTER_WORDS = (
    "absolutely", "amazingly", "awfully", "completely", "considerable", "considerably",
    "decidedly", "deeply", "effing", "enormous", "enormously", "entirely", "especially",
    "exceptional", "exceptionally", "extreme", "extremely", "fabulously", "flipping",
    "flippin", "frackin", "fracking", "fricking", "frickin", "frigging", "friggin", "fully",
    "fuckin", "fucking", "fuggin", "fugging", "greatly", "hella", "highly", "hugely",
    "incredible", "incredibly", "intensely", "major", "majorly", "more", "most",
    "particularly", "purely", "quite", "really", "remarkably", "so", "substantially",
    "thoroughly", "total", "totally", "tremendous", "tremendously", "uber", "unbelievably",
    "unusually", "utter", "utterly", "very",
)

# Dampeners of the method (they remove BOOSTER_INCREMENT in magnitude).
# Multi-word entries never match a single whitespace token.
DAMPENER_WORDS = (
    "almost", "barely", "hardly", "just enough", "kind of", "kinda", "kindof", "kind-of",
    "less", "little", "marginal", "marginally", "occasional", "occasionally", "partly",
    "scarce", "scarcely", "slight", "slightly", "somewhat", "sort of", "sorta", "sortof",
    "sort-of",
)

# Word-cloud defaults: collocation threshold and number of terms kept.
COLLOCATION_THRESHOLD = 30.0
TOP_TERMS = 200
TFIDF_TOP_TERMS = 50

# Sampling defaults.
SAMPLE_ROWS = 10000
SAMPLE_SEED = 42

# Width of a question-id shard when gathering a tag's text.
SHARD_WIDTH = 1_000_000
