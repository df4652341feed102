"""Secrets in text: candidates by shape, false positives removed by a random forest.

Anything long enough that mixes letters and digits is a candidate, and so is any
value, however short, that is assigned to a name like password or key.  Most such
strings are harmless: digests, file names, record numbers, settings.  A random forest,
trained from findings that people have labelled, tells them apart by length,
changes between kinds of characters, coverage by dictionary words, the path
around the string and the neighbouring words.
"""

from __future__ import annotations

from pyspark.ml.classification import RandomForestClassificationModel, RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from storelens.session import checkpointed

SECRET_NAMES = "pass|pwd|secret|token|key|auth|cred|login|bearer"
#: Sixteen or more characters of a key, with a digit and a letter somewhere.
KEY = r"(?<![A-Za-z0-9+/_-])(?=[A-Za-z+/_-]*+[0-9])(?=[0-9+/_-]*+[A-Za-z])[A-Za-z0-9+/_-]{16,}+"
#: The place after a name like password and = or :, and after an opening quote.  The first two conditions only save time.
ASSIGNED = (r"""(?<=[=:>\t "'`])(?<=[=:>][ \t]{0,16}\\?["'`]?)"""
            rf"""(?<=(?i:{SECRET_NAMES})[A-Za-z0-9_.-]{{0,30}}[\\"'`\]]{{0,3}}[ \t]{{0,16}}[=:]{{1,3}}>?[ \t]{{0,16}}\\?["'`]?)""")
#: A whole quoted string, unless it is running text with a key in it, which then counts by itself.
QUOTED = "|".join(rf"(?<=[^\\]{q})(?![^{q}\r\n]*[ \t]{KEY}|{KEY}[ \t])[^{q}\r\n]++(?={q})" for q in "\"'`")
#: Up to a space or quote, without closing punctuation and without a next name=value.  A key in an address counts by itself.
UNBROKEN = (rf"""(?![=:>\\]|[^\s"'`]*[=&?]{KEY})""" r"""[.,;&)\]}]{0,20}+[^\s"'`.:)\]}\\,;&]++"""
            r"""(?:(?:[.:)\]}\\]|[,;&](?!\w{1,40}=))++[^\s"'`.:)\]}\\,;&]++)*+""")
CANDIDATE = f"{ASSIGNED}(?:{QUOTED}|{UNBROKEN})|{KEY}"
CONTEXT_CHARS = 60
#: Words that announce a secret, and words that announce something harmless.
ANNOUNCES = f"(?i)({SECRET_NAMES})"
HARMLESS = r"(?i)(commit|sha|md5|digest|checksum|uuid|file|path|image|version|record|order|build|example|sample)"
#: Bounds of the training sample and of the dictionary learned from it.
SAMPLE_FINDINGS = 6000
DICTIONARY_WORDS = 300
FEATURES = ["n_chars", "changes", "digits", "capitals", "signs", "covered", "slashes", "in_path", "suffixed", "assigned",
            "quoted", "announced", "harmless"]


def find_candidates(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Every candidate with its surroundings: doc_id, finding (its number in the text), before, value, after."""
    text, limit = F.col(text_col), F.lit(CONTEXT_CHARS)
    around = F.split(text, CANDIDATE, -1)
    values = F.regexp_extract_all(text, F.lit(CANDIDATE), F.lit(0))
    contexts = F.transform(around, lambda part: F.struct(F.right(part, limit).alias("tail"), F.left(part, limit).alias("head")))
    return (documents.where(text.rlike(CANDIDATE))
            .select(F.col(id_col).alias("doc_id"), values.alias("found"), contexts.alias("around"))
            .select("doc_id", "around", F.posexplode("found").alias("finding", "value"))
            .select("doc_id", "finding", F.get("around", F.col("finding"))["tail"].alias("before"), "value",
                    F.get("around", F.col("finding") + 1)["head"].alias("after")))


def learn_dictionary(labelled: DataFrame) -> list[str]:
    """The most frequent words of four or more letters around labelled findings."""
    words = F.explode(F.regexp_extract_all(F.lower(F.concat_ws(" ", "before", "after")), F.lit(r"\p{L}{4,}"), F.lit(0)))
    top = labelled.select(words.alias("word")).groupBy("word").count().orderBy(F.desc("count"), "word")
    return [r.word for r in top.limit(DICTIONARY_WORDS).collect()]


def with_features(findings: DataFrame, dictionary: list[str]) -> DataFrame:
    """Add what the forest looks at, as a vector."""
    value = F.col("value")
    kinds = F.regexp_replace(F.regexp_replace(F.regexp_replace(value, "[0-9]+", "0"), "[a-z]+", "a"), "[A-Z]+", "A")
    last_word = F.regexp_extract("before", r"(\S+\s+)?\S*$", 0)

    def share(pattern: str) -> Column:
        return 1 - F.length(F.regexp_replace(F.lower(value), pattern, "")) / F.length(value)

    longest = sorted(dictionary, key=lambda w: (-len(w), w))
    columns = {
        "n_chars": F.length(value), "changes": F.length(kinds) / F.length(value), "digits": share("[0-9]"),
        "capitals": 1 - F.length(F.regexp_replace(value, "[A-Z]", "")) / F.length(value),
        "signs": share(r"[^\p{L}0-9\s]"),
        "covered": share("|".join(longest)) if longest else F.lit(0.0),
        "slashes": F.length(value) - F.length(F.replace(value, F.lit("/"), F.lit(""))),
        "in_path": F.col("before").rlike(r"[/\\.~]$"), "suffixed": F.col("after").rlike(r"^\.[a-z0-9]{2,4}\b"),
        "assigned": F.col("before").rlike(r"[=:]\s*[\"']?$"), "quoted": F.col("before").rlike(r"[\"']$"),
        "announced": last_word.rlike(ANNOUNCES), "harmless": F.concat(last_word, value).rlike(HARMLESS),
    }
    ready = findings.withColumns({f"feature_{k}": F.coalesce(c.cast("double"), F.lit(0.0)) for k, c in columns.items()})
    return VectorAssembler(inputCols=[f"feature_{k}" for k in FEATURES], outputCol="features").transform(ready)


def train_filter(labelled: DataFrame) -> tuple[RandomForestClassificationModel, list[str]] | None:
    """Train on labelled findings (before, value, after, is_secret), at most SAMPLE_FINDINGS of them; None without any."""
    sample = checkpointed(labelled.where("value is not null and is_secret is not null")
                          .select("before", "value", "after", "is_secret")
                          .orderBy(F.xxhash64("value", "before", "after")).limit(SAMPLE_FINDINGS))
    if sample.isEmpty():
        return None
    dictionary = learn_dictionary(sample)
    ready = with_features(sample, dictionary).select("features", F.col("is_secret").cast("double").alias("label"))
    forest = RandomForestClassifier(numTrees=20, maxDepth=6, minInstancesPerNode=2, seed=17)
    return forest.fit(ready), dictionary


def scan_secrets(documents: DataFrame, labelled: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """All candidates of all whole texts, judged.

    Returns doc_id, finding (number of the candidate in its text, from 0),
    masked (its first quarter, four characters at most, and length), value_sha256, score (0 to
    1) and is_secret (score over one half).  NULL and empty texts have no
    candidates; repeated rows are each reported; other columns are ignored.
    Without any labelled finding nothing can be ruled out, and every candidate is
    a secret with score 1.  An empty table gives an empty result.
    """
    judged, score = find_candidates(documents, id_col, text_col), F.lit(1.0)
    if trained := train_filter(labelled):
        forest, dictionary = trained
        judged = forest.transform(with_features(judged, dictionary))
        score = F.get(vector_to_array("probability"), F.lit(1))
    shown = F.least(F.lit(4), F.floor(F.length("value") / 4).cast("int"))
    return judged.select(
        "doc_id", "finding", F.concat(F.left("value", shown), F.lit("..."), F.length("value")).alias("masked"),
        F.sha2("value", 256).alias("value_sha256"), F.coalesce(score, F.lit(0.0)).alias("score")
    ).withColumn("is_secret", F.col("score") > 0.5)
