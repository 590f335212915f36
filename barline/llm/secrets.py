"""Finding credentials in text: patterns propose, a random forest removes false positives.

Everything runs as SQL functions and Spark ML, so texts never leave the JVM. Patterns propose
values that look like keys, and each is described by its length, the transitions between kinds of
character, how much of it dictionary words cover, whether it stands in a path or address, and the
words before it. A random forest learns from labelled findings which of them are credentials.
"""

from __future__ import annotations

from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barline.llm.common import stored

CREDENTIAL_NAMES = ("token|secret|password|passwd|pwd|passphrase|credential|api[_-]?key|"
                    "access[_-]?key|auth[_-]?key|private[_-]?key|client[_-]?secret")
PADDING = r"=++(?![A-Za-z0-9+/_\-])"
# A private key block with all its header lines; a quoted value after a credential's name; a run of 11
# or more key characters with a letter and a digit; any other value directly after ``name=`` that isn't
# a plain word. '=' belongs to a run only as padding at its end, so the value of ``name=value`` is a run of
# its own. Full stops after a run are not part of it.
CANDIDATES = (
    r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----(?:[^-]++|-(?!----(?:BEGIN|END) ))*+-----END [A-Z ]{0,20}PRIVATE KEY-----"
    r"|(?<=[\x22'])(?<=(?i:" + CREDENTIAL_NAMES + r")\x22?\s{0,3}[=:]\s{0,3}[\x22'])[^\s\x22']{8,}"
    r"|(?<![A-Za-z0-9+/_.\-])(?=[A-Za-z+/_.\-]*+[0-9])(?=[0-9+/_.\-]*+[A-Za-z])"
    r"(?=[A-Za-z0-9+/_.\-]{10}(?:\.*+[A-Za-z0-9+/_\-]|" + PADDING + r"))"
    r"(?:\.*+[A-Za-z0-9+/_\-]++)++(?:" + PADDING + r")?+"
    r"|(?<=[=:])(?<=(?i:" + CREDENTIAL_NAMES + r")[=:])(?=[A-Za-z]*+[^A-Za-z\s\x22'&,;<>][^\s\x22'&,;<>])[^\s\x22'&,;<>]{8,}")
# Noncharacters that mark where a candidate begins and ends.
OPEN, CLOSE = "\ufdd0", "\ufdd1"
# Published formats of widely used keys: cloud access keys, code hosts, chat, payments, signed
# web tokens.
KNOWN_FORMATS = (r"^(AKIA|ASIA)[0-9A-Z]{16}$|^gh[pousr]_[A-Za-z0-9]{36,}$|^glpat-[\w-]{20,}$"
                 r"|^xox[abprs]-[\w-]{10,}$|^[sr]k_live_[A-Za-z0-9]{16,}$|^AIza[\w-]{35}$"
                 r"|^eyJ[\w-]+\.eyJ[\w-]+\.[\w-]+$|^-----BEGIN ")
PLACEHOLDERS = r"(?i)example|sample|dummy|placeholder|changeme|your[_-]|xxxx|0123456789|abcdef012"
CONTEXT_CHARS = 48
DICTIONARY_WORDS = 2_000
# Most labelled findings of each label that a forest is fitted on, chosen by a hash.
TRAINING_FINDINGS = 20_000
FEATURES = ["length", "digit_share", "upper_share", "transitions", "dictionary_share", "in_path",
            "slashes", "after_name", "assigned", "quoted", "placeholder"]


def _marked(text: Column) -> Column:
    """The text in pieces: what stands before the first candidate, then each candidate with what follows it.

    A candidate ends at CLOSE. One pass of the pattern finds all of them, however long the text is.
    """
    plain = F.when(F.contains(text, F.lit(OPEN)) | F.contains(text, F.lit(CLOSE)), F.translate(text, OPEN + CLOSE, "")
                   ).otherwise(text)
    return F.split(F.regexp_replace(plain, CANDIDATES, f"{OPEN}$0{CLOSE}"), OPEN)


def propose(docs: DataFrame) -> DataFrame:
    """``(doc_id, value, before)``: each document's distinct candidates and the text before them.

    ``before`` goes back to the start of the previous candidate at most, and belongs to the first place of
    a value. Texts without a candidate, null and empty texts give no row; rows that share a ``doc_id`` are
    one document.
    """
    pieces = docs.select("doc_id", _marked(F.col("text").cast("string")).alias("pieces"))
    found = F.zip_with(F.expr("slice(pieces, 1, size(pieces) - 1)"), F.expr("slice(pieces, 2, size(pieces) - 1)"),
                       lambda last, own: F.struct(
                           F.substring_index(own, CLOSE, 1).alias("value"),
                           F.right(F.replace(last, F.lit(CLOSE), F.lit("")), F.lit(CONTEXT_CHARS)).alias("before")))
    return (pieces.select("doc_id", F.posexplode(found).alias("place", "found"))
            .groupBy("doc_id", "found.value").agg(F.min_by("found.before", F.struct("place", "found.before")).alias("before")))


def dictionary(findings: DataFrame, least: int = 5) -> str:
    """The commonest words of four or more letters beside findings, as one text."""
    words = (findings.select(F.explode(F.regexp_extract_all(
        F.lower("before"), F.lit(r"(?<![\w])\p{L}{4,}(?=\s)"), F.lit(0))).alias("word"))
        .groupBy("word").count().where(F.col("count") >= least)
        .orderBy(F.desc("count"), "word").limit(DICTIONARY_WORDS).collect())
    return " ".join(row["word"] for row in words)


def describe(findings: DataFrame, words: str) -> DataFrame:
    """``findings`` with the columns of :data:`FEATURES`."""
    value, before = F.col("value"), F.col("before")
    share = lambda pattern: F.regexp_count(value, F.lit(pattern)) / F.length(value)
    flag = lambda condition: condition.cast("double")
    runs = F.filter(F.regexp_extract_all(F.lower(value), F.lit(r"\p{L}{4,}"), F.lit(0)),
                    lambda x: F.array_contains(F.split(F.lit(words), " "), x))
    covered = F.aggregate(runs, F.lit(0), lambda total, x: total + F.length(x))
    return findings.withColumns({
        "length": F.length(value).cast("double"),
        "digit_share": share("[0-9]"),
        "upper_share": share("[A-Z]"),
        "transitions": share("[a-z](?=[^a-z])|[A-Z](?=[^A-Z])|[0-9](?=[^0-9])"),
        "dictionary_share": covered / F.length(value),
        "in_path": flag(before.rlike(r"[/@.\\]$") | value.rlike(r"^(www\.|[a-z]+\.[a-z]+/)")),
        "slashes": F.regexp_count(value, F.lit("/")).cast("double"),
        "after_name": flag(before.rlike(rf"(?i)({CREDENTIAL_NAMES})\W*$")),
        "assigned": flag(before.rlike(r"[=:]\s*[\x22']?$")),
        "quoted": flag(before.rlike(r"[\x22']$")),
        "placeholder": flag(value.rlike(PLACEHOLDERS)),
    })


def rule_label() -> Column:
    """1 for plain credentials, 0 for plain false positives, null where the rules can't tell.

    For corpora without reviewed findings; these labels only train the forest.
    """
    random = (F.col("transitions") + F.col("digit_share") > 0.3) & (F.col("dictionary_share") < 0.3)
    return (F.when(F.col("placeholder") > 0, 0.0)
            .when(F.col("value").rlike(KNOWN_FORMATS), 1.0)
            .when((F.col("after_name") > 0) & (F.col("assigned") > 0) & random, 1.0)
            .when((F.col("after_name") == 0) & (F.col("assigned") == 0), 0.0))


def training_sample(labelled: DataFrame) -> DataFrame:
    """Distinct labelled findings, at most TRAINING_FINDINGS of each label, with a ``weight``.

    Both labels weigh the same in total, so that rare credentials count as much as the many false
    positives beside them. Copies of a value with equal features are one finding.
    """
    distinct = labelled.select(*FEATURES, F.col("label").cast("double").alias("label"),
                               "value").distinct()
    of_label = lambda x: (distinct.where(F.col("label") == x)
                          .orderBy(F.xxhash64("value", *FEATURES), "value").limit(TRAINING_FINDINGS))
    sample = stored(of_label(0.0).unionByName(of_label(1.0)), "labelled_findings")
    counts = {r["label"]: r["count"] for r in sample.groupBy("label").count().collect()}
    most = max(counts.values(), default=0)
    return sample.withColumn("weight", F.when(F.col("label") == 1, most / counts.get(1.0, 1))
                             .otherwise(most / counts.get(0.0, 1)))


def find_secrets(docs: DataFrame, labelled: DataFrame | None = None, threshold: float = 0.5,
                 trees: int = 40) -> DataFrame:
    """``(doc_id, value, before, <features>, score, is_secret)`` for every candidate.

    ``labelled`` holds reviewed findings: ``value``, ``before`` and ``label`` (1 or 0). Without
    it, :func:`rule_label` labels the corpus's own findings. If all labels agree there is nothing
    to learn and that label is the score; without any labels the score is 0. A value that a
    document repeats is one finding. Tables without a candidate give an empty result.
    """
    found = stored(propose(docs), "findings")
    words = dictionary(found)
    described = stored(describe(found, words), "described_findings")
    training = (described.withColumn("label", rule_label()) if labelled is None
                else describe(labelled, words))
    training = training_sample(training)
    assemble = VectorAssembler(inputCols=FEATURES, outputCol="features")
    classes = [r["label"] for r in training.select("label").distinct().collect()]
    if len(classes) < 2:
        score = F.lit(float(classes[0]) if classes else 0.0)
        scored = described.withColumn("score", score)
    else:
        forest = RandomForestClassifier(numTrees=trees, maxDepth=8, seed=42, featuresCol="features",
                                        labelCol="label", weightCol="weight"
                                        ).fit(assemble.transform(training))
        scored = (forest.transform(assemble.transform(described))
                  .withColumn("score", vector_to_array("probability")[1]))
    return scored.select("doc_id", "value", "before", *FEATURES, "score").withColumn(
        "is_secret", F.col("score") >= threshold)


def redact_secrets(docs: DataFrame, replacement: str = "[secret]", **options) -> DataFrame:
    """``docs`` with every found secret replaced in ``text`` and ``n_chars`` brought up to date.

    Every row and column stays. Texts without a secret are unchanged.
    """
    secrets = find_secrets(docs, **options).where("is_secret").select(F.col("doc_id").alias("_id"), "value")
    key = F.struct("_id", F.xxhash64("_text").alias("hash"), F.length("_text").alias("chars"))
    texts = (docs.select(F.col("doc_id").alias("_id"), F.col("text").alias("_text"))
             .join(secrets.select("_id").distinct(), "_id", "left_semi").distinct())
    pieces = texts.select(key.alias("_key"), F.posexplode(_marked(F.col("_text"))).alias("place", "piece")).select(
        "_key", F.col("_key._id").alias("_id"), "place", F.when(F.col("place") > 0, F.substring_index("piece", CLOSE, 1)).alias("value"),
        F.when(F.col("place") > 0, F.expr(f"substring(piece, length(substring_index(piece, '{CLOSE}', 1)) + 2)"))
        .otherwise(F.col("piece")).alias("rest"))
    # A secret that isn't a candidate by itself can stand elsewhere as plain text; there are few of these.
    alone = secrets.where(F.size(_marked(F.concat(F.lit(" "), "value", F.lit(" ")))) == 1).groupBy("_id").agg(
        F.sort_array(F.collect_set("value"), asc=False).alias("_alone"))
    marked = secrets.withColumn("_secret", F.lit(True))
    cleaned = F.aggregate(F.coalesce("_alone", F.array().cast("array<string>")), F.col("rest"),
                          lambda t, x: F.replace(t, x, F.lit(replacement)))
    part = F.concat(F.coalesce(F.when(F.col("_secret"), replacement).otherwise(F.col("value")), F.lit("")), cleaned)
    redacted = (pieces.join(marked, ["_id", "value"], "left").join(alone, "_id", "left")
                .groupBy("_key").agg(F.array_join(F.sort_array(F.collect_list(F.struct("place", part.alias("part")))).getField("part"), "")
                                     .alias("_redacted")))
    out = docs.withColumn("_key", F.struct(F.col("doc_id").alias("_id"), F.xxhash64("text").alias("hash"),
                                           F.length("text").alias("chars"))).join(redacted, "_key", "left").drop("_key")
    if "n_chars" in docs.columns:
        out = out.withColumn("n_chars", F.when(F.col("_redacted").isNull(), F.col("n_chars"))
                             .otherwise(F.length("_redacted")).cast(docs.schema["n_chars"].dataType))
    return out.withColumn("text", F.coalesce("_redacted", "text")).drop("_redacted")
