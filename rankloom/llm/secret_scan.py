"""Secrets in texts: long credential-like strings, with false positives removed by a random forest.

Everything runs on built-in expressions and Spark ML. A candidate is a run of 20 or more characters that keys
are written in, or a shorter value assigned to a credential's name. The forest judges it by its length, its character transitions, how much of it is made of words
that the corpus itself uses, the path it comes from and the words around it.
"""

from __future__ import annotations

from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rankloom.session import cut_lineage

RUN = "[A-Za-z0-9+/_=-]{20,}"
SPACES = "[\\x20\\x09-\\x0D]+"
CREDENTIAL = "(?i)(token|secret|passw|pwd|api.?key|private.?key|access.?key|auth|credential|bearer|signature)"
#: Keys that show by their form what they are.
KEY_FORMAT = ("(^|[^A-Za-z0-9])((AKIA|ASIA)[0-9A-Z]{16}|gh[opsur]_[A-Za-z0-9]{30}|github_pat_[A-Za-z0-9_]{20}|glpat-[\\w-]{20}|"
              "xox[abeprs]-[\\w-]{10}|[rs]k_live_[A-Za-z0-9]{16}|AIza[\\w-]{35}|npm_[A-Za-z0-9]{36}|hf_[A-Za-z0-9]{30})")
WEB_TOKEN = "eyJ[\\w-]+\\.eyJ[\\w-]+\\.[\\w-]+"
#: A private key: its first line, headers, long lines of base64 and the last line before its end, which may be short.
PRIVATE_KEY = ("-----BEGIN[A-Z0-9 ]* PRIVATE KEY(?: BLOCK)?-----(?:\\s+[A-Za-z-]+: [^\\n]*){0,9}"
               "(?:\\s+[A-Za-z0-9+/=]{20,}){1,400}(?:\\s+[A-Za-z0-9+/=]+(?=\\s*-----END))?")
ASSIGNED = ("(?i)(?:passw(?:or)?d|passphrase|pwd|secret|token|api[_-]?key|access[_-]?key|private[_-]?key|credential|auth(?!or))"
            "[\\w.\\])-]*[\"'`]?\\s*[=:]")
#: The value at the end of a word and the two before it.
SHORT_VALUE = ASSIGNED + "=?>? ?[\"'`]?([\\w+/=@!#$%^&*.~?-]{6,})[^ ]*$"
#: The columns key_format and assigned are left out, as findings without a review are labelled by them.
FEATURES = ["length", "digits", "kinds", "letters_to_digits", "case_changes", "distinct", "known", "named", "quoted",
            "path_depth", "path_sample"]
REPLACEMENT = "[SECRET]"


def candidates(docs: DataFrame, path: str = "source") -> DataFrame:
    """Every candidate in every whole text: ``(doc_id, path, pos, word, before, after, nth, value, key_format)``.

    ``pos`` is the place of its word in the text, ``before`` the two words in front of it. ``key_format`` is 1 for
    keys of a known form and for the lines of a private key.
    """
    words = docs.where(F.col("text").rlike(RUN) | F.col("text").rlike(ASSIGNED)).select(
        "doc_id", F.coalesce(F.col(path).cast("string"), F.lit("")).alias("path"), F.split("text", SPACES).alias("words"),
        F.col("text").rlike(ASSIGNED).alias("assigns"),
        F.when(F.col("text").contains("PRIVATE KEY"), F.regexp_extract_all("text", F.lit(PRIVATE_KEY), 0)).alias("keys"))

    def around(word: Column, i: Column) -> Column:
        near = [F.coalesce(F.get("words", i + k), F.lit("")) for k in (-2, -1, 1)]
        before = F.concat_ws(" ", *near[:2])
        short = F.when(F.col("assigns") & (word.rlike("[=:]") | near[1].rlike("[=:]>?$")),
                       F.regexp_extract(F.concat_ws(" ", before, word), SHORT_VALUE, 1)).otherwise("")
        # the last line of a private key may have any length
        last = near[2].startswith("-----END") & F.exists("keys", lambda k: k.endswith(word))
        values = (F.when(word.rlike(RUN), F.regexp_extract_all(word, F.lit(f"({RUN})"), 1))
                  .when(last, F.array(word)).when(short != "", F.array(short)))
        return F.struct(i.alias("pos"), word.alias("word"), before.alias("before"), near[2].alias("after"),
                        values.alias("values"))

    found = F.filter(F.transform("words", around), lambda x: x["values"].isNotNull())
    in_key = F.coalesce(F.exists("keys", lambda k: k.contains(F.col("value"))), F.lit(False))
    known = F.col("value").rlike(KEY_FORMAT) | (F.col("word").rlike(WEB_TOKEN) & F.col("value").contains("eyJ")) | in_key
    return (words.select("doc_id", "path", "keys", F.explode(found).alias("x")).select("doc_id", "path", "keys", "x.*")
            .select("*", F.posexplode("values").alias("nth", "value"))
            .withColumn("key_format", known.cast("double")).drop("keys", "values"))


def corpus_words(docs: DataFrame, min_docs: int = 3) -> DataFrame:
    """Lower-case words of four letters or more that at least ``min_docs`` documents use."""
    words = F.array_distinct(F.split(F.lower("text"), "[^\\p{L}]+"))
    return (docs.select(F.explode(F.filter(words, lambda w: F.char_length(w) >= 4)).alias("part"))
            .groupBy("part").count().where(F.col("count") >= min_docs).select("part"))


def describe(found: DataFrame, known_words: DataFrame) -> DataFrame:
    """Add the columns FEATURES and ``assigned`` to candidates."""
    found = cut_lineage(found.withColumn("row", F.monotonically_increasing_id()))
    parts = found.select("row", F.explode(F.split(F.lower("value"), "[^a-z]+")).alias("part"))
    known = (parts.where(F.char_length("part") >= 4).join(known_words, "part", "left_semi")
             .groupBy("row").agg(F.sum(F.char_length("part")).alias("letters")))
    length = F.char_length("value")

    def count(pattern: str) -> Column:
        return F.regexp_count("value", F.lit(pattern)).cast("double")

    kinds = sum((F.col("value").rlike(p).cast("double") for p in ("[a-z]", "[A-Z]", "[0-9]", "[+/_=-]")), F.lit(0.0))
    return found.join(known, "row", "left").drop("row").select(
        "*", length.cast("double").alias("length"), (count("[0-9]") / length).alias("digits"), kinds.alias("kinds"),
        (count("(?<=[A-Za-z])(?=[0-9])|(?<=[0-9])(?=[A-Za-z])") / length).alias("letters_to_digits"),
        (count("(?<=[a-z])(?=[A-Z])|(?<=[A-Z])(?=[a-z])") / length).alias("case_changes"),
        (F.size(F.array_distinct(F.split("value", ""))) / length).alias("distinct"),
        (F.coalesce("letters", F.lit(0)) / length).alias("known"),
        F.concat_ws(" ", "before", "word").rlike(CREDENTIAL).cast("double").alias("named"),
        (F.col("before").rlike("[=:]$") | F.col("word").rlike("[\\w\"'][=:][\"']?" + RUN)
         | ((length < 20) & (F.col("key_format") == 0))).cast("double").alias("assigned"),
        F.col("word").rlike("[\"'`]" + RUN + "[\"'`]").cast("double").alias("quoted"),
        F.regexp_count("path", F.lit("/")).cast("double").alias("path_depth"),
        F.col("path").rlike("(?i)(test|example|sample|fixture|mock|docs?/)").cast("double").alias("path_sample"),
    ).drop("letters")


def label_assignments(described: DataFrame) -> DataFrame:
    """Label findings where no reviewed ones exist: 1 for a value with digits assigned to a credential's name.

    Short values must have other characters too. Keys of a known form are secrets wherever they are.
    """
    return described.withColumn("label", F.expr(
        "greatest(key_format, named * assigned * cast(digits > 0 AND (digits < 1 OR length >= 20) AS double))"))


def training_sample(labelled: DataFrame, max_findings: int) -> DataFrame:
    """``(label, *FEATURES, weight)``: different findings of each label, the same ones each time.

    Each label has up to half of ``max_findings``, however rare it is. Weights add up to its number of rows.
    """
    counted = cut_lineage(labelled.groupBy("label", *FEATURES).agg(F.count("*").alias("n")))
    of_label = [counted.where(F.col("label") == label).orderBy(F.xxhash64(*FEATURES)).limit(max_findings // 2)
                for label in (0, 1)]
    drawn = cut_lineage(of_label[0].unionByName(of_label[1]))
    part = drawn.groupBy("label").agg(F.sum("n").alias("drawn")).join(
        counted.groupBy("label").agg(F.sum("n").alias("all")), "label")
    return cut_lineage(drawn.join(F.broadcast(part), "label").select(
        "label", *FEATURES, (F.col("n") * F.col("all") / F.col("drawn")).alias("weight")))


def judge(described: DataFrame, labelled: DataFrame, max_findings: int = 20_000) -> DataFrame:
    """Add ``score``, the share of trees that take a candidate for a secret, and ``is_secret``.

    ``labelled`` has FEATURES and ``label`` (1 secret, 0 false positive). If all its rows have one label, that
    label is the score.
    """
    sample = training_sample(labelled, max_findings)
    low, high = sample.agg(F.min("label"), F.max("label")).first()
    if low == high:
        return described.withColumns({"score": F.lit(float(high or 0)), "is_secret": F.lit(bool(high))})
    vectors = VectorAssembler(inputCols=FEATURES, outputCol="features")
    forest = RandomForestClassifier(numTrees=24, maxDepth=6, seed=7, weightCol="weight").fit(vectors.transform(sample))
    scored = forest.transform(vectors.transform(described))
    return (scored.withColumn("score", vector_to_array("probability")[1]).withColumn("is_secret", F.col("score") > 0.5)
            .drop("features", "rawPrediction", "probability", "prediction"))


def find_secrets(docs: DataFrame, labelled: DataFrame | None = None) -> DataFrame:
    """Judge all candidates of all documents; a null text has none.

    Returns a row per candidate: the columns of :func:`candidates`, FEATURES, ``score`` and ``is_secret``.
    Without reviewed findings the forest learns from :func:`label_assignments`.
    """
    described = cut_lineage(describe(candidates(docs), corpus_words(docs)))
    if labelled is not None:
        return judge(described, labelled)
    # Keys of a known form may be too few for most trees to learn them.
    return judge(described, label_assignments(described)).withColumns({
        "score": F.greatest("score", "key_format"), "is_secret": F.col("is_secret") | (F.col("key_format") == 1)})


def redact(docs: DataFrame, findings: DataFrame) -> DataFrame:
    """Replace every secret by a mark: long ones wherever their document has them, others only where they were found.

    Other texts and columns stay as they are.
    """
    long = F.char_length("value") >= 20
    # longer values first, as one may contain another
    values = F.array_sort(F.collect_set(F.when(long, F.struct((-F.char_length("value")).alias("n"), F.col("value").alias("v")))))
    places = F.collect_set(F.when(~long, F.struct("pos", F.col("value").alias("v"))))
    secrets = findings.where("is_secret").groupBy("doc_id").agg(values.alias("_long"), places.alias("_short"))

    def hide(text: Column, secret: Column) -> Column:
        return F.replace(text, secret["v"], F.lit(REPLACEMENT))

    def hide_here(piece: Column, i: Column) -> Column:
        return F.aggregate(F.filter("_short", lambda s: s["pos"] == i), piece, hide)

    # Each piece is a word with the space after it, numbered as in candidates().
    pieces = F.split("text", "(?<=[\\x20\\x09-\\x0D])(?=[^\\x20\\x09-\\x0D])")
    text = F.when(F.size("_short") > 0, F.array_join(F.transform(pieces, hide_here), "")).otherwise(F.col("text"))
    clean = F.aggregate("_long", text, hide)
    return (docs.join(secrets, "doc_id", "left")
            .withColumn("text", F.when(F.col("_long").isNull(), F.col("text")).otherwise(clean)).select(docs.columns))
