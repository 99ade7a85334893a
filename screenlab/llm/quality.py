"""Quality rules on texts, as built-in column functions only.

Fixed rules reject texts that are too short or mostly repeat themselves.  The rest
are compared with their language: a text's histogram of character classes and of
common words should lie near the average histogram of the corpus in that language.
The measure is the Jensen-Shannon distance, 0 for equal and 1 for disjoint
histograms.  By chance alone it falls with the root of a text's length, so distances are
judged times that root, and texts too short for a comparison are left out of it.  How far
is too far follows from the spread of all texts in the language.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from screenlab.session import materialize

WHITE_SPACE = r"[\x20\x09-\x0D]+"
#: Words in a window; a power of two.
WINDOW = 8

#: Frequent function words by language.
COMMON_WORDS = {
    "de": ["der", "die", "und", "in", "den", "von", "zu", "das", "mit", "sich", "des", "auf", "für", "ist", "im", "nicht"],
    "en": ["the", "of", "and", "to", "in", "a", "is", "that", "for", "it", "was", "on", "with", "as", "be", "by"],
    "es": ["de", "la", "que", "el", "en", "y", "a", "los", "se", "del", "las", "un", "por", "con", "no", "una"],
    "fr": ["de", "la", "le", "et", "les", "des", "en", "un", "du", "une", "que", "est", "pour", "qui", "dans", "par"],
}
#: Character classes as regular expression sets.  White space comes before them and all other characters after.
CHARACTER_CLASSES = [r"a-z\p{Ll}", r"A-Z\p{Lu}", r"0-9\p{Nd}", r".,;:?'\"()-"]

#: Words from which a text is compared with its language.
MIN_WORDS_CLASSES, MIN_WORDS_COMMON = 30, 100
#: A distance is too far when its logarithm lies this many times further above the median than the upper quartile does.
SPREAD = 3.5
#: Distances times the root of the words that never reject, however alike the texts of a language are.
MIN_CLASS_LIMIT, MIN_COMMON_LIMIT = 1.0, 2.5
#: Texts that a language needs before its averages count as a reference.
MIN_REFERENCE_TEXTS = 20

MEASURES = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "class_distance", "common_distance"]


def _shares(counts: Column, total: Column) -> Column:
    return F.transform(counts, lambda n: F.try_divide(n, total))


def jensen_shannon(p: Column, q: Column) -> Column:
    """Distance between two histograms given as arrays of shares."""

    def part(a: Column, b: Column) -> Column:
        return F.when(a > 0, a * F.log2(2 * a / (a + b))).otherwise(0.0)

    terms = F.zip_with(p, q, lambda a, b: part(a, b) + part(b, a))
    return F.sqrt(F.greatest(F.lit(0.0), F.aggregate(terms, F.lit(0.0), lambda s, x: s + x) / 2))


def _with_words(docs: DataFrame, text: str, lang: str) -> DataFrame:
    """The whole row, its text without null, its language and its words."""
    rows = docs.select(F.struct("*").alias("row"), F.coalesce(F.col(text), F.lit("")).alias("text"), F.col(lang).alias("lang"))
    return rows.withColumn("words", F.array_remove(F.split("text", WHITE_SPACE), ""))


def _with_histograms(rows: DataFrame) -> DataFrame:
    """Add n_words and the text's shares of character classes and of its language's common words."""
    every = sorted({w for words in COMMON_WORDS.values() for w in words})
    lists = F.create_map(*[x for k, v in COMMON_WORDS.items() for x in (F.lit(k), F.array(*map(F.lit, v)))])
    rows = rows.withColumns(
        {
            "n_words": F.size("words").cast("long"),
            "n_text": F.length("text"),
            "joined": F.array_join("words", ""),
            "common": F.filter("words", lambda w: F.lower(w).isin(every)),
            "listed": F.element_at(lists, F.col("lang")),
        }
    )
    # Each class is counted by what its removal takes away, so the text left to search soon shrinks.
    left, counts = "joined", [F.col("n_text") - F.length("joined")]
    for i, characters in enumerate(CHARACTER_CLASSES):
        rows = rows.withColumn(f"left_{i}", F.regexp_replace(left, f"[{characters}]+", ""))
        counts.append(F.length(left) - F.length(f"left_{i}"))
        left = f"left_{i}"
    counted = F.transform("listed", lambda c: F.size(F.filter("common", lambda w: F.lower(w) == c)))
    rows = rows.withColumn("per_word", F.when(F.size("common") >= 0, counted))
    other = F.col("n_words").cast("int") - F.aggregate("per_word", F.lit(0), lambda s, x: s + x)
    return rows.withColumns(
        {
            "classes": _shares(F.array(*counts, F.length(left)), F.col("n_text")),
            "common_words": _shares(F.concat(F.col("per_word"), F.array(other)), F.col("n_words")),
        }
    )


def _distances(rows: DataFrame) -> DataFrame:
    """Add each text's distances from the usual histograms of its language."""
    return rows.withColumns(
        {
            "class_distance": F.when(F.col("n_words") >= MIN_WORDS_CLASSES, jensen_shannon(F.col("classes"), F.col("usual_classes"))),
            "common_distance": F.when(F.col("n_words") >= MIN_WORDS_COMMON, jensen_shannon(F.col("common_words"), F.col("usual_common_words"))),
        }
    )


def _scaled(distance: str) -> Column:
    return F.col(distance) * F.sqrt("n_words")


def language_references(docs: DataFrame, text: str = "text", lang: str = "lang") -> DataFrame:
    """Usual histograms of the corpus and limits of the distance from them: at most one row for each language of `COMMON_WORDS`.

    Each bin holds the median share over the texts of enough words (to 0.1 % in rank), so
    neither long texts nor a large minority of junk moves the reference.  The limits follow
    from quartiles for the same reason.
    """
    known = docs.filter(F.col(lang).isin(*COMMON_WORDS))
    texts = _with_histograms(_with_words(known, text, lang)).filter(F.col("n_words") >= MIN_WORDS_CLASSES)
    texts = materialize(texts.select("lang", "n_words", "classes", "common_words"))
    bins = {"classes": len(CHARACTER_CLASSES) + 2, "common_words": 1 + max(map(len, COMMON_WORDS.values()))}
    medians = [F.array(*[F.percentile_approx(F.get(h, F.lit(i)), 0.5, 1000) for i in range(n)]).alias(h) for h, n in bins.items()]
    usual = texts.filter(F.col("n_words") >= MIN_WORDS_COMMON).groupBy("lang").agg(F.count("*").alias("texts"), *medians)
    total = lambda h: F.aggregate(h, F.lit(0.0), lambda s, x: s + x)
    usual = usual.filter(F.col("texts") >= MIN_REFERENCE_TEXTS).select("lang", *[_shares(F.col(h), total(h)).alias(f"usual_{h}") for h in bins])

    def limit(distance: str, least: float) -> Column:
        quartiles = F.percentile_approx(F.log(F.greatest(_scaled(distance), F.lit(0.1))), [0.5, 0.75], 1000)
        return F.greatest(F.exp(quartiles[0] + SPREAD * (quartiles[1] - quartiles[0])), F.lit(least))

    return _distances(texts.join(F.broadcast(usual), "lang")).groupBy("lang").agg(
        *[F.first(f"usual_{h}").alias(f"usual_{h}") for h in bins],
        limit("class_distance", MIN_CLASS_LIMIT).alias("class_limit"),
        limit("common_distance", MIN_COMMON_LIMIT).alias("common_limit"),
    )


def _repeated_words(rows: DataFrame) -> DataFrame:
    """Add n_repeat_words: words covered by windows of `WINDOW` words that the text has twice or more.

    Equal windows are neighbours once their hashes are sorted; only texts that have
    any are sorted.
    """
    rows = rows.withColumn("hashes_1", F.transform("words", lambda w: F.xxhash64(w)))
    for n in (2**k for k in range(WINDOW.bit_length() - 1)):  # hashes of 2n words from those of n
        later = F.slice(f"hashes_{n}", 1 + n, F.size(f"hashes_{n}"))
        rows = rows.withColumn(f"hashes_{2 * n}", F.zip_with(f"hashes_{n}", later, lambda a, b: F.xxhash64(a, b)))
    whole = F.greatest(F.col("n_words").cast("int") - (WINDOW - 1), F.lit(0))
    rows = rows.withColumn("windows", F.slice(f"hashes_{WINDOW}", 1, whole))
    placed = F.transform("windows", lambda h, i: F.struct(h.alias("h"), i.alias("i")))
    rows = rows.withColumn("placed", F.when(F.size(F.array_distinct("windows")) < F.size("windows"), F.sort_array(placed)))

    def twin(x: Column, k: Column) -> Column:
        before = F.when(k > 0, F.get("placed", k - 1)["h"])
        return F.coalesce(x["h"] == before, F.lit(False)) | F.coalesce(x["h"] == F.get("placed", k + 1)["h"], F.lit(False))

    starts = F.sort_array(F.transform(F.filter("placed", twin), lambda x: x["i"]))
    none = F.struct(F.lit(-WINDOW).alias("last"), F.lit(0).cast("long").alias("words"))
    covered = F.aggregate(
        starts, none, lambda s, i: F.struct(i.alias("last"), (s["words"] + F.least(F.lit(WINDOW), i - s["last"])).alias("words"))
    )
    return rows.withColumn("n_repeat_words", F.coalesce(covered["words"], F.lit(0).cast("long")))


def quality_rules(docs: DataFrame, text: str = "text", lang: str = "lang", name: str = "quality") -> DataFrame:
    """Add the struct `name` with each text's measures, its distances and the verdict `kept`.

    A null text counts as empty and, as a text below 20 words, is rejected.  Distances
    are null, and do not reject, where the text is too short for them or the corpus
    has no reference for its language (null and unlisted languages included).  All
    rows and columns stay; a column already called `name` is replaced.
    """
    rows = _repeated_words(_with_histograms(_with_words(docs, text, lang)))
    rows = rows.join(F.broadcast(language_references(docs, text, lang)), "lang", "left")
    rows = rows.withColumn("lines", F.filter(F.split("text", "\n"), lambda x: x.rlike(r"[^\x20\x09-\x0D]")))
    n_words, repeats = F.col("n_words"), F.col("n_repeat_words")
    measures = {
        "word_chars": F.length("joined").cast("long"),
        "n_symbols": F.length(F.regexp_replace("joined", r"[^#*$%&|<>]+", "")).cast("long"),
        "n_dup_lines": (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long"),
        "base_failed": (n_words < 20) | (100 * repeats > 30 * n_words),
    }
    rows = _distances(rows.withColumns(measures))
    far = (_scaled("class_distance") > F.col("class_limit")) | (_scaled("common_distance") > F.col("common_limit"))
    rows = rows.withColumn("kept", ~(F.col("base_failed") | F.coalesce(far, F.lit(False))))
    columns = [F.col("row")[c].alias(c) for c in docs.columns if c != name]
    return rows.select(*columns, F.struct(*MEASURES).alias(name))


def keep_good_texts(docs: DataFrame, text: str = "text", lang: str = "lang") -> DataFrame:
    """The rows whose text passes the quality rules, with their columns as they are."""
    # Spark would copy a plain filter on the verdict, with all it is computed from, below every
    # step of that computation, and plan for minutes.  It does not move one past row numbers.
    judged = quality_rules(docs, text, lang, "_quality").withColumn("_row", F.monotonically_increasing_id())
    return judged.filter("_quality.kept and _row >= 0").drop("_quality", "_row")


def quality_report(docs: DataFrame) -> DataFrame:
    """Per document its measures and verdict as columns."""
    return quality_rules(docs.select("doc_id", "text", "lang")).select("doc_id", "quality.*")
