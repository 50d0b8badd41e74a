"""Secrets in text: known forms by pattern, unknown ones by a battery of randomness tests.

Keys and passwords drawn at random look random; words, names and paths do not.
Every long unbroken token is tested against the alphabet of the encoding it
seems to use (decimal, hexadecimal, base32, letters of one case and digits, or
base64):

* chi-squared: are the alphabet's characters used evenly?
* runs: does the text change between the alphabet's halves as often as chance would?
* serial correlation: does a character's place in the alphabet say anything about the next one's?

The three are combined into one p-value, and randomness is rejected under
Benjamini-Hochberg control within each length class over the whole corpus, so
long tokens, on which the tests are sharp, do not loosen the decision on short
ones.  What stays unrejected and mixes letters with digits is reported.

Everything is DataFrame expressions; only tokens of 20 characters or more are tested.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from logwarden.llm.tables import numbered, read_table, text_of
from logwarden.session import materialize


@dataclass(frozen=True)
class Form:
    """A known form of secret; ``accept`` tells from a match whether it is long enough."""

    kind: str
    pattern: str
    accept: str


#: Known forms, in the order in which spans with the same start are listed.
FORMS = (
    Form(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        r"""[:=]\x20*["']?[A-Za-z0-9+/_.=-]{8,}$""",
    ),
    Form("access", r"AKIA[A-Z0-9]{12,}", ""),
    Form("hex", r"(?<![0-9a-f])[0-9a-f]{32,}", ""),
)
#: Tokens the randomness tests look at.
TOKEN = r"(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{20,}"
#: Encodings from the narrowest: name, pattern of all its characters, the alphabet in order.
ENCODINGS = (
    ("decimal", "^[0-9]+$", "0123456789"),
    ("hexadecimal", "^[0-9a-f]+$", "0123456789abcdef"),
    ("base36", "^[0-9a-z]+$", "0123456789abcdefghijklmnopqrstuvwxyz"),
    ("upper-case hexadecimal", "^[0-9A-F]+$", "0123456789ABCDEF"),
    ("base32", "^[A-Z2-7]+$", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"),
    ("upper-case base36", "^[0-9A-Z]+$", "0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZ"),
    ("base64", "^[A-Za-z0-9+/]+$", "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/"),
    ("base64 for addresses", "^[A-Za-z0-9_-]+$", "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789-_"),
    ("mixed", "^.+$", "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/-_"),
)


def match_spans(text: Column, pattern: str) -> Column:
    """Array of (start, end, found) of a pattern's matches, in code points, the end exclusive.

    What lies between the matches gives their places: each match starts after
    all earlier gaps and matches.
    """
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    gaps = F.transform(F.split(text, pattern, -1), F.char_length)
    start = F.struct(F.lit(0).alias("end"), F.array().cast("array<struct<start:int,end:int,found:string>>").alias("spans"))
    steps = F.transform(found, lambda m, i: F.struct(F.get(gaps, i).alias("gap"), m.alias("found")))
    return F.when(
        text.rlike(pattern),
        F.aggregate(
            steps,
            start,
            lambda seen, s: F.struct(
                (seen["end"] + s["gap"] + F.char_length(s["found"])).alias("end"),
                F.concat(
                    seen["spans"],
                    F.array(
                        F.struct(
                            (seen["end"] + s["gap"]).alias("start"),
                            (seen["end"] + s["gap"] + F.char_length(s["found"])).alias("end"),
                            s["found"].alias("found"),
                        )
                    ),
                ).alias("spans"),
            ),
            lambda seen: seen["spans"],
        ),
    ).otherwise(start["spans"])


def form_spans(text: Column, order: int, form: Form) -> Column:
    """Spans of one known form as (start, order, kind, end)."""
    spans = match_spans(text, form.pattern)
    if form.accept:
        spans = F.filter(spans, lambda s: s["found"].rlike(form.accept))
    return F.transform(
        spans,
        lambda s: F.struct(s["start"].alias("start"), F.lit(order).alias("order"), F.lit(form.kind).alias("kind"), s["end"].alias("end")),
    )


def known_spans(text: Column) -> Column:
    """Spans of all known forms, sorted by start and kind."""
    return F.array_sort(F.concat(*[form_spans(text, order, form) for order, form in enumerate(FORMS)]))


def upper_normal(z: Column) -> Column:
    """Chance that a standard normal value exceeds z, for z >= 0 (Abramowitz and Stegun 26.2.17)."""
    t = 1 / (1 + 0.2316419 * z)
    series = t * (0.319381530 + t * (-0.356563782 + t * (1.781477937 + t * (-1.821255978 + t * 1.330274429))))
    return F.exp(-z * z / 2) * 0.3989422804014327 * series


def two_sided(z: Column) -> Column:
    return F.least(F.lit(1.0), 2 * upper_normal(F.abs(z)))


def with_randomness(tokens: DataFrame) -> DataFrame:
    """Adds ``encoding``, ``length`` and ``p_random`` to distinct ``token`` strings."""
    encoding, alphabet = F.lit(None), F.lit(None)
    for name, pattern, letters in reversed(ENCODINGS):
        encoding = F.when(F.col("token").rlike(pattern), name).otherwise(encoding)
        alphabet = F.when(F.col("token").rlike(pattern), letters).otherwise(alphabet)
    total = lambda values: F.aggregate(values, F.lit(0.0), lambda a, v: a + v)
    n, size = F.col("length").cast("double"), F.char_length("alphabet").cast("double")
    table = tokens.withColumn("encoding", encoding).withColumn("alphabet", alphabet)
    table = table.withColumn("length", F.char_length("token")).withColumn(
        "places", F.expr("transform(sequence(1, length), i -> cast(instr(alphabet, substring(token, i, 1)) as double))")
    )
    # Chi-squared over the alphabet, as a normal value by Wilson and Hilferty's cube root.
    squares = total(F.transform(F.array_distinct("places"), lambda p: F.pow(F.size(F.filter("places", lambda q: q == p)).cast("double"), 2.0)))
    chi = squares * size / n - n
    free = size - 1
    spread = 2 / (9 * free)
    table = table.withColumn("chi_z", (F.pow(F.greatest(chi, F.lit(0.0)) / free, 1 / F.lit(3.0)) - (1 - spread)) / F.sqrt(spread))
    # Runs above and below the middle of the alphabet.
    table = table.withColumn("above", F.transform("places", lambda p: (p > F.char_length("alphabet") / 2).cast("double")))
    high = total(F.col("above"))
    runs = 1 + F.expr("aggregate(sequence(2, length), 0D, (a, i) -> a + abs(above[i - 1] - above[i - 2]))")
    table = table.withColumn("high", high).withColumn("runs", runs)
    mean = 2 * F.col("high") * (n - F.col("high")) / n + 1
    variance = (mean - 1) * (mean - 2) / (n - 1)
    table = table.withColumn("runs_z", F.when(variance > 0, (F.col("runs") - mean) / F.sqrt(variance)).otherwise(F.lit(9.0)))
    # Correlation of neighbours.
    table = table.withColumn("middle", total(F.col("places")) / n)
    table = table.withColumn("deviation", total(F.transform("places", lambda p: F.pow(p - F.col("middle"), 2.0))))
    joint = F.expr("aggregate(sequence(2, length), 0D, (a, i) -> a + (places[i - 1] - middle) * (places[i - 2] - middle))")
    table = table.withColumn(
        "serial_z", F.when(F.col("deviation") > 0, (joint / F.col("deviation") + 1 / n) * F.sqrt(n)).otherwise(F.lit(9.0))
    )
    # Uneven use counts against randomness, too even use does not; the smallest of three p-values, corrected for three.
    uneven = F.when(F.col("chi_z") > 0, upper_normal(F.col("chi_z"))).otherwise(F.lit(0.5))
    smallest = F.least(uneven, two_sided(F.col("runs_z")), two_sided(F.col("serial_z")))
    return table.select("token", "encoding", "length", F.least(F.lit(1.0), 3 * smallest).alias("p_random"))


def random_tokens(tokens: DataFrame, false_share: float = 0.05) -> DataFrame:
    """The distinct ``token`` strings that look random and mix letters with digits.

    Benjamini-Hochberg within length classes (powers of two): randomness is
    rejected up to the largest p-value p with p <= false_share * (tokens with
    a p-value of at most p) / (all tokens of the class).  P-values are counted
    in steps of a thousandth of their logarithm's unit, so no task ranks tokens.
    """
    tested = with_randomness(tokens).withColumn("size_class", F.floor(F.log2("length")).cast("int"))
    tested = tested.withColumn("step", F.ceil(F.log(F.greatest("p_random", F.lit(1e-15))) * 100).cast("int"))
    counts = tested.groupBy("size_class", "step").agg(F.count("*").alias("n"))
    upward = Window.partitionBy("size_class").orderBy("step")
    ranked = counts.withColumn("upto", F.sum("n").over(upward)).withColumn(
        "all", F.sum("n").over(Window.partitionBy("size_class"))
    )
    limits = (
        ranked.groupBy("size_class")
        .agg(F.max(F.when(F.exp(F.col("step") / 100) <= false_share * F.col("upto") / F.col("all"), F.col("step"))).alias("limit"))
    )
    # One row for each power of two that a token's length reaches.
    kept = tested.join(F.broadcast(limits), "size_class").filter(F.col("limit").isNull() | (F.col("step") > F.col("limit")))
    return kept.filter((F.col("encoding") != "decimal") & F.col("token").rlike("[0-9]") & F.col("token").rlike("[A-Za-z]")).select("token")


def scan_secrets(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", false_share: float = 0.05) -> DataFrame:
    """One row per row of ``docs``: its id and its secrets.

    ``known`` holds the known forms and ``spans`` these and the random-looking
    tokens outside them, as (start, order, kind, end) in code points with the
    end exclusive, sorted by start and kind.  Null text counts as empty text;
    texts without secrets, and repeated rows, keep their row with empty arrays.
    """
    text = text_of(text_col)
    found = materialize(
        docs.select(
            F.monotonically_increasing_id().alias("row_no"),
            F.col(id_col).alias("doc_id"),
            known_spans(text).alias("known"),
            match_spans(text, TOKEN).alias("tokens"),
        ),
        "secret-candidates",
    )
    candidates = (
        found.filter(F.size("tokens") > 0)
        .select("row_no", "known", F.explode("tokens").alias("t"))
        .filter(~F.exists("known", lambda k: (k["start"] < F.col("t.end")) & (k["end"] > F.col("t.start"))))
        .select("row_no", F.col("t.start").alias("start"), F.col("t.end").alias("end"), F.col("t.found").alias("token"))
    )
    random = random_tokens(candidates.select("token").distinct(), false_share)
    added = (
        candidates.join(random, "token")
        .groupBy("row_no")
        .agg(F.collect_list(F.struct("start", F.lit(len(FORMS)).alias("order"), F.lit("random").alias("kind"), "end")).alias("added"))
    )
    empty = F.array().cast("array<struct<start:int,order:int,kind:string,end:int>>")
    return found.join(added, "row_no", "left").select(
        "row_no", "doc_id", "known", F.array_sort(F.concat("known", F.coalesce("added", empty))).alias("spans")
    )


def written(spans: Column) -> Column:
    """Spans as kind:start:end, comma-joined."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def redact(docs: DataFrame, mask: str = "[secret]") -> DataFrame:
    """The same rows with every secret in ``text`` replaced by ``mask`` and ``n_chars`` counted anew.

    Null text stays null.  No row is dropped: a document is worth keeping once
    its secrets are gone.
    """
    stored = numbered(docs, "secret-documents")
    spans = scan_secrets(stored, "row_no", "doc.text").select(F.col("doc_id").alias("row_no"), "spans").filter(F.size("spans") > 0)
    text, at = F.col("doc.text").cast("string"), F.struct(F.lit(1).alias("next"), F.lit("").alias("clean"))
    clean = F.aggregate(
        "spans",
        at,
        lambda a, s: F.struct(
            F.greatest(a["next"], s["end"] + 1).alias("next"),
            F.concat(
                a["clean"],
                F.when(s["start"] + 1 >= a["next"], F.concat(F.substring(text, a["next"], s["start"] + 1 - a["next"]), F.lit(mask))).otherwise(""),
            ).alias("clean"),
        ),
        lambda a: F.concat(a["clean"], F.substr(text, a["next"])),
    )
    found = F.col("spans").isNotNull() & text.isNotNull()
    changed = {"text": F.when(found, clean).otherwise(text)}
    if "n_chars" in docs.columns:
        changed["n_chars"] = F.when(found, F.char_length(changed["text"]).cast("long")).otherwise(F.col("doc.n_chars"))
    return stored.join(spans, "row_no", "left").select(
        *[changed[c].alias(c) if c in changed else F.col(f"doc.`{c}`") for c in docs.columns]
    )


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets in ``documents``: counts of the known forms, a digest of their spans, and all spans."""
    count = lambda kind: F.size(F.filter("known", lambda s: s["kind"] == kind)).cast("long")
    return scan_secrets(read_table(spark, folder, "documents")).select(
        "doc_id",
        count("assign").alias("n_assign"),
        count("access").alias("n_access"),
        count("hex").alias("n_hex"),
        F.sha2(written(F.col("known")), 256).alias("base_sha256"),
        written(F.col("spans")).alias("spans"),
    )
