"""Find and mask secrets in documents, with Spark's own functions only.

Three patterns find secrets of known shape. Keys of unknown shape are found by
how random they look: every long token of mixed letters and digits gets an
encoding by its characters, and its symbols go through three tests. A frequency
test asks whether some symbols are too common, a runs test and a serial
correlation test whether neighbours depend on each other. A token that looks
random must also be unlikely as ordinary text, by its letters and by how it
changes between upper case, lower case, digits and signs. Short tokens pass that
test by chance more easily and there are many of them, so the level is set for
each length class from all tokens of the corpus (Benjamini-Hochberg).
"""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: (kind, pattern, group whose length counts, least length); matches that are too short are dropped.
KNOWN = (
    (
        "assign",
        r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        1,
        8,
    ),
    ("access", "AKIA[A-Z0-9]+", 0, 16),
    ("hex", "[0-9a-f]{32,}", 0, 32),
)

#: Tokens that may be encoded keys.
TOKEN = "[A-Za-z0-9+/_=-]{20,}"

#: (pattern of the whole token, its symbols in order); the first that fits is the token's encoding.
ENCODINGS = (
    ("^[0-9a-fA-F]+$", "0123456789abcdef"),
    ("^[A-Z2-7]+=*$", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"),
    ("", "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/-_"),
)

#: Per cent of the letters a to z in ordinary text, rare ones raised for the sake of names and other languages.
LETTERS = (8, 2, 3, 4, 12, 2, 2, 5, 7, 0.5, 1, 4, 3, 7, 7, 2, 0.4, 6, 6, 8, 3, 1.2, 1.8, 0.5, 2, 0.6)

#: Chance in ordinary tokens that an upper-case letter, a lower-case one, a digit or a sign is followed by each of them.
CHANGES = ((0.35, 0.6, 0.03, 0.02), (0.03, 0.9, 0.02, 0.05), (0.05, 0.05, 0.75, 0.15), (0.15, 0.65, 0.15, 0.05))

#: All symbols of tokens: upper case, lower case, digits, signs.
SYMBOLS = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/-_="

#: A key is passed over by the three tests together with this probability.
REJECT_BELOW = 0.003

#: Share of ordinary tokens accepted among the reported ones.
FALSE_DISCOVERY = 0.01

#: Bins of the p-value histogram: four for each power of ten.
BINS_PER_DECADE, LAST_BIN = 4, 200

MASK = "[secret]"


def _normal(z: Column) -> Column:
    """Standard normal distribution function, to about 0.0002."""
    return 1 / (1 + F.exp(-1.5976 * z - 0.07056 * z * z * z))


def _matches(text: Column, kind: str, pattern: str, group: int, least: int, keep_text: bool = False) -> Column:
    """Array of (start, rank, kind, end[, token]) of a pattern's matches, ends exclusive, in code points."""
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    counted = F.regexp_extract_all(text, F.lit(pattern), F.lit(group)) if group else found
    gaps = F.split(text, pattern, -1)
    rank = next((i for i, k in enumerate(KNOWN) if k[0] == kind), len(KNOWN))
    token = ", cast('' as string) as token" if keep_text else ""
    empty = F.expr(
        "cast(array() as array<struct<start: int, rank: int, kind: string, end: int"
        + (", token: string" if token else "")
        + ">>)"
    )
    start = F.expr("0")

    def step(state: Column, x: Column) -> Column:
        begin = state["at"] + F.length(x["gap"])
        end = begin + F.length(x["found"])
        fields = [begin.alias("start"), F.lit(rank).alias("rank"), F.lit(kind).alias("kind"), end.alias("end")]
        span = F.struct(*fields, *([x["found"].alias("token")] if keep_text else []))
        fits = F.length(x["counted"]) >= least
        spans = F.when(fits, F.concat(state["spans"], F.array(span))).otherwise(state["spans"])
        return F.struct(end.alias("at"), spans.alias("spans"))

    rows = F.arrays_zip(
        F.slice(gaps, 1, F.size(found)).alias("gap"), found.alias("found"), counted.alias("counted")
    )
    spans = F.aggregate(rows, F.struct(start.alias("at"), empty.alias("spans")), step, lambda s: s["spans"])
    return F.when(text.rlike(pattern), spans).otherwise(empty)


def _log_ordinary(places: Column) -> Column:
    """Logarithm (base 10) of the chance of a token in ordinary text, from the places of its characters in SYMBOLS."""
    letters = [share / sum(LETTERS) for share in LETTERS]
    chance = F.array(*(F.lit(math.log10(p)) for p in [*letters, *letters, *[1 / 10] * 10, *[1 / 5] * 5]))
    change = F.array(*(F.lit(math.log10(p)) for row in CHANGES for p in row))
    kinds = F.transform(places, lambda p: (p > 26).cast("int") + (p > 52).cast("int") + (p > 62).cast("int"))
    changes = F.zip_with(
        F.slice(kinds, 1, F.size(kinds) - 1),
        F.slice(kinds, 2, F.size(kinds) - 1),
        lambda a, b: F.element_at(change, a * 4 + b + 1),
    )
    characters = F.transform(places, lambda p: F.element_at(chance, p))
    return F.aggregate(F.concat(characters, changes), F.lit(math.log10(1 / 4)), lambda s, x: s + x)


def _tested(token: Column) -> Column:
    """(looks_random, p_text, length_class) of a token."""
    bare = F.rtrim(token, F.lit("="))
    kinds = [F.lit(symbols) for _, symbols in ENCODINGS]
    alphabet = F.when(token.rlike(ENCODINGS[0][0]), kinds[0]).when(token.rlike(ENCODINGS[1][0]), kinds[1])
    alphabet = alphabet.otherwise(kinds[2])
    symbols = F.when(token.rlike(ENCODINGS[0][0]), F.lower(bare)).otherwise(bare)
    values = F.transform(F.split(symbols, ""), lambda c: F.instr(alphabet, c).cast("double"))
    places = F.transform(F.split(symbols, ""), lambda c: F.instr(F.lit(SYMBOLS), c))
    k, n = F.length(alphabet).cast("double"), F.size(values)
    base = F.struct(values.alias("v"), places.alias("places"), k.alias("k"), n.alias("n"))

    def judge(x: Column) -> Column:
        v, k, n = x["v"], x["k"], x["n"]
        squares = F.aggregate(
            F.array_distinct(v), F.lit(0.0), lambda s, c: s + F.pow(F.size(F.filter(v, lambda y: y == c)), F.lit(2.0))
        )
        chi = squares * k / n - n
        free = k - 1
        # Wilson-Hilferty: the cube root of chi-squared is nearly normal.
        uniform = (F.pow(F.greatest(chi, F.lit(0.0)) / free, F.lit(1 / 3)) - (1 - 2 / (9 * free))) / F.sqrt(
            2 / (9 * free)
        )
        high = F.transform(v, lambda y: (y > k / 2).cast("int"))
        ones = F.aggregate(high, F.lit(0), lambda s, y: s + y).cast("double")
        turns = F.aggregate(
            F.zip_with(F.slice(high, 1, n - 1), F.slice(high, 2, n - 1), lambda a, b: F.abs(a - b)),
            F.lit(0),
            lambda s, y: s + y,
        )
        expected = 2 * ones * (n - ones) / n
        runs = F.abs(turns - expected) / F.sqrt(F.greatest(expected * (expected - 1) / (n - 1), F.lit(0.25)))
        mean = F.aggregate(v, F.lit(0.0), lambda s, y: s + y) / n
        spread = F.aggregate(v, F.lit(0.0), lambda s, y: s + (y - mean) * (y - mean))
        together = F.aggregate(
            F.zip_with(F.slice(v, 1, n - 1), F.slice(v, 2, n - 1), lambda a, b: (a - mean) * (b - mean)),
            F.lit(0.0),
            lambda s, y: s + y,
        )
        serial = F.abs(together / F.greatest(spread, F.lit(1e-9))) * F.sqrt(n)
        least = F.least(1 - _normal(uniform), 2 * (1 - _normal(runs)), 2 * (1 - _normal(serial)))
        # Ordinary text makes tokens that are t times likelier as random keys with a probability of 1 / t at most.
        evidence = -_log_ordinary(x["places"]) - n * F.log10(k)
        return F.struct(
            (3 * least >= REJECT_BELOW).alias("looks_random"),
            F.greatest(F.lit(0), F.least(F.lit(LAST_BIN), F.floor(BINS_PER_DECADE * evidence)))
            .cast("int")
            .alias("bin"),
            F.ceil(F.log2(n)).cast("int").alias("length_class"),
        )

    return F.transform(F.array(base), judge)[0]


def _levels(tokens: DataFrame) -> Column:
    """Map from length class to the least bin that counts as a discovery; a few thousand counts decide it."""
    counts = tokens.groupBy("test.length_class", "test.bin").count().collect()
    by_class: dict[int, dict[int, int]] = {}
    for length_class, place, n in counts:
        by_class.setdefault(length_class, {})[place] = n
    pairs = []
    for length_class, histogram in by_class.items():
        total, reached, level = sum(histogram.values()), 0, LAST_BIN + 1
        for place in sorted(histogram, reverse=True):
            reached += histogram[place]
            if 10 ** (-place / BINS_PER_DECADE) <= FALSE_DISCOVERY * reached / total:
                level = place
        pairs += [F.lit(length_class), F.lit(level)]
    return F.create_map(*pairs) if pairs else F.create_map(F.lit(0), F.lit(LAST_BIN + 1))


def _joined(spans: Column) -> Column:
    text = F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"]))
    return F.array_join(text, ",")


def with_secrets(docs: DataFrame) -> DataFrame:
    """Add ``_known_spans`` and ``_secret_spans``: sorted arrays of (start, rank, kind, end), ends exclusive, in code points.

    ``_known_spans`` has the matches of the three patterns, each kind leftmost and
    without overlaps; ``_secret_spans`` adds the tokens of kind ``random`` that no
    known match touches. A null text has the spans of an empty one: none. All
    columns and rows of the input stay.
    """
    text = F.coalesce("text", F.lit(""))
    known = F.array_sort(reduce(F.concat, [_matches(text, *kind) for kind in KNOWN]))
    mixed = F.filter(
        _matches(text, "random", TOKEN, 0, 20, keep_text=True),
        lambda t: t["token"].rlike("[0-9]") & t["token"].rlike("[A-Za-z]"),
    )
    tested = F.transform("_token_spans", lambda t: F.struct(t.alias("span"), _tested(t["token"]).alias("test")))
    found = docs.withColumns({"_known_spans": known, "_token_spans": mixed}).withColumn("_token_spans", tested)
    levels = _levels(found.select(F.explode("_token_spans.test").alias("test")).where("test.looks_random"))
    apart = lambda t: ~F.exists("_known_spans", lambda k: (k["start"] < t["span"]["end"]) & (t["span"]["start"] < k["end"]))
    kept = F.filter(
        "_token_spans",
        lambda t: t["test"]["looks_random"] & (t["test"]["bin"] >= levels[t["test"]["length_class"]]) & apart(t),
    )
    added = F.transform(
        kept, lambda t: F.struct(*(t["span"][c].alias(c) for c in ("start", "rank", "kind", "end")))
    )
    return found.withColumn("_secret_spans", F.array_sort(F.concat("_known_spans", added))).drop("_token_spans")


def secret_spans(docs: DataFrame) -> DataFrame:
    """One row per document with the count of each known kind, a digest of the known spans and all spans as text.

    A span reads ``kind:start:end``; spans are in order of start, then kind.
    """
    count = lambda kind: F.size(F.filter("_known_spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return with_secrets(docs.select("doc_id", "text")).select(
        "doc_id",
        *(count(kind) for kind, *_ in KNOWN),
        F.sha2(_joined(F.col("_known_spans")).cast("binary"), 256).alias("base_sha256"),
        _joined(F.col("_secret_spans")).alias("spans"),
    )


def mask_secrets(docs: DataFrame) -> DataFrame:
    """The documents with every secret replaced by ``[secret]``; texts without secrets stay as they are.

    ``n_chars``, where the table has it, follows the changed texts.
    """
    none = F.struct(F.lit(0).alias("at"), F.lit("").alias("text"))

    def step(state: Column, span: Column) -> Column:
        between = F.substr("text", state["at"] + 1, span["start"] - state["at"])
        longer = F.concat(state["text"], between, F.lit(MASK))
        masked = F.when(span["start"] >= state["at"], longer).otherwise(state["text"])
        return F.struct(F.greatest(state["at"], span["end"]).alias("at"), masked.alias("text"))

    rest = lambda s: F.concat(s["text"], F.substr("text", s["at"] + 1, F.length("text")))
    changed = F.size("_secret_spans") > 0
    out = with_secrets(docs).withColumn("_masked_text", F.when(changed, F.aggregate("_secret_spans", none, step, rest)))
    if "n_chars" in docs.columns:
        length = F.length("_masked_text").cast(docs.schema["n_chars"].dataType)
        out = out.withColumn("n_chars", F.when(changed, length).otherwise(F.col("n_chars")))
    return out.withColumn("text", F.when(changed, F.col("_masked_text")).otherwise(F.col("text"))).select(docs.columns)
