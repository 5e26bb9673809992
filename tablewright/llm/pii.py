"""Personal data: fixed patterns, and identifiers found through the words they follow.

E-mail addresses, IP addresses, card numbers and phone numbers are found by their form.
Other identifiers have no fixed form but tend to follow the same words. Those are a label, as
in ``password=...`` or ``"api_key": "..."``, or the last two or three words of running text,
as in ``my account number is ...``. Which of them announce identifiers is learned from the
corpus by bootstrapping. Identifiers of known form are the seeds. A label or context is
trusted as far as the values after it are known identifiers, and a value is trusted as far as
what stands before it is. A few rounds over the table of contexts and values settle both. The
values after trusted ones are then marked, known or not. All steps are DataFrame expressions.

Labels have 2 to 40 characters and values 6 or more; in running text a value has a digit.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.llm.common import documents, free_name, stored, text_or_empty

KINDS = ("email", "ip", "card", "phone", "secret")
# The lookbehinds only keep a search from starting again inside text that has failed already,
# and the possessive quantifiers from going back into it.
_LOCAL = "[A-Za-z0-9._%+-]"
PATTERNS = {
    "email": rf"(?:\G|(?<!{_LOCAL})){_LOCAL}++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"(?<![0-9])(?<![0-9][ -])[0-9](?:[ -]?[0-9]){11,18}+(?![ -]?[0-9])",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
    # access keys of a widely used cloud provider
    "secret": r"(?<![0-9A-Za-z])AKIA[0-9A-Z]{16}(?![0-9A-Za-z])",
}
_BYTE = "0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"
LABELLED = r"""(?<![\p{L}\p{N}_])([\p{L}_][\p{L}\p{N}_-]{1,39}+)["']? ?[=:] ?["']?([^\s"',;]{6,}+)"""
# In running text: a token with a digit, up to its last letter or digit, and the words before it.
IN_TEXT = r""" ["']?((?=[^\s"',;0-9]*+[0-9])[^\s"',;]{5,}[\p{L}\p{N}=])"""
WORDS_BEFORE = r"(?:[\p{L}_-]+ ){1,2}[\p{L}_-]+\z"
CONTEXT_CHARS = 64
# Values that are taken as identifiers from the start: access keys and long mixed hex strings,
# and after labels also e-mail addresses and long numbers.
SECRET = r"AKIA[0-9A-Z]{16}|(?=[a-f]*[0-9])(?=[0-9]*[a-f])[0-9a-f]{16,}"
SEED = rf"\A(?:{SECRET}|[^@]++@(?=[^@]+\.[^@])[^@]++|\+?[0-9][0-9().-]{{8,}}[0-9])\z"
ROUNDS = 4
TRUSTED = 0.8
# Values a label is held to have had before that were no identifiers: a label needs evidence.
DOUBT = 1.0
NO_SPANS = "array<struct<start:int,rank:int,end:int>>"


def _luhn(digits: Column) -> Column:
    reverse = F.reverse(digits)

    def add(total: Column, i: Column) -> Column:
        digit = F.substring(reverse, i, F.lit(1)).cast("int") * (2 - i % 2)
        return total + digit - F.when(digit > 9, 9).otherwise(0)

    return F.aggregate(F.sequence(F.lit(1), F.length(digits)), F.lit(0), add) % 10 == 0


def _valid(kind: str, found: Column) -> Column:
    digits = F.regexp_replace(found, "[^0-9]", "")
    if kind == "ip":
        return found.rlike(rf"\A{_BYTE}(?:\.{_BYTE}){{3}}\z")
    if kind == "card":
        return _luhn(digits)
    if kind == "phone":
        return F.length(digits).between(9, 15)
    return F.lit(True)


def _before(gap: Column) -> Column:
    return F.right(gap, F.lit(CONTEXT_CHARS))


def _contexts(before: Column) -> Column:
    """The last two and the last three words of running text, in lower case; empty if there are fewer than two."""
    words = F.lower(F.regexp_extract(before, WORDS_BEFORE, 0))
    return F.filter(F.array_distinct(F.array(F.substring_index(words, " ", -2), words)), lambda c: c != "")


def _placed(text: Column, pattern: str, found: Column) -> Column:
    """Matches of ``pattern`` with what stands ``before`` each and the code point it ends at, from the text between them."""
    between = F.split(text, pattern, -1)
    pairs = F.arrays_zip(between.alias("gap"), found.alias("match"))
    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<before:string,match:string,end:int>>").alias("out"))

    def step(state: Column, pair: Column) -> Column:
        at = state["at"] + F.char_length(pair["gap"]) + F.coalesce(F.char_length(pair["match"]), F.lit(0))
        found = F.struct(_before(pair["gap"]).alias("before"), pair["match"].alias("match"), at.alias("end"))
        return F.struct(at.alias("at"), F.concat(state["out"], F.array(found)).alias("out"))

    return F.filter(F.aggregate(pairs, start, step, lambda s: s["out"]), lambda x: x["match"].isNotNull())


def _span(start: Column, kind: str, end: Column) -> Column:
    return F.struct(start.alias("start"), F.lit(KINDS.index(kind)).alias("rank"), end.alias("end"))


def form_spans(text: Column, kind: str) -> Column:
    """Spans of one kind, leftmost first; matches that fail the kind's check are dropped."""
    pattern = PATTERNS[kind]
    placed = _placed(text, pattern, F.regexp_extract_all(text, F.lit(pattern), F.lit(0)))
    valid = F.filter(placed, lambda x: _valid(kind, x["match"]))
    spans = F.transform(valid, lambda x: _span(x["end"] - F.char_length(x["match"]), kind, x["end"]))
    mark = {"email": "@", "phone": "+", "secret": "AKIA", "ip": "."}.get(kind, "")
    return F.when(text.contains(mark) & text.rlike(pattern), spans).otherwise(F.array().cast(NO_SPANS))


def _labelled_values(texts: DataFrame) -> DataFrame:
    values = F.arrays_zip(
        F.regexp_extract_all("text", F.lit(LABELLED), F.lit(1)).alias("label"), F.regexp_extract_all("text", F.lit(LABELLED), F.lit(2)).alias("value")
    )
    pairs = texts.where(F.col("text").rlike("[=:]")).select(F.explode(values).alias("pair"))
    pairs = pairs.select(F.lower("pair.label").alias("label"), F.col("pair.value").alias("value")).distinct()
    return pairs.withColumn("known", F.col("value").rlike(SEED).cast("double"))


def _values_in_text(texts: DataFrame) -> DataFrame:
    gaps = F.transform(F.split("text", IN_TEXT, -1), _before)
    values = F.arrays_zip(gaps.alias("before"), F.regexp_extract_all("text", F.lit(IN_TEXT), F.lit(1)).alias("value"))
    pairs = texts.where(F.col("text").rlike("[0-9]")).select(F.explode(values).alias("pair")).where("pair.value IS NOT NULL")
    pairs = pairs.select(F.explode(_contexts(F.col("pair.before"))).alias("label"), F.col("pair.value").alias("value")).distinct()
    return pairs.withColumn("known", F.col("value").rlike(rf"\A(?:{SECRET})\z").cast("double"))


def trusted_labels(texts: DataFrame) -> DataFrame:
    """Column ``label``: lower-case labels and contexts before identifiers, learned from ``text``.

    Contexts are the two or three words before a value in running text; a longer one is left
    out if its last two words are trusted. Each context and value counts once however often
    they stand together, so a value copied many times proves no more than another. Contexts
    and values grow with the corpus, so they are joined by merging and never broadcast.
    """
    graph = stored(_labelled_values(texts).unionByName(_values_in_text(texts)), "labels")
    trust = graph.withColumn("trust", F.col("known"))
    for _ in range(ROUNDS):
        labels = trust.groupBy("label").agg((F.sum("trust") / (F.count("*") + DOUBT)).alias("label_trust"))
        labels = stored(labels.where("label_trust >= 0.5"), "label_trust")
        # a value is wrong only if every trusted label before it is
        backed = graph.join(labels.hint("merge"), "label").groupBy("value").agg((1 - F.exp(F.sum(F.log(1 - F.col("label_trust"))))).alias("backed"))
        trust = graph.join(backed.hint("merge"), "value", "left").withColumn("trust", F.greatest("known", F.coalesce("backed", F.lit(0.0))))
    trusted = labels.where(F.col("label_trust") >= TRUSTED).select("label")
    ending = F.substring_index("label", " ", -2)
    longer = trusted.where(ending != F.col("label")).select("label", ending.alias("ending"))
    return trusted.join(longer.join(trusted.select(F.col("label").alias("ending")), "ending", "left_semi"), "label", "left_anti")


def with_spans(docs: DataFrame, labels: DataFrame, name: str = "pii") -> DataFrame:
    """Add the sorted spans (``start``, ``rank`` in ``KINDS``, ``end``, in code points) of all kinds.

    A null text has none. ``labels`` comes from ``trusted_labels``; it is small, as it holds
    only label words that the corpus has proven.
    """
    text = text_or_empty()
    known = free_name(docs, "known_labels")
    listed = labels.agg(F.collect_set("label").alias("labels"))
    docs = docs.withColumn(known, listed.scalar())
    placed = _placed(text, LABELLED, F.regexp_extract_all(text, F.lit(LABELLED), F.lit(0)))
    label = lambda x: F.lower(F.regexp_extract(x["match"], LABELLED, 1))
    value = lambda x: F.char_length(F.regexp_extract(x["match"], LABELLED, 2))
    after = F.transform(F.filter(placed, lambda x: F.array_contains(known, label(x))), lambda x: _span(x["end"] - value(x), "secret", x["end"]))
    after = F.when(text.rlike("[=:]") & text.rlike(LABELLED), after).otherwise(F.array().cast(NO_SPANS))
    in_text = _placed(text, IN_TEXT, F.regexp_extract_all(text, F.lit(IN_TEXT), F.lit(0)))
    announced = F.filter(in_text, lambda x: F.arrays_overlap(_contexts(x["before"]), known))
    token = lambda x: F.char_length(F.regexp_extract(x["match"], IN_TEXT, 1))
    told = F.transform(announced, lambda x: _span(x["end"] - token(x), "secret", x["end"]))
    # texts are searched for values only if any context was learned
    told = F.when(F.exists(known, lambda c: c.contains(" ")) & text.rlike("[0-9]"), told).otherwise(F.array().cast(NO_SPANS))
    spans = F.array_union(F.concat(*[form_spans(text, k) for k in KINDS]), F.concat(after, told))
    return docs.withColumn(name, F.array_sort(spans)).drop(known)


def redact(docs: DataFrame) -> DataFrame:
    """The documents with every span replaced by its kind in angle brackets.

    Overlapping spans become one mark, named for the first. ``n_chars`` is counted anew where
    a text changed; other columns, null texts and repeated rows are kept as they came.
    """
    labels = stored(trusted_labels(docs.select(text_or_empty().alias("text"))), "trusted_labels")
    name = free_name(docs, "pii")
    marked = with_spans(docs, labels, name)
    text, kinds = F.col("text"), F.array(*[F.lit(f"<{k.upper()}>") for k in KINDS])
    start = F.struct(F.lit(0).alias("at"), F.lit("").alias("out"))

    def step(state: Column, span: Column) -> Column:
        gap = F.substring(text, state["at"] + 1, span["start"] - state["at"])
        out = F.concat(state["out"], gap, F.element_at(kinds, span["rank"] + 1))
        overlaps = span["start"] < state["at"]
        return F.struct(F.greatest(state["at"], span["end"]).alias("at"), F.when(overlaps, state["out"]).otherwise(out).alias("out"))

    clean = F.aggregate(name, start, step, lambda s: F.concat(s["out"], F.substring(text, s["at"] + 1, F.char_length(text))))
    found = F.size(name) > 0
    changed = marked.withColumn("text", F.when(found, clean).otherwise(text))
    if "n_chars" in docs.columns:
        changed = changed.withColumn("n_chars", F.when(found, F.char_length("text").cast("long")).otherwise(F.col("n_chars")))
    return changed.select(docs.columns)


def _listed(spans: Column) -> Column:
    kinds = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.element_at(kinds, s["rank"] + 1), s["start"], s["end"])), ",")


def _count(spans: str, rank: int) -> Column:
    return F.size(F.filter(spans, lambda s: s["rank"] == rank)).cast("long")


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data in every document: counts per fixed form and where all spans lie."""
    docs = documents(spark, data_dir).select("doc_id", "text")
    labels = stored(trusted_labels(docs.select(text_or_empty().alias("text"))), "trusted_labels")
    found = with_spans(docs, labels).select("doc_id", "pii")
    counts = [_count("pii", i).alias(f"n_{k}") for i, k in enumerate(KINDS)]
    base = F.filter("pii", lambda s: s["rank"] < 4)
    return found.select("doc_id", *counts[:4], F.sha2(_listed(base), 256).alias("base_sha256"), _listed(F.col("pii")).alias("spans"), counts[4])
