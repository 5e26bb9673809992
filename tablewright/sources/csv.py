"""Typed loading of CSV files delivered as numbered lines, with a quarantine for bad records.

Input is a DataFrame of ``(file, line_no, line)``: each file is its lines in
``line_no`` order; :func:`read_lines` makes one from a folder of CSV files. Format:
comma separated; a field may be enclosed in double quotes, inside which commas and
line feeds are literal; an unquoted ``\\N`` is NULL; line 1 is a header; a final empty
line is no record. Fields bind to the declared schema by position; nothing is inferred.
What else differs between sources is a :class:`Format`: ``DELIVERED`` for files from
outside, ``EXPORTED`` for those that :func:`export` writes, which lose nothing.

How the work is spread:

* Whether a line starts a record depends on the quote state left by all earlier
  lines of its file. Each line's effect on that state is one of four functions
  (keep, flip, force out, force in), found with regular expressions on the JVM.
  The state at each line is then a prefix computation over those functions (the
  last forcing line and the parity of flips since), done with the bucketed prefix
  scans of :mod:`tablewright.operators.sequence`, so a large file is split over
  many tasks rather than held by one.
* Single-line records, the vast majority, need no grouping. Only lines of
  multi-line records are shuffled together by their record's first line. A quote
  that never closes makes the rest of its file one malformed record; it is
  rejected without assembling it.
* Field splitting, unquoting and every type check are built-in expressions.
"""

from __future__ import annotations

import os
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tablewright.operators.sequence import max_before_in_key, sum_before_in_key
from tablewright.session import checkpoint_root

NULL_TOKEN = "\\N"
MAX_TEXT = 255
LINES_PER_BUCKET = 4096


@dataclass(frozen=True)
class Format:
    """How quotes stand inside quoted fields, whether lines may end in CR LF, and the longest text allowed."""

    quoted: str  # a pattern for a whole quoted run
    quote: str  # a pattern for each spelling of a quote inside it
    drops_cr: bool
    max_text: int | None

    @property
    def field(self) -> str:
        """A quoted run, or unquoted text without commas or quotes."""
        return self.quoted + r'|[^,"]*'

    # Both are matched against the record with a comma put before it, so that every field has one.
    @property
    def record(self) -> str:
        return r"\A(?:,(?:" + self.field + r"))++\z"

    @property
    def field_at(self) -> str:
        return r",(" + self.field + r")"


# "" and \" are quotes inside a quoted run, a lone backslash is text.
DELIVERED = Format(r'"(?:[^"\\]|\\"|\\(?!")|"")*+"', r'""|\\"', True, MAX_TEXT)
# Only "" is a quote; backslashes and carriage returns are text.
EXPORTED = Format(r'"(?:[^"]|"")*+"', '""', False, None)

REASONS = ("malformed", "field_count", "null", "type", "length")


def read_lines(spark: SparkSession, folder: str) -> DataFrame:
    """``file``, ``line_no`` and ``line`` of all files in a folder and its subfolders.

    ``file`` is the file's own folder and name, such as ``salaries/may.csv``. Large files are
    read in parts by many tasks. A line's number is its place in its part, which the scan's
    row numbers give, after the lines of the file's earlier parts, which are counted first.
    """
    text = spark.read.options(lineSep="\n", recursiveFileLookup=True).text(folder)
    raw = text.select(
        F.col("_metadata.file_path").alias("path"),
        F.col("_metadata.file_block_start").alias("part"),
        F.monotonically_increasing_id().alias("row"),
        F.col("value").alias("line"),
    )
    parts = raw.groupBy("path", "part").agg(F.count(F.lit(1)).alias("lines"), F.min("row").alias("first"))
    earlier = Window.partitionBy("path").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.withColumn("before", F.coalesce(F.sum("lines").over(earlier), F.lit(0))).drop("lines")
    number = (F.col("before") + F.col("row") - F.col("first") + 1).cast("int")
    name = F.substring_index("path", "/", -2)
    return raw.join(parts, ["path", "part"]).select(name.alias("file"), number.alias("line_no"), "line")


def export(df: DataFrame, folder: str) -> None:
    """Write ``df`` as UTF-8 CSV files in the ``EXPORTED`` format, each with a header line.

    NULL is written as an unquoted ``\\N`` and every other value in quotes, so each value
    comes back as it was, whatever characters it has.
    """

    def quoted(text: Column) -> Column:
        return F.concat(F.lit('"'), F.replace(text, F.lit('"'), F.lit('""')), F.lit('"'))

    fields = [F.coalesce(quoted(F.col(f"`{c}`").cast("string")), F.lit(NULL_TOKEN)) for c in df.columns]
    header = F.concat_ws(",", *[quoted(F.lit(c)) for c in df.columns])
    # the lower 33 bits number the rows of a task, and each task writes one file
    first = F.monotonically_increasing_id().bitwiseAND(F.lit((1 << 33) - 1)) == 0
    lines = df.select(F.concat_ws(",", *fields).alias("line"), first.alias("first"))
    lines = lines.select(F.explode(F.when(F.col("first"), F.array(header, "line")).otherwise(F.array("line"))))
    lines.write.option("lineSep", "\n").text(folder)


def _opens(text: Column, form: Format) -> Column:
    """True when ``text``, scanned from outside quotes, ends inside a quoted run."""
    return F.regexp_replace(text, form.quoted, "").contains('"')


def split_fields(record: Column, form: Format = DELIVERED) -> Column:
    """Raw fields of a well-formed record, quotes still on (array<string>)."""
    return F.regexp_extract_all(F.concat(F.lit(","), record), F.lit(form.field_at), 1)


def field_value(raw: Column, form: Format = DELIVERED) -> Column:
    """Value of one raw field: quotes removed and unescaped; unquoted ``\\N`` is NULL."""
    inner = raw.substr(F.lit(2), F.length(raw) - 2)
    return (
        F.when(raw.startswith('"'), F.regexp_replace(inner, form.quote, '"'))
        .when(raw == F.lit(NULL_TOKEN), F.lit(None).cast("string"))
        .otherwise(raw)
    )


def _values(record: Column, form: Format) -> Column:
    return F.transform(split_fields(record, form), lambda raw: field_value(raw, form))


def clean_lines(lines: DataFrame, form: Format = DELIVERED) -> DataFrame:
    """Lines after the header, a final empty line and, if the format has any, trailing CRs removed."""
    line = F.regexp_replace("line", r"\r\z", "") if form.drops_cr else F.col("line")
    body = lines.select("file", "line_no", line.alias("line"))
    last = lines.groupBy("file").agg(F.max("line_no").alias("__last"))
    body = body.join(last, on="file", how="inner")
    keep = (F.col("line_no") > 1) & ~((F.col("line_no") == F.col("__last")) & (F.col("line") == F.lit("")))
    return body.where(keep).drop("__last")


def records(lines: DataFrame, lines_per_bucket: int = LINES_PER_BUCKET, form: Format = DELIVERED) -> tuple[DataFrame, DataFrame]:
    """Assemble records from cleaned lines.

    Returns ``(records, unterminated)``: ``records`` has ``file, line_no, record``
    (``line_no`` of the record's first line, lines joined by line feeds);
    ``unterminated`` has ``file, line_no`` of records whose quote never closes.

    Only lines that change the quote state (unbalanced quotes: rare) go through the
    state scans. Every other line takes the state left by the last such line before
    it, found with one bucketed scan over all lines and a join with the small set.
    """
    bucket = F.floor(F.col("line_no") / lines_per_bucket)
    end_out, end_in = _opens(F.col("line"), form), _opens(F.concat(F.lit('"'), F.col("line")), form)
    # A line maps the state it starts in to the state it ends in: keep (out->out, in->in),
    # flip (out->in, in->out) or force one state (both starts end alike).
    typed = lines.withColumns({"__eo": end_out, "__ei": end_in})
    keeps = ~F.col("__eo") & F.col("__ei")
    marks = typed.where(~keeps).withColumns(
        {"__flip": (F.col("__eo") & ~F.col("__ei")).cast("int"), "__forces": F.col("__eo") == F.col("__ei")}
    )
    a = sum_before_in_key(marks, "file", ["line_no"], F.col("__flip"), bucket, "__flips_before")
    forced = F.when(F.col("__forces"), F.struct(F.col("line_no"), F.col("__eo"), F.col("__flips_before")))
    b = max_before_in_key(a, "file", ["line_no"], forced, bucket, "__last_force")
    since = F.col("__flips_before") - F.coalesce(F.col("__last_force.__flips_before"), F.lit(0))
    base_state = F.coalesce(F.col("__last_force.__eo"), F.lit(False))
    c = b.withColumn("__start_in", base_state != ((since % 2) == 1))
    c = c.withColumn("__end_in", F.when(F.col("__start_in"), F.col("__ei")).otherwise(F.col("__eo")))
    starts = F.when(~F.col("__start_in"), F.col("line_no"))
    d = max_before_in_key(c, "file", ["line_no"], starts, bucket, "__prev_start")
    marked = d.select(
        "file",
        F.col("line_no").alias("__mark"),
        F.col("__end_in").alias("__mark_end_in"),
        F.when(~F.col("__start_in"), F.col("line_no")).otherwise(F.col("__prev_start")).alias("__mark_rec"),
    )
    # The state-changing lines are few; materialise them once (reliable checkpoint in
    # the shared checkpoint folder) so the plans below reference a scan, not three
    # nested scans.
    checkpoint_root(lines.sparkSession)
    marked = marked.checkpoint(eager=True)
    # every line: the last state-changing line at or before it decides its state and record
    at_or_before = F.when(~keeps, F.col("line_no"))
    e = max_before_in_key(typed, "file", ["line_no"], at_or_before, bucket, "__before")
    e = e.withColumn("__mark", F.when(~keeps, F.col("line_no")).otherwise(F.col("__before")))
    e = e.join(marked, on=["file", "__mark"], how="left")
    own = ~keeps
    start_in = F.when(own, F.lit(None)).otherwise(F.coalesce(F.col("__mark_end_in"), F.lit(False)))
    e = e.withColumn("__start_in_keep", start_in)
    rec = (
        F.when(own & (F.col("__mark_rec") == F.col("line_no")), F.col("line_no"))
        .when(own, F.col("__mark_rec"))
        .when(F.col("__start_in_keep"), F.col("__mark_rec"))
        .otherwise(F.col("line_no"))
    )
    starts_here = F.col("__rec") == F.col("line_no")
    end_state = F.when(own, F.col("__mark_end_in")).otherwise(F.col("__start_in_keep"))
    d = e.withColumn("__rec", rec).withColumn("__starts", starts_here).withColumn("__end_in", end_state)
    d = d.select("file", "line_no", "line", "__rec", "__starts", "__end_in")
    # a file ending inside quotes leaves its last record unterminated; only marked lines decide it
    tail = marked.groupBy("file").agg(
        F.max_by("__mark_end_in", "__mark").alias("__tail_open"), F.max_by("__mark_rec", "__mark").alias("__tail_rec")
    )
    d = d.join(tail.where(F.col("__tail_open")), on="file", how="left")
    open_rec = F.coalesce(F.col("__rec") == F.col("__tail_rec"), F.lit(False))
    unterminated = d.where(open_rec & F.col("__starts")).select("file", "line_no")
    d = d.where(~open_rec)
    one_line = F.col("__starts") & ~F.col("__end_in")
    single = d.where(one_line)
    grouped = d.where(~one_line).groupBy("file", "__rec").agg(
        F.array_join(
            F.transform(F.array_sort(F.collect_list(F.struct("line_no", "line"))), lambda s: s["line"]), "\n"
        ).alias("record")
    )
    out = single.select("file", "line_no", F.col("line").alias("record")).unionByName(
        grouped.select("file", F.col("__rec").alias("line_no"), "record")
    )
    return out, unterminated


# ---------------------------------------------------------------- typing and checks


def _type_ok(value: Column, dtype: T.DataType) -> Column:
    if isinstance(dtype, (T.IntegerType, T.LongType)):
        target = "int" if isinstance(dtype, T.IntegerType) else "bigint"
        return value.rlike(r"\A-?[0-9]+\z") & value.try_cast(target).isNotNull()
    if isinstance(dtype, T.DecimalType):
        bound = 10 ** (dtype.precision - dtype.scale)
        pattern = r"\A-?[0-9]+(\.[0-9]{1," + str(dtype.scale) + r"})?\z"
        parsed = value.try_cast("decimal(38,10)")
        return value.rlike(pattern) & parsed.isNotNull() & (F.abs(parsed) < F.lit(bound))
    if isinstance(dtype, T.DateType):
        return value.rlike(r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}\z") & value.try_cast("date").isNotNull()
    return F.lit(True)


def _reason(values: Column, schema: T.StructType, form: Format = DELIVERED) -> Column:
    """The first failing check of a well-formed record, in column order, or NULL."""
    n = len(schema.fields)
    reason = F.when(F.size(values) != n, F.lit("field_count"))
    for i, f in enumerate(schema.fields):
        v = values[i]
        if not f.nullable:
            reason = reason.when(v.isNull(), F.lit("null"))
        reason = reason.when(v.isNotNull() & ~_type_ok(v, f.dataType), F.lit("type"))
        if isinstance(f.dataType, T.StringType) and form.max_text is not None:
            reason = reason.when(F.char_length(v) > form.max_text, F.lit("length"))
    return reason


def check_records(recs: DataFrame, schema: T.StructType, form: Format = DELIVERED) -> DataFrame:
    """Add ``values`` (array of field values) and ``reason`` (NULL for a valid record)."""
    well_formed = F.concat(F.lit(","), F.col("record")).rlike(form.record)
    vals = F.when(well_formed, _values(F.col("record"), form))
    with_vals = recs.withColumn("values", vals)
    reason = F.when(~well_formed, F.lit("malformed")).otherwise(_reason(F.col("values"), schema, form))
    return with_vals.withColumn("reason", reason)


def typed_rows(checked: DataFrame, schema: T.StructType) -> DataFrame:
    """Valid records as typed rows with their ``file`` and ``line_no``."""
    valid = checked.where(F.col("reason").isNull())
    cols = [F.col("values")[i].cast(f.dataType).alias(f.name) for i, f in enumerate(schema.fields)]
    return valid.select("file", "line_no", *cols)


def dataset_of(file_col: Column) -> Column:
    """The folder before the first '/' of a file path."""
    return F.substring_index(file_col, "/", 1)


def checked_records(lines: DataFrame, dataset: str, schema: T.StructType) -> DataFrame:
    """Every record of ``dataset``'s files with its values and reject reason (NULL when valid)."""
    mine = lines.where(F.col("file").startswith(dataset + "/"))
    return checked_files(mine, schema, DELIVERED)


def checked_files(lines: DataFrame, schema: T.StructType, form: Format) -> DataFrame:
    """Every record of all files with its values and reject reason (NULL when valid)."""
    recs, unterminated = records(clean_lines(lines, form), form=form)
    return _checked(recs, unterminated, schema, form)


def checked_all(lines: DataFrame, schemas: dict[str, T.StructType]) -> DataFrame:
    """Records of every dataset from one parse, each checked against its own schema.

    The reason is one projection choosing the dataset's checks, so the parse is
    planned once rather than once per dataset.
    """
    recs, unterminated = records(clean_lines(lines))
    ds = dataset_of(F.col("file"))
    well_formed = F.concat(F.lit(","), F.col("record")).rlike(DELIVERED.record)
    checked = recs.withColumn("dataset", ds).withColumn("values", F.when(well_formed, _values(F.col("record"), DELIVERED)))
    reason = None
    for name, schema in schemas.items():
        branch = F.when(~well_formed, F.lit("malformed")).otherwise(_reason(F.col("values"), schema))
        reason = F.when(F.col("dataset") == name, branch) if reason is None else reason.when(F.col("dataset") == name, branch)
    checked = checked.withColumn("reason", reason).where(F.col("dataset").isin(list(schemas)))
    broken = unterminated.select(
        "file", "line_no", F.lit(None).cast("string").alias("record"),
        F.lit(None).cast("array<string>").alias("values"), ds.alias("dataset"), F.lit("malformed").alias("reason"),
    ).where(F.col("dataset").isin(list(schemas)))
    return checked.unionByName(broken)


def _checked(recs: DataFrame, unterminated: DataFrame, schema: T.StructType, form: Format) -> DataFrame:
    checked = check_records(recs, schema, form)
    broken = unterminated.select(
        "file", "line_no", F.lit(None).cast("string").alias("record"),
        F.lit(None).cast("array<string>").alias("values"), F.lit("malformed").alias("reason"),
    )
    return checked.unionByName(broken)


@dataclass
class LoadResult:
    """Where a load wrote its valid rows and its quarantine, and both read back."""

    table_path: str
    quarantine_path: str
    rows: DataFrame
    quarantine: DataFrame


def load_dataset(lines: DataFrame, dataset: str, schema: T.StructType, root: str) -> LoadResult:
    """Load ``dataset``'s CSV files: valid typed rows to one table, rejects to a quarantine.

    The checked records are written once to a staging table, so lineage is cut and
    both outputs are derived from the same parse.
    """
    return _load(checked_records(lines, dataset, schema), dataset, schema, root)


def load_folder(spark: SparkSession, folder: str, name: str, schema: T.StructType, root: str, form: Format = DELIVERED) -> LoadResult:
    """Load every CSV file in ``folder`` and its subfolders as :func:`load_dataset` does."""
    return _load(checked_files(read_lines(spark, folder), schema, form), name, schema, root)


def _load(checked: DataFrame, dataset: str, schema: T.StructType, root: str) -> LoadResult:
    spark = checked.sparkSession
    staged_path = os.path.join(root, f"{dataset}_checked")
    table_path = os.path.join(root, dataset)
    quarantine_path = os.path.join(root, f"{dataset}_quarantine")
    checked.write.mode("errorifexists").parquet(staged_path)
    staged = spark.read.parquet(staged_path)
    typed_rows(staged, schema).write.mode("errorifexists").parquet(table_path)
    staged.where(F.col("reason").isNotNull()).select("file", "line_no", "reason", "record").write.mode(
        "errorifexists"
    ).parquet(quarantine_path)
    return LoadResult(table_path, quarantine_path, spark.read.parquet(table_path), spark.read.parquet(quarantine_path))


def header_report(lines: DataFrame, schemas: dict[str, T.StructType]) -> DataFrame:
    """Per file: header field count, positions whose name differs from the schema, record lines."""
    ds = dataset_of(F.col("file"))
    names = F.create_map(*[x for d, s in schemas.items() for x in (F.lit(d), F.array(*map(F.lit, s.fieldNames())))])
    clean = lines.select("file", "line_no", F.regexp_replace("line", r"\r\z", "").alias("line"))
    header = clean.where(F.col("line_no") == 1).select(
        "file", F.transform(split_fields(F.col("line")), _unquote_header).alias("__h")
    )
    last = clean.groupBy("file").agg(
        F.count_if(F.col("line_no") > 1).alias("__after"),
        F.max_by(F.col("line") == F.lit(""), "line_no").alias("__final_empty"),
        F.max("line_no").alias("__last"),
    )
    j = header.join(last, on="file", how="right")
    expected = F.coalesce(names[ds], F.array().cast("array<string>"))
    h = F.coalesce(F.col("__h"), F.array().cast("array<string>"))
    width = F.greatest(F.size(h), F.size(expected))
    mismatched = F.size(
        F.filter(F.sequence(F.lit(0), width - 1), lambda i: ~F.get(h, i).eqNullSafe(F.get(expected, i)))
    )
    records_n = F.col("__after") - F.when(F.col("__final_empty") & (F.col("__last") > 1), 1).otherwise(0)
    return j.select(
        "file",
        ds.alias("dataset"),
        F.size(h).cast("int").alias("header_fields"),
        F.when(width > 0, mismatched).otherwise(0).cast("int").alias("mismatched"),
        records_n.cast("bigint").alias("records"),
    )


def _unquote_header(x: Column) -> Column:
    return F.coalesce(field_value(x), x)
