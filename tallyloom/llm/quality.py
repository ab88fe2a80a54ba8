"""Quality rules: repetition within a document, and lines that many documents of a host share.

Lines are normalised and hashed.  For every host, the documents that hold a line
are counted; lines above the limit are boilerplate, and a document that has
little left without them is rejected.

Copies of one document share all their lines, which says nothing about
boilerplate.  So documents are told apart by the set of their normalised lines,
and copies count once, among the holders of a line as well as in the size of the
host.  Pages that differ in a single line are different documents.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyloom.llm.columns import SPACES, checkpointed, stored, text_of, words

SYMBOLS = "#*$%&|<>"
#: Words in the windows whose repetition is measured.
WINDOW = 5


def with_measures(docs: DataFrame) -> DataFrame:
    """Add the measures of each document's own text, from its ``text`` column.

    Windows of words are hashed and sorted with their places, so equal windows
    are neighbours; each place of a repeated window covers up to WINDOW words.
    """

    def beside(x: Column, i: Column) -> Column:
        return x["w"].eqNullSafe(F.get("placed", i - 1)["w"]) | x["w"].eqNullSafe(F.get("placed", i + 1)["w"])

    none = F.array().cast("array<int>")
    starts = F.when(F.size("terms") >= WINDOW, F.sequence(F.lit(0), F.size("terms") - WINDOW)).otherwise(none)
    hashes = F.transform(starts, lambda i: F.xxhash64(*(F.get("terms", i + k) for k in range(WINDOW))))
    placed = F.sort_array(F.transform("windows", lambda w, i: F.struct(w.alias("w"), i.alias("i"))))
    repeats = F.size(F.array_distinct("windows")) < F.size("windows")
    places = F.sort_array(F.transform(F.filter("placed", beside), lambda x: x["i"]))
    covered = F.transform("places", lambda p, i: F.least(F.lit(WINDOW), F.get("places", i + 1) - p))  # null at the end is ignored by least
    return (
        docs.withColumn("terms", words(F.col("text")))
        .withColumn("filled", F.filter(F.split("text", "\n"), _has_word))
        .withColumn("windows", hashes)
        .withColumn("placed", F.when(repeats, placed))
        .withColumn("places", F.coalesce(places, none))
        .withColumns(
            {
                "n_words": F.size("terms").cast("long"),
                "word_chars": F.length(F.array_join("terms", "")).cast("long"),
                "n_symbols": F.regexp_count("text", F.lit(f"[{SYMBOLS}]")).cast("long"),
                "n_dup_lines": (F.size("filled") - F.size(F.array_distinct("filled"))).cast("long"),
                "n_repeat_words": F.aggregate(covered, F.lit(0).cast("long"), lambda total, n: total + n),
            }
        )
        .drop("terms", "filled", "windows", "placed", "places")
    )


def _has_word(line: Column) -> Column:
    return line.rlike(f"[^{SPACES}]")


def line_hashes(text: Column) -> Column:
    """Hash and number of words of each distinct normalised line with a word."""

    def hashed(line: Column) -> Column:
        plain = normalised(line)
        return F.struct(F.xxhash64(plain).alias("line"), F.size(F.split(plain, " ")).alias("words"))

    return F.array_distinct(F.transform(F.filter(F.split(text, "\n"), _has_word), hashed))


def normalised(line: Column) -> Column:
    """A line as it is compared: lower case, all digits alike, single spaces, none at the ends."""
    return F.trim(F.regexp_replace(F.regexp_replace(F.lower(line), r"\d", "0"), f"[{SPACES}]+", " "))


def shared_lines(docs: DataFrame, min_documents: int = 20, max_share: float = 0.01, min_left: float = 0.2) -> DataFrame:
    """The boilerplate of each document that has some; ``docs`` has key, host and text.

    A line is boilerplate if more than ``min_documents`` different documents of
    the host, and more than ``max_share`` of them, hold it.  A document is
    ``depleted`` if less than ``min_left`` of the words on its distinct lines are
    left without them.  ``shared`` has the hashes of its boilerplate lines.
    """
    per_document = docs.select("key", "host", line_hashes(F.col("text")).alias("lines"))
    per_document = per_document.withColumns(
        {
            "document": F.xxhash64(F.array_sort(F.col("lines")["line"])),
            "total": F.aggregate("lines", F.lit(0), lambda n, x: n + x["words"]),
        }
    )
    per_document = checkpointed(per_document)
    lines = per_document.select("key", "host", "document", "total", F.inline("lines"))
    hosts = per_document.groupBy("host").agg((F.count_distinct("document") * max_share).alias("share"))
    held = lines.groupBy("host", "line").agg(F.count_distinct("document").alias("documents"))
    common = held.where(F.col("documents") > min_documents).join(hosts, "host").where("documents > share").select("host", "line")
    lost = lines.join(common, ["host", "line"]).dropDuplicates(["key", "line"]).groupBy("key")
    lost = lost.agg(F.sum("words").alias("lost"), F.max("total").alias("total"), F.collect_list("line").alias("shared"))
    return lost.select("key", (F.col("total") - F.col("lost") < min_left * F.col("total")).alias("depleted"), "shared")


def _keyed(docs: DataFrame, host_column: str) -> DataFrame:
    rows = docs.select(F.struct("*").alias("row"), "doc_id", F.coalesce(host_column, F.lit("")).alias("host"), text_of("text").alias("text"))
    return rows.withColumn("key", F.xxhash64("doc_id", "host", "text"))


def _stored_measures(rows: DataFrame) -> DataFrame:
    """Measures by key.  A filter on an unstored one would work out the steps before it many times over."""
    return stored(with_measures(rows).drop("text", "host"))


def _base_failed() -> Column:
    return (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))


def clean_documents(docs: DataFrame, host_column: str = "source") -> DataFrame:
    """The documents that pass ``quality_verdicts``, without the lines that many documents of their host share.

    Other lines and all other columns stay as they are.  Repeated rows stay.
    """
    rows = _keyed(docs, host_column)
    failed = _stored_measures(rows.drop("row")).where(_base_failed()).select("key")
    shared = shared_lines(rows.drop("row"))
    rows = rows.join(failed, "key", "left_anti").join(shared, "key", "left").where("depleted IS NULL OR NOT depleted")
    own = F.filter(F.split("text", "\n"), lambda line: ~(_has_word(line) & F.array_contains("shared", F.xxhash64(normalised(line)))))
    text = F.when(F.col("shared").isNull(), F.col("row.text")).otherwise(F.array_join(own, "\n"))
    return rows.select(F.col("row").withField("text", text).alias("row")).select("row.*")


def quality_verdicts(docs: DataFrame, host_column: str = "source") -> DataFrame:
    """Measures and verdict of every document (doc_id, text and the host column).

    ``base_failed`` marks documents with fewer than 10 words or over a fifth of
    them in repeated windows; ``kept`` is false for these and for depleted
    documents.  Null texts count as empty and fail; a null host counts as one
    without a name.  Repeated rows get equal results, and other columns are
    ignored.  An empty table gives no rows.
    """
    rows = _keyed(docs, host_column).drop("row")
    depleted = shared_lines(rows).where("depleted").select("key", "depleted")
    measures = _stored_measures(rows)
    return (
        measures.withColumn("base_failed", _base_failed())
        .join(depleted, "key", "left")
        .withColumn("kept", ~F.col("base_failed") & F.col("depleted").isNull())
        .drop("key", "depleted")
    )
