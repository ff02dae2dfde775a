"""Secret scans with a ledger of what was scanned before.

Every version of a file is a blob, addressed by the SHA-256 of its text. The
ledger holds, for each blob and rule version, the spans found; a scan reads only
texts of pairs the ledger lacks, and the findings are then joined back to every
path that ever held the blob.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..core import join_small, scratch_path
from .tables import keep, read_table

# The ledger's two tables: which rules have seen a blob, and what they found.
SEEN_SCHEMA = "blob string, rule string"
FOUND_SCHEMA = "blob string, rule string, start bigint, end bigint"
# Up to so many blobs with findings go to the texts; beyond that both are sorted.
FEW_BLOBS = 500_000


@dataclass(frozen=True)
class SecretRule:
    """A pattern whose leftmost matches, without overlap, are secrets of ``kind``.

    Matches whose ``group`` is shorter than ``least`` characters are dropped.
    Change ``version`` with the pattern: known blobs are then scanned again.
    """

    kind: str
    version: int
    pattern: str
    group: int = 0
    least: int = 1

    @property
    def name(self) -> str:
        return f"{self.kind}@{self.version}"


# Spans that start together are listed in this order.
SECRET_RULES = (
    SecretRule("assign", 1, r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?"""
                            r"""([A-Za-z0-9+/_.=-]+)""", 2, 6),
    SecretRule("access", 1, r"AKIA[A-Z0-9]{16,}"),
    SecretRule("hex", 1, r"[0-9a-f]{24,}"),
)


def blob_address(text: Column) -> Column:
    return F.sha2(F.coalesce(text.cast("string"), F.lit("")), 256)


def new_ledger(spark: SparkSession) -> str:
    """Path of a new, empty ledger in the shared working folder."""
    path = scratch_path(spark, "secret-ledger")
    spark.createDataFrame([], SEEN_SCHEMA).write.parquet(f"{path}/seen")
    spark.createDataFrame([], FOUND_SCHEMA).write.parquet(f"{path}/found")
    return path


def _pieces(rule: SecretRule, text: Column) -> Column:
    """Lengths of each match, of the secret in it and of the text since the match before.

    Null where the rule finds nothing. The text after the last match comes as a
    piece without a match.
    """
    lengths = F.arrays_zip(
        F.transform(F.split(text, rule.pattern, -1), F.length).alias("before"),
        F.transform(F.regexp_extract_all(text, F.lit(rule.pattern), F.lit(0)), F.length).alias("whole"),
        F.transform(F.regexp_extract_all(text, F.lit(rule.pattern), F.lit(rule.group)), F.length).alias("secret"))
    return F.when(text.rlike(rule.pattern), lengths)


def find_spans(blobs: DataFrame, rules: tuple[SecretRule, ...]) -> DataFrame:
    """``(blob, rule, start, end)`` of each secret; offsets in code points, end exclusive.

    ``blobs`` has ``blob``, ``text`` and ``missing``, the names of the rules to apply.
    """
    scans = F.array(*(F.struct(
        F.lit(r.name).alias("rule"), F.lit(r.least).alias("least"),
        F.when(F.array_contains("missing", r.name), _pieces(r, F.col("text"))).alias("pieces")) for r in rules))
    pieces = blobs.select("blob", F.explode(scans).alias("scan")).select(
        "blob", "scan.rule", "scan.least", F.posexplode("scan.pieces").alias("place", "piece"))
    so_far = Window.partitionBy("blob", "rule").orderBy("place")
    end = F.sum(F.col("piece.before") + F.coalesce("piece.whole", F.lit(0))).over(so_far)
    return pieces.withColumn("end", end).where("piece.secret >= least").select(
        "blob", "rule", (F.col("end") - F.col("piece.whole")).alias("start"), "end")


def update_ledger(history: DataFrame, text_col: str, ledger: str, rules: tuple[SecretRule, ...]) -> None:
    """Scan the blobs of ``history`` with those rules that haven't seen them.

    Findings are written before the marks of what was seen. A scan that breaks
    off between the two is repeated by the next call, and ``ledger_findings``
    reads what was then written twice once.
    """
    spark = history.sparkSession
    text = F.coalesce(F.col(text_col).cast("string"), F.lit(""))
    seen = spark.read.schema(SEEN_SCHEMA).parquet(f"{ledger}/seen").groupBy("blob").agg(
        F.collect_set("rule").alias("seen"))
    missing = F.array_except(F.array(*(F.lit(r.name) for r in rules)),
                             F.coalesce("seen", F.array().cast("array<string>")))

    def unseen(blobs: DataFrame) -> DataFrame:
        return blobs.join(seen, "blob", "left").withColumn("missing", missing).where(F.size("missing") > 0)

    versions = history.select(blob_address(text).alias("blob"), text.alias("text"))
    texts = unseen(versions.groupBy("blob").agg(F.first("text").alias("text")))
    marks = unseen(versions.select("blob").distinct()).select("blob", F.explode("missing").alias("rule"))
    find_spans(texts, rules).write.mode("append").parquet(f"{ledger}/found")
    marks.write.mode("append").parquet(f"{ledger}/seen")


def ledger_findings(spark: SparkSession, ledger: str, rules: tuple[SecretRule, ...]) -> DataFrame:
    """``(blob, spans)`` of each blob with findings under the given rule versions.

    ``spans`` is an array of ``(start, place, kind, end)`` in order, ``place``
    being the position of the span's rule in ``rules``.
    """
    names = F.array(*(F.lit(r.name) for r in rules))
    kinds = F.array(*(F.lit(r.kind) for r in rules))
    found = spark.read.schema(FOUND_SCHEMA).parquet(f"{ledger}/found").distinct().withColumn(
        "place", F.array_position(names, F.col("rule")).cast("int")).where("place > 0")
    return found.withColumn("kind", F.element_at(kinds, F.col("place"))).groupBy("blob").agg(
        F.array_sort(F.collect_list(F.struct("start", "place", "kind", "end"))).alias("spans"))


def scan_history(history: DataFrame, ledger: str, text_col: str = "text",
                 rules: tuple[SecretRule, ...] = SECRET_RULES, out: str = "secret_spans") -> DataFrame:
    """``history`` with the column ``out``: the secrets in each row's text.

    A column of that name in ``history`` is replaced.

    Each row is one version of a file, under any path. Null texts count as empty;
    a text without secrets has an empty array. Only blobs and rule versions that
    the ledger lacks are scanned, and it is brought up to date.
    """
    spark = history.sparkSession
    update_ledger(history, text_col, ledger, rules)
    found = keep(ledger_findings(spark, ledger, rules), "secret-findings").withColumnsRenamed(
        {"blob": "_found_blob", "spans": "_found_spans"})
    none = F.array().cast(found.schema["_found_spans"].dataType)
    # With the address in a column of its own, a text that isn't asked for stays out of the join.
    addressed = history.withColumn("_blob", blob_address(F.col(text_col)))
    return join_small(addressed, found, F.col("_blob") == F.col("_found_blob"), "left", FEW_BLOBS).select(
        *[c for c in history.columns if c != out], F.coalesce("_found_spans", none).alias(out))


def redact(text: Column, spans: Column, mark: str = "[secret]") -> Column:
    """``text`` with every run of overlapping ``spans`` replaced by ``mark`` (``spans`` in order)."""
    begin = F.struct(F.lit("").alias("kept"), F.lit(0).cast("bigint").alias("at"))

    def cut(done: Column, span: Column) -> Column:
        piece = F.concat(F.substring(text, done["at"] + 1, span["start"] - done["at"]), F.lit(mark))
        return F.struct(F.concat(done["kept"], F.when(span["start"] >= done["at"], piece).otherwise("")).alias("kept"),
                        F.greatest(done["at"], span["end"]).alias("at"))

    return F.aggregate(spans, begin, cut, lambda done: F.concat(
        done["kept"], F.substring(text, done["at"] + 1, F.length(text))))


def document_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Secrets in every document: counts by kind, and the spans as ``kind:start:end``."""
    history = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    spans = F.concat_ws(",", F.transform("secret_spans", lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])))

    def count(kind: str) -> Column:
        return F.size(F.filter("secret_spans", lambda s: s["kind"] == kind)).cast("bigint")

    return scan_history(history, new_ledger(spark)).select(
        "doc_id", *(count(r.kind).alias(f"n_{r.kind}") for r in SECRET_RULES),
        F.sha2(spans, 256).alias("base_sha256"), spans.alias("spans"))
