"""Rating feed: check responses, land their payloads, and parse the landed lines.

A response with status 200 and a non-empty body is landed; any other response becomes an
error record (fetch id, club key, status). A body is CSV text: line 1 is the header, blank
lines and the empty piece after a final line feed are skipped. Each remaining line keeps its
1-based position in the body as ``line_no``.

Landing writes one CSV file per response under ``fetch_id=<id>/`` in the landing folder:
a header, then each data line's ``line_no`` and its seven fields as text, so later readers
can order versions within a response. Fields are parsed strictly: text that does not parse to its type is NULL
(``None`` in ``Rank`` included), missing fields are NULL, and fields past the seventh are
ignored. Quoted fields may contain commas.

Responses are the unit of work, so a busy club with many large payloads spreads over many
tasks; nothing is fetched or gathered on the Spark driver.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.functions.parsing import strict_date
from touchline.session import job_folder, materialize
from touchline.sources.landing import csv_reader
from touchline.sources.raw import read_raw
from touchline.schemas import RATING_CSV

FIELDS = tuple(f.name for f in RATING_CSV.fields)
_QUOTED = r'"(?:[^"]|"")*"'
_INT = r"^[+-]?[0-9]+$"
_DOUBLE = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"


def successful(responses: DataFrame) -> Column:
    return (F.col("status") == 200) & F.col("body").isNotNull() & (F.col("body") != "")


def feed_errors(responses: DataFrame) -> DataFrame:
    """One error record per response that is not landed."""
    return responses.where(~F.coalesce(successful(responses), F.lit(False))).select(
        "fetch_id",
        "club_key",
        "status",
        F.when(F.col("status") == 200, F.lit("empty body"))
        .when(F.col("status").isNull(), F.lit("no answer"))
        .otherwise(F.concat(F.lit("status "), F.col("status")))
        .alias("error"),
    )


def payload_lines(responses: DataFrame) -> DataFrame:
    """``fetch_id``, ``line_no`` and ``line`` for every non-blank line of every landed body (header included)."""
    ok = responses.where(successful(responses))
    lines = ok.select("fetch_id", F.posexplode(F.split(F.col("body"), "\n", -1)).alias("pos", "line"))
    return lines.where(F.trim(F.col("line")) != "").select(
        "fetch_id", (F.col("pos") + 1).cast("int").alias("line_no"), "line"
    )


def field_count(line: Column) -> Column:
    """Number of CSV fields in a line, with double-quoted fields counted as one."""
    return F.size(F.split(F.regexp_replace(line, _QUOTED, "q"), ",", -1))


def parse_fields(df: DataFrame) -> DataFrame:
    """Typed rating fields from the string columns ``Rank`` .. ``To``; unparseable text is NULL."""

    def typed(c: str, pattern: str, t: str) -> Column:
        return F.when(F.col(c).rlike(pattern), F.col(c).try_cast(t))

    return df.withColumns(
        {
            "Rank": typed("Rank", _INT, "bigint"),
            "Level": typed("Level", _INT, "int"),
            "Elo": typed("Elo", _DOUBLE, "double"),
            "From": strict_date("From"),
            "To": strict_date("To"),
        }
    )


def split_line(line: Column) -> Column:
    return F.from_csv(line, ", ".join(f"`{f}` STRING" for f in FIELDS), {"quote": '"', "escape": '"'})


def parsed_lines(lines: DataFrame) -> DataFrame:
    """Data lines (header dropped) parsed into ``fetch_id``, ``line_no`` and the seven typed fields."""
    data = lines.where(F.col("line_no") > 1)
    cols = data.select("fetch_id", "line_no", split_line(F.col("line")).alias("f")).select("fetch_id", "line_no", "f.*")
    return parse_fields(cols).select("fetch_id", "line_no", *FIELDS)


def malformed_lines(lines: DataFrame) -> DataFrame:
    """Data lines with other than seven fields, or a non-empty field that does not parse."""
    data = lines.where(F.col("line_no") > 1)
    raw = data.select("fetch_id", "line_no", "line", split_line(F.col("line")).alias("f"))
    both = parse_fields(raw.select("fetch_id", "line_no", "line", "f.*", *[F.col(f"f.{c}").alias(f"__raw_{c}") for c in FIELDS]))

    def bad(c: str) -> Column:
        present = F.col(f"__raw_{c}").isNotNull() & (F.col(f"__raw_{c}") != "")
        allowed_none = (F.col(f"__raw_{c}") == "None") if c == "Rank" else F.lit(False)
        return present & F.col(c).isNull() & ~allowed_none

    broken = (field_count(F.col("line")) != len(FIELDS)) | bad("Rank") | bad("Level") | bad("Elo") | bad("From") | bad("To")
    return both.where(broken).select("fetch_id", "line_no", "line")


def land_payloads(lines: DataFrame, landing: str, overwrite: bool = False) -> None:
    """Write one CSV file per response under ``fetch_id=<id>/``: a header, then one row per data
    line with its ``line_no`` and the seven fields as text, exactly as in the body. A response
    without data lines lands as a file with one empty row, which reading passes over."""
    data = lines.where(F.col("line_no") > 1)
    fields = data.select("fetch_id", "line_no", split_line(F.col("line")).alias("f")).select(
        "fetch_id", "line_no", *[F.col(f"f.{c}").alias(c) for c in FIELDS]
    )
    empty = lines.groupBy("fetch_id").agg(F.max("line_no").alias("last")).where("last <= 1").select("fetch_id")
    fields = fields.unionByName(empty, allowMissingColumns=True)
    (
        fields.repartition("fetch_id")
        .sortWithinPartitions("fetch_id", "line_no")
        .write.mode("overwrite" if overwrite else "append")
        .partitionBy("fetch_id")
        .option("header", True)
        .option("quote", '"')
        .option("escape", '"')
        .option("encoding", "UTF-8")
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(landing)
    )


def read_landing(spark: SparkSession, landing: str) -> DataFrame:
    """Landed lines back from the folder: ``fetch_id`` (from the folder name), ``line_no`` and typed fields."""
    raw = (
        csv_reader(spark, _landed_schema())
        .option("recursiveFileLookup", False)
        .option("pathGlobFilter", "*")
        .csv(landing)
    )
    parsed = parse_fields(raw.withColumn("line_no", F.col("line_no").try_cast("int")).where("line_no IS NOT NULL"))
    return parsed.select(F.col("fetch_id").cast("bigint").alias("fetch_id"), "line_no", *FIELDS)


def _landed_schema():
    """Landed file layout: the body line number, then the payload's own columns, as text; the folder's name gives the id."""
    from pyspark.sql.types import StringType, StructField, StructType

    return StructType([StructField(n, StringType(), True) for n in ("line_no",) + FIELDS + ("fetch_id",)])


def land_feed(
    spark: SparkSession,
    responses: DataFrame,
    folder: str,
    overwrite: bool = False,
    landing: str | None = None,
    errors: str | None = None,
) -> tuple[DataFrame, DataFrame]:
    """Check and land every response; returns (landed lines, error records).

    Payload files go to ``landing`` (default ``folder/landing``) and error records to
    ``errors`` (default ``folder/errors``). With ``overwrite`` both are replaced, which makes
    landing one batch into its own folders idempotent.
    """
    landing = landing or f"{folder}/landing"
    errors = errors or f"{folder}/errors"
    feed_errors(responses).write.mode("overwrite" if overwrite else "append").parquet(errors)
    lines = payload_lines(responses)
    land_payloads(lines, landing, overwrite)
    return parsed_lines(lines), spark.read.parquet(errors)


def refetch_failed(last: DataFrame, fetch: Callable[[DataFrame], DataFrame], folder: str) -> DataFrame:
    """Ask the feed again for every club whose last response is missing or not a success.

    ``last`` has one row per club: ``club_key``, ``requests`` made so far, ``status`` and
    ``fetch_id`` of its last response. ``fetch`` takes the due clubs and returns one row each:
    ``club_key``, ``fetch_id``, ``status`` (NULL if no answer came) and ``body``. Answers are saved
    before anything reads them, so no club is asked twice; successes are landed under ``folder``
    and failures recorded. Returns ``last`` brought up to date, to be passed to the next run.
    """
    due = last.where("status IS NULL OR status <> 200")
    answers = materialize(fetch(due))
    land_feed(last.sparkSession, answers, folder)
    answered = due.select("club_key", "requests").join(answers.select("club_key", "status", "fetch_id"), "club_key")
    settled = last.where("status = 200").select("club_key", "requests", "status", "fetch_id")
    return materialize(settled.unionByName(answered.withColumn("requests", F.col("requests") + 1)))


def clubs_never_asked(match_info: DataFrame, responses: DataFrame) -> DataFrame:
    """Keys of the clubs that play in the match feed but were never asked for: names without their spaces."""
    names = match_info.select(F.explode(F.array("home_team", "away_team")).alias("name"))
    keys = names.select(F.replace("name", F.lit(" "), F.lit("")).alias("club_key")).where("club_key <> ''").distinct()
    return keys.join(responses.select("club_key"), "club_key", "left_anti")


def land_new_clubs(
    match_info: DataFrame, responses: DataFrame, fetch: Callable[[DataFrame], DataFrame], folder: str
) -> DataFrame:
    """Ask the feed for every club that it was never asked for, once, and land the answers under ``folder``.

    ``fetch`` is as for :func:`refetch_failed`. Returns the landed lines with the key asked for; clubs
    without a usable answer have an error record in ``folder/errors``.
    """
    spark = match_info.sparkSession
    answers = materialize(fetch(clubs_never_asked(match_info, responses)))
    land_feed(spark, answers, folder)
    asked = answers.where(successful(answers)).select("fetch_id", "club_key")
    return read_landing(spark, f"{folder}/landing").join(asked, "fetch_id").select("club_key", "fetch_id", "line_no", *FIELDS)


def fetch_health(responses: DataFrame) -> DataFrame:
    """Per requested key: requests, successes (status 200 with a body), failures by kind, the
    time of the last success and the status of the latest request."""
    ok = F.coalesce(successful(responses), F.lit(False))
    last = F.max_by(F.col("status"), F.struct("requested_at", "fetch_id"))
    return responses.groupBy("club_key").agg(
        F.count("*").alias("requests"),
        F.sum(ok.cast("bigint")).alias("successes"),
        F.sum((F.col("status").between(400, 499)).cast("bigint")).alias("client_errors"),
        F.sum((F.col("status") >= 500).cast("bigint")).alias("server_errors"),
        F.sum(((F.col("status") == 200) & ~ok).cast("bigint")).alias("empty_bodies"),
        F.sum(((F.col("status") != 200) & (F.col("status") < 400)).cast("bigint")).alias("other"),
        F.max(F.when(ok, F.col("requested_at"))).alias("last_success_at"),
        last.alias("last_status"),
    )


def run_feed_fetch_health(spark: SparkSession, source_dir: str) -> DataFrame:
    return fetch_health(read_raw(spark, source_dir, "rating_feed"))


def quarantine(spark: SparkSession, responses: DataFrame, folder: str) -> DataFrame:
    """Write the malformed payload lines, with their raw text, to ``folder`` and return them."""
    malformed_lines(payload_lines(responses)).write.mode("overwrite").parquet(folder)
    return spark.read.parquet(folder)


def run_feed_landing(spark: SparkSession, source_dir: str) -> DataFrame:
    """Land the feed and return the landed lines as read back from the landing folder."""
    folder = job_folder(spark, "feed_landing")
    land_feed(spark, read_raw(spark, source_dir, "rating_feed"), folder)
    return read_landing(spark, f"{folder}/landing")


def run_rating_csv_quarantine(spark: SparkSession, source_dir: str) -> DataFrame:
    folder = job_folder(spark, "rating_csv_quarantine")
    return quarantine(spark, read_raw(spark, source_dir, "rating_feed"), f"{folder}/quarantine")
