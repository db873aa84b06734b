"""Work out encoding, delimiter and header of landed export files from their bytes alone."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sales_refinery.schema import EXPORT_HEADERS
from sales_refinery.sources.landing import FIELD_PATTERNS, decode_line, field_value, split_fields


def _first_best(scores: list[Column]) -> Column:
    """Place, from 1, of the first of the highest ``scores``."""
    return F.array_position(F.array(*scores), F.greatest(*scores)).cast("int")


def detect_dialects(landing_lines: DataFrame) -> DataFrame:
    """Encoding, delimiter and header of each landed file, and how many of its lines they don't fit.

    A file is UTF-8 unless most of its lines with other bytes than ASCII aren't valid UTF-8. Its delimiter is the
    candidate that splits the first line into the most known header names or, if the file has no
    header, the most lines into as many fields as an export has. Ties go to the earlier of ``FIELD_PATTERNS``.

    Returns ``source_file, encoding, delimiter, has_header, fields, data_lines, unfit_lines``.
    """
    raw = F.col("raw_line")
    beyond_ascii = F.octet_length(F.decode(raw, "ISO-8859-1")) > F.octet_length(raw)
    valid = F.is_valid_utf8(raw.cast("string"))
    files = landing_lines.groupBy("source_file").agg(
        F.min(F.struct("line_no", "raw_line")).alias("first"),
        F.when(F.count_if(beyond_ascii & valid) >= F.count_if(beyond_ascii & ~valid), "utf-8").otherwise("iso-8859-1").alias("encoding"),
    )
    candidates = F.array(*map(F.lit, FIELD_PATTERNS))

    def header_names(delimiter: str) -> Column:
        fields = split_fields(decode_line(F.col("first.raw_line"), F.col("encoding"), F.lit(1)), F.lit(delimiter))
        return F.size(F.filter(fields, lambda f: F.upper(F.trim(field_value(f))).isin(EXPORT_HEADERS)))

    names = [F.col(f"_names_{i}") for i in range(len(FIELD_PATTERNS))]
    files = files.select("*", *(header_names(d).alias(f"_names_{i}") for i, d in enumerate(FIELD_PATTERNS)))
    files = files.withColumn("has_header", F.greatest(*names) > 0).withColumn("_header", _first_best(names))
    header = split_fields(decode_line(F.col("first.raw_line"), F.col("encoding"), F.lit(1)), F.element_at(candidates, F.col("_header")))
    files = files.select(
        "source_file", "encoding", "has_header", "_header", F.col("first.line_no").alias("_first_line"),
        F.when(F.col("has_header"), F.size(header)).otherwise(len(EXPORT_HEADERS)).alias("fields"),
    )

    first = F.col("line_no") == F.col("_first_line")
    text = decode_line(raw, F.col("encoding"), F.when(first, 1).otherwise(2))
    data = landing_lines.where(F.length("raw_line") > 0).join(files, "source_file").where(~(first & F.col("has_header")))
    data = data.withColumn("text", text)
    fits = [F.count_if(F.size(split_fields(F.col("text"), F.lit(d))) == F.col("fields")).alias(f"_fit_{i}") for i, d in enumerate(FIELD_PATTERNS)]
    counts = data.groupBy("source_file").agg(F.count(F.lit(1)).alias("data_lines"), *fits)
    fit = [F.coalesce(f"_fit_{i}", F.lit(0)) for i in range(len(FIELD_PATTERNS))]
    chosen = F.when(F.col("has_header"), F.col("_header")).otherwise(_first_best(fit))
    lines = F.coalesce("data_lines", F.lit(0))
    return files.join(counts, "source_file", "left").select(
        "source_file",
        "encoding",
        F.element_at(candidates, chosen).alias("delimiter"),
        "has_header",
        "fields",
        lines.alias("data_lines"),
        (lines - F.element_at(F.array(*fit), chosen)).alias("unfit_lines"),
    )
