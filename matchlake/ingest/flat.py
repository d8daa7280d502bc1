"""Helpers for the row layout shared by all flattened JSON.

A flattened DataFrame has one row per record, with its position in ``pos``. A body or document with
no records keeps one placeholder row with a null ``pos``, and ``error_code`` is set if an error was
the cause. A single pass over the JSON therefore yields both the records and the error report.
"""

from pyspark.sql import DataFrame

from matchlake.sources.reports import Reports
from matchlake.sources.scratch import materialize

UNUSABLE_LISTINGS = "unusable_listings"
UNUSABLE_STATISTICS = "unusable_statistics"
MALFORMED_DOCUMENTS = "malformed_documents"


def filter_records(flattened: DataFrame) -> DataFrame:
    """Return the record rows, dropping placeholder rows and the ``error_code`` column."""
    return flattened.filter("pos IS NOT NULL").drop("error_code")


def report_unusable_responses(
    flattened: DataFrame, reports: Reports, report_name: str, tag: str | None = None
) -> DataFrame:
    """Report failed calls and malformed bodies under ``report_name``, and return the parsed records."""
    return _report_errors(
        flattened, ["response_id", "run_id"], reports, report_name, tag
    )


def report_malformed_documents(flattened: DataFrame, reports: Reports) -> DataFrame:
    """Report malformed documents and return the records of the valid ones."""
    return _report_errors(flattened, ["batch_id"], reports, MALFORMED_DOCUMENTS, None)


def _report_errors(
    flattened: DataFrame,
    id_columns: list[str],
    reports: Reports,
    report_name: str,
    tag: str | None,
) -> DataFrame:
    parsed = materialize(flattened)
    reports.add(
        report_name,
        parsed.filter("error_code IS NOT NULL").selectExpr(*id_columns, "error_code"),
        tag,
    )
    return filter_records(parsed)
