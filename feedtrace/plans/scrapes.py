"""Ingest scraped metrics pages into a samples table."""

from __future__ import annotations

from pyspark.sql import DataFrame

from feedtrace.operators.scrape_text import SCRAPE_KEY, to_metric_samples, parse_pages
from feedtrace.sinks.files import write_parquet, write_report
from feedtrace.sources.tables import table_path
from feedtrace.workspace import materialize, run_concurrently


def ingest_pages(pages: DataFrame, output_dir: str) -> DataFrame:
    """Write the samples from exporter pages, report malformed lines in ``rejected`` and return all parsed lines.

    ``pages`` has the columns ``instance``, ``job``, ``ts`` and ``page``. Samples are written to
    ``metric_samples.parquet``, so the panel queries can use ``output_dir`` as their tables directory.
    """
    parsed_lines = materialize(parse_pages(pages))
    malformed_lines = parsed_lines.dropna(subset="problem").select(
        *SCRAPE_KEY, "position", "problem", "line"
    )
    run_concurrently(
        pages.sparkSession,
        lambda: write_parquet(
            to_metric_samples(parsed_lines), table_path(output_dir, "metric_samples")
        ),
        lambda: write_report(
            malformed_lines, f"{output_dir}/rejected", "Broken sample lines"
        ),
    )
    return parsed_lines
