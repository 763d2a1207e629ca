"""Download constituent pages for the page snapshot table."""

from collections.abc import Iterator
from datetime import datetime
from http.client import HTTPException
from urllib.request import Request, urlopen

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, xxhash64

from eodlake.operators.ordering import get_parallelism


def fetch_pages(
    urls: DataFrame,
    fetched_at: datetime,
    user_agent: str = "eodlake",
    timeout: float = 30.0,
) -> DataFrame:
    """Download each distinct ``url`` on the executors and return (page_id, url, fetched_at, html).

    If a request fails or times out after ``timeout`` seconds, its html is null and downstream readers skip it.
    Every action on the result downloads the pages again.
    """

    def download(url: str) -> str | None:
        try:
            with urlopen(
                Request(url, headers={"User-Agent": user_agent}), timeout=timeout
            ) as response:
                return response.read().decode(
                    response.headers.get_content_charset("utf-8"), errors="replace"
                )
        except (OSError, HTTPException, ValueError, LookupError):
            return None

    def fetch_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for url in batch["url"].to_pylist():
                yield pa.record_batch(
                    {"url": [url], "html": pa.array([download(url)], pa.string())}
                )

    distinct_urls = (
        urls.select("url")
        .dropna()
        .distinct()
        .repartition(get_parallelism(urls.sparkSession), "url")
    )
    pages = distinct_urls.mapInArrow(
        fetch_batches, "url string, html string"
    ).withColumn("fetched_at", lit(fetched_at))
    return pages.select(
        xxhash64("url", "fetched_at").alias("page_id"), "url", "fetched_at", "html"
    )
