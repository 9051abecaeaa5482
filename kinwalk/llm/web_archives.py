"""Write web pages to WARC archives with payload deduplication, and read them back."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from kinwalk.llm import warc_source
from kinwalk.operators.skew import salted_join_totals
from kinwalk.sources.scratch import StagedTable, scratch_scope, stage

_HTTP_HEAD = r"'HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: ' || length(payload)"


def write_pages(
    pages: DataFrame, path: str, min_revisit_bytes: int = 0, compression: str = "gzip"
) -> None:
    """Append one record per row of `pages(page_id, url, html)` to the directory `path`.

    The payload is the UTF-8 encoded HTML, or empty if null. Among pages with an identical payload of at least
    `min_revisit_bytes`, the one with the smallest id is written as a `response` and the rest as `revisit`
    records that refer to it. Rows that share the smallest id or have a null id are all written as responses.
    Pages without a URL have no target URI. Payloads are compared by SHA-256, so only digests are grouped.
    """
    warc_source.register(pages.sparkSession)
    hashed = pages.selectExpr(
        "bigint(page_id) AS page_id",
        "string(url) AS url",
        "binary(coalesce(string(html), '')) AS payload",
    ).selectExpr("*", "unhex(sha2(payload, 256)) AS content")
    with scratch_scope():
        revisits = StagedTable(
            _find_revisits(
                hashed.filter(
                    f"page_id IS NOT NULL AND length(payload) >= {min_revisit_bytes}"
                )
            )
        )
        records = hashed.join(
            revisits.lookup(), ["page_id", "content"], "left"
        ).selectExpr(
            "if(original_id IS NULL, 'response', 'revisit') AS record_type",
            f"{_record_id_sql('page_id')} AS record_id",
            f"{_record_id_sql('original_id')} AS refers_to",
            "url AS target_uri",
            "'application/http; msgtype=response' AS content_type",
            "map('Page-ID', string(page_id), 'Refers-To-Page-ID', string(original_id)) AS headers",
            f"{_HTTP_HEAD} AS http_head",
            "payload",
        )
        records.write.format("warc").option("compression", compression).mode(
            "append"
        ).save(path)


def read_pages(spark: SparkSession, path: str) -> DataFrame:
    """Read archived pages as `(page_id, url, record_type, refers_to, payload_bytes, payload_digest, payload)`.

    `refers_to` is a page id. Revisits have a null `payload` but report the original payload's length and digest.
    """
    records = warc_source.read_warc(
        spark, path, "record_type IN ('response', 'revisit')"
    )
    content_length_sql = r"try_cast(regexp_extract(http_head, r'(?im)^content-length: *(\d+)') AS bigint)"
    return records.selectExpr(
        "bigint(headers['page-id']) AS page_id",
        "target_uri AS url",
        "record_type",
        "bigint(headers['refers-to-page-id']) AS refers_to",
        f"if(record_type = 'response', length(payload), {content_length_sql}) AS payload_bytes",
        "payload_digest",
        "if(record_type = 'response', payload, NULL) AS payload",
    )


def _find_revisits(pages: DataFrame) -> DataFrame:
    """Return `(page_id, content, original_id)` for pages that duplicate the payload of a page with a smaller id."""
    digests = stage(pages.select("page_id", "content"))
    digest_stats = digests.groupBy("content").agg(
        expr("min(page_id) AS original_id"), expr("count(1) AS n_members")
    )
    duplicates = salted_join_totals(
        digests, digest_stats.filter("n_members > 1"), "content", "page_id"
    ).filter("page_id > original_id")
    return duplicates.select("page_id", "content", "original_id").distinct()


def _record_id_sql(id_column: str) -> str:
    """Build SQL for a name-based UUID from a page id and payload digest, so a revisit can derive its original's id."""
    uuid_pattern = "'^(.{8})(.{4}).(.{3}).(.{3})(.{12})$'"
    return f"regexp_replace(md5({id_column} || ' ' || hex(content)), {uuid_pattern}, '<urn:uuid:$1-$2-3$3-8$4-$5>')"
