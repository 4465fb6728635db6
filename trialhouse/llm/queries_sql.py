"""DuckDB equivalents of the :mod:`trialhouse.llm.queries` jobs that can be expressed in SQL."""

ARCHIVE_CONTENTS = r"""
SELECT page_id, strlen(payload) AS payload_bytes, sha256(payload) AS payload_digest,
       if(page_id > first_id, 'revisit', 'response') AS record_type,
       if(page_id > first_id, first_id, NULL) AS refers_to,
       regexp_replace(coalesce(url, 'about:blank'), '[\x00-\x20\x7F]', '%20', 'g') AS url
FROM (
    SELECT *, if(strlen(payload) >= 100, min(page_id) OVER (PARTITION BY payload), NULL) AS first_id
    FROM (SELECT page_id, url, coalesce(html, '') AS payload FROM pages))"""
