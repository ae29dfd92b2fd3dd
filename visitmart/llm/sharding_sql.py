"""DuckDB SQL for the per-document record sizes in the shard manifest."""

RECORD_SIZES = "SELECT doc_id, coalesce(strlen(text), 0) + 8 AS size FROM documents"
