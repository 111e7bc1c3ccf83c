"""Declared schemas of the input tables, so a missing column fails at analysis
time and streams can be read without inference."""

from __future__ import annotations

# Spark DDL of each table; both batch and stream readers take DDL strings.
SCHEMAS: dict[str, str] = {
    "sentence_stream": (
        "msg_id BIGINT, batch_id BIGINT, source_task INT, emitted_at TIMESTAMP, sentence STRING"),
    "word_stream": (
        "seq BIGINT, msg_id STRING, word STRING, emitted_at TIMESTAMP, source_task INT"),
    "topic_records": (
        "topic STRING, kafka_partition INT, kafka_offset BIGINT, record_key STRING, "
        "record_value STRING, record_ts TIMESTAMP, headers ARRAY<STRUCT<key: STRING, value: STRING>>"),
    "offset_commits": (
        "group_id STRING, topic STRING, kafka_partition INT, committed_offset BIGINT, "
        "committed_at TIMESTAMP, metadata STRING"),
    "user_rows": (
        "user_id BIGINT, dept_id BIGINT, user_name STRING, create_date BIGINT, emitted_at TIMESTAMP"),
    "departments": ("dept_id BIGINT, dept_name STRING"),
    "requests": (
        "request_id BIGINT, function_name STRING, args STRING, return_info STRING, "
        "received_at TIMESTAMP"),
    "kv_snapshot": (
        "key_name STRING, kind STRING, field STRING, value STRING, score DOUBLE, list_pos BIGINT"),
    "state_ops": (
        "batch_id BIGINT, op_seq INT, op STRING, key_a STRING, key_b STRING, value BIGINT, "
        "committed_at TIMESTAMP"),
    "documents": (
        "doc_id BIGINT, text STRING, lang STRING, source STRING, n_chars BIGINT"),
    "benchmark": ("item_id BIGINT, text STRING"),
}
