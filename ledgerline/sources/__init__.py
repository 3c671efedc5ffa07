"""Readers and writers for record logs."""

from ledgerline.sources.logs import (
    RECORD_SCHEMA,
    log_path,
    read_kafka_stream,
    read_log,
    read_log_stream,
    write_kafka_stream,
)

__all__ = ["RECORD_SCHEMA", "log_path", "read_kafka_stream", "read_log", "read_log_stream", "write_kafka_stream"]
