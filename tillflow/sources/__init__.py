"""Readers for the transaction topic and the tables around it."""

from tillflow.sources.topic import read_topic, stream_kafka, stream_topic_files

__all__ = [
    "read_topic",
    "stream_kafka",
    "stream_topic_files",
]
