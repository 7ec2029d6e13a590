"""Sinks: keyed tables with atomic commits, landed batches, the search index
bulk writer, the topic writer and the relational database writer."""
