"""Structured Streaming jobs.

One landing query reads the topic, decodes each message once, and appends
valid rows to the landed table and bad ones to the quarantine. Every other
output is its own checkpointed query over the landed table, so the topic is
decoded once and all outputs see the same processing clock.
"""
