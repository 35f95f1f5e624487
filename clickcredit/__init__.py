"""First-click and last-click marketing attribution on Spark.

Flattens a nested web-analytics event log, splits it into sessions, credits
each purchase to the channel of its first and last eligible touch within a
lookback window, stores the attributed table incrementally, checks it, and
reports revenue by channel and day; a Structured Streaming job keeps a live
table of conversions from a JSON feed.
"""
