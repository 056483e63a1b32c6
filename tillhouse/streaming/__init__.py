"""Incremental table updates with Structured Streaming.

Duplicates can arrive years later and late sales must still be counted, so no watermark could safely
evict state. These jobs therefore keep their state in warehouse tables instead of executor state
stores. Each micro-batch is committed together with its batch ID for exactly-once processing.
"""
