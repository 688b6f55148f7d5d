"""Readers that parse raw captures (API responses, saved pages, workbooks) into typed rows.

A reader returns *parsed records*: one row per item in a capture, with the capture's id and ``fetched_at``, the
item's position, the typed values, and an ``error`` that is null for valid items. Invalid input never
raises. Most readers keep duplicate captures, because downstream loads deduplicate by key at no extra cost.
"""
