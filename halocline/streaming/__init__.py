"""Structured Streaming jobs.

Index entries and profiles can arrive years late and must not be dropped, so no job sets a
watermark. Each keeps state that late data can be merged into. Every `start_` function processes
the available data and stops or, given an `interval`, keeps running.
"""
