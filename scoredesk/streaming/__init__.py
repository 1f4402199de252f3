"""Structured Streaming jobs over the live logs.

Late rows are always included, so the jobs set no watermark unless they are given a ``retention``.
"""
