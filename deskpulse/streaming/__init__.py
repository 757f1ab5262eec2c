"""Streaming jobs that update tables as files arrive, instead of waiting for the nightly run.

A case is exported when it closes, which can be weeks after its report date. The streams therefore
use no watermarks and never drop late-arriving rows.
"""
