"""Incremental jobs over streams of minute bars."""

from sheaf.streaming.bars import DailyBarMerger, run_daily_bars

__all__ = ["DailyBarMerger", "run_daily_bars"]
