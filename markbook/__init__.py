"""markbook: a Spark-native engine for valuing and reconciling trading books.

Versioned trade files are loaded once, trade versions resolved, positions
aligned with prices and FX rates on a shared trading calendar, and daily
profit and loss, exposure and cash balances computed in exact decimal
arithmetic.  Every model is a function from DataFrames to DataFrames, so
Spark plans and runs the whole build.
"""

from markbook.config import PipelineConfig

__all__ = ["PipelineConfig"]
